"""Window, ranking and trending jobs over the term stream.

Component jobs use every dictionary file and no keyword filter; the three
trending jobs and ``trending_by_config`` use the settings of a named
configuration (its dictionary file, K and keyword phrases).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendterms.operators import ranking as rk
from trendterms.operators.terms import PROFILES
from trendterms.operators.windows import WINDOW_LENGTHS, TickRange, busy_windows, pane_counts, plus_minutes, stretches
from trendterms.plans.context import Context, default_k
from trendterms.plans.delivery import SERVERS, deliver_trending, set_aside_rejects
from trendterms.plans.groups import Group, group_messages
from trendterms.plans.pipeline import emitted_payloads, leading_counts, rankings, window_counts
from trendterms.session import checkpointed, run_folder
from trendterms.sinks.console import print_lines, prints_report

COMBOS = [{"profile": p, "window_minutes": L} for p in PROFILES for L in WINDOW_LENGTHS]


def _counts(ctx: Context, profiles=PROFILES, lengths=WINDOW_LENGTHS) -> DataFrame:
    return window_counts(ctx.terms(profiles), ctx.ticks(), lengths)


def _rankings(ctx: Context) -> DataFrame:
    """The first K terms of every profile and window."""
    k = default_k(ctx)
    return rankings(leading_counts(ctx.terms(), ctx.ticks(), k), k)


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per (profile, pane_start, term)."""
    return pane_counts(Context(spark, root).terms())


def _sliding(spark, root, length) -> DataFrame:
    c = _counts(Context(spark, root), lengths=(length,))
    return c.select("profile", "window_end", "term", "n")


def sliding_counts_60m(spark: SparkSession, root: str) -> DataFrame:
    return _sliding(spark, root, 60)


def sliding_counts_5m(spark: SparkSession, root: str) -> DataFrame:
    return _sliding(spark, root, 5)


def distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct terms per window, 0 for ticks whose window is empty.

    Counted from the constant stretches of each term's window count, so no
    per-term window row is expanded.
    """
    from trendterms.operators.windows import distinct_from_segments, window_segments
    ctx = Context(spark, root)
    ticks = ctx.ticks()
    segs = window_segments(pane_counts(ctx.terms()), ticks, WINDOW_LENGTHS)
    totals = distinct_from_segments(segs, ticks)
    grid = rk.tick_grid(ctx.ticks(), spark, COMBOS)
    return (grid.join(totals, ["profile", "window_minutes", "window_end"], "left")
            .select("profile", "window_minutes", "window_end",
                    F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms")))


def rank_terms(spark: SparkSession, root: str) -> DataFrame:
    c = rk.rank_terms(_counts(Context(spark, root)))
    return c.select("profile", "window_minutes", "window_end", "rank", "term", "n")


def top_k(spark: SparkSession, root: str) -> DataFrame:
    return _rankings(Context(spark, root)).select(
        "profile", "window_minutes", "window_end", "rank", "term", "n")


def ranking_payload(spark: SparkSession, root: str) -> DataFrame:
    return rk.payloads(_rankings(Context(spark, root)))


def tick_emission(spark: SparkSession, root: str) -> DataFrame:
    """A payload for every tick, window length and profile ('' when empty)."""
    ctx = Context(spark, root)
    return rk.tick_emission(rk.payloads(_rankings(ctx)), ctx.ticks(), COMBOS)


def _dictionary_emission(ctx: Context) -> DataFrame:
    combos = [{"profile": "dictionary", "window_minutes": L} for L in WINDOW_LENGTHS]
    return emitted_payloads(_counts(ctx, ("dictionary",)), ctx.ticks(), default_k(ctx), combos)


def topic_routing(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary profile's payloads as (window_end, topic, value) messages."""
    return rk.route(_dictionary_emission(Context(spark, root)))


def console_report(spark: SparkSession, root: str) -> DataFrame:
    """Report lines of the dictionary profile for every tick and both windows.

    Printed too when the session sets ``spark.trendterms.report=print``.
    """
    ctx = Context(spark, root)
    counts = _counts(ctx, ("dictionary",))
    combos = [{"profile": "dictionary", "window_minutes": L} for L in WINDOW_LENGTHS]
    totals = (rk.tick_grid(ctx.ticks(), spark, combos)
              .join(rk.distinct_terms(counts), ["profile", "window_minutes", "window_end"], "left")
              .withColumn("n_terms", F.coalesce("n_terms", F.lit(0))))
    ranked = rankings(counts, default_k(ctx))
    lines = rk.console_lines(totals, ranked)
    if prints_report(spark):
        print_lines(lines)
    return lines


def trending_top10_5m(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 dictionary terms of the last 5 minutes for every minute."""
    ctx = Context(spark, root)
    counts = _counts(ctx, ("dictionary",), (5,))
    return rankings(counts, 10).select("window_end", "rank", "term", "n")


def _trending(spark, root, profile) -> DataFrame:
    """Messages, report and quarantines go to a new folder of the shared work folder."""
    return deliver_trending(Context(spark, root), profile, run_folder(spark, f"trending-{profile}"))


def trending_dictionary_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every minute, the top-K custom dictionary terms of the last 60 and 5 minutes, as messages."""
    return _trending(spark, root, "dictionary")


def trending_nouns(spark: SparkSession, root: str) -> DataFrame:
    """Every minute, the top-K nouns (no pure-ASCII words) of the last 60 and 5 minutes."""
    return _trending(spark, root, "nouns")


def trending_nouns_with_english(spark: SparkSession, root: str) -> DataFrame:
    """Every minute, the top-K nouns including ASCII words, of the last 60 and 5 minutes."""
    return _trending(spark, root, "nouns_with_english")


def trending_by_config(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary-profile messages of every settings file, computed in one job.

    Malformed lines of their dictionaries go to a new folder, by file.
    """
    ctx = Context(spark, root)
    groups = [Group(s.name, s.dictionary_file, s.k, {"": s.keywords}) for s in ctx.all_settings()]
    set_aside_rejects(ctx, run_folder(spark, "by-config") + "/quarantine", {g.dictionary_file for g in groups if g.dictionary_file})
    return group_messages(ctx, groups).select(F.col("group").alias("config_name"), "window_end", "topic", "value")


def keyword_trending(spark: SparkSession, root: str) -> DataFrame:
    """The messages of every keyword phrase by itself, to see which phrase drives a ranking.

    A post counts under each phrase that it matches; a phrase without posts
    gives empty messages.
    """
    ctx = Context(spark, root)
    groups = [Group(s.name, s.dictionary_file, s.k, {phrase: [words] for phrase, words in s.keywords})
              for s in ctx.all_settings() if s.keywords]
    return group_messages(ctx, groups).select(F.col("group").alias("config_name"), F.col("label").alias("phrase"),
                                              "window_end", "topic", "value")


# -- reports over terms and windows ------------------------------------------

def term_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per term in every 60-minute window (nouns profile).

    Occurrences are shuffled by (term, post_id) once.  For each pair the
    distinct panes are sorted, and each pane adds one post from the first
    window end not already covered by the previous pane.  These changes are
    added up per term and minute before their shuffle, so no post is copied
    into the windows that it counts in.
    """
    from pyspark.sql import Window

    ctx = Context(spark, root)
    ticks = ctx.ticks()
    terms = ctx.terms(("nouns",)).select("post_id", "term", F.date_trunc("minute", "ts").alias("pane"))
    panes = terms.repartition("term", "post_id").dropDuplicates(["term", "post_id", "pane"])
    prev = F.lag("pane").over(Window.partitionBy("term", "post_id").orderBy("pane"))
    gap = F.when(prev.isNull(), F.lit(60)).otherwise(
        F.least(F.lit(60), ((F.unix_micros("pane") - F.unix_micros(prev)) / 60_000_000).cast("int")))
    firsts = panes.withColumn("gap", gap)
    # pane p covers ends p+1..p+60; the previous pane q already covered up to q+60 = p+(60-gap).
    moves = F.array(F.struct((F.lit(61) - F.col("gap")).alias("k"), F.lit(1).alias("d")), F.struct(F.lit(61).alias("k"), F.lit(-1).alias("d")))
    changes = (firsts.select("term", "pane", F.explode(moves).alias("m"))
               .select("term", plus_minutes(F.col("pane"), F.col("m.k")).alias("t"), F.col("m.d").alias("d")))
    ends = F.sequence("lo", "hi", F.expr("interval 1 minute"))
    return stretches(changes, ticks, ("term",)).select(F.explode(ends).alias("window_end"), "term", F.col("c").alias("n_posts"))


def daily_term_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Context(spark, root).terms()
    return (t.groupBy("profile", F.to_date("ts").alias("day"), "term")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("post_id").alias("n_posts")))


def term_first_seen(spark: SparkSession, root: str) -> DataFrame:
    t = Context(spark, root).terms()
    first = F.min(F.struct("ts", "post_id"))
    return (t.groupBy("profile", "term").agg(first.alias("f"), F.count(F.lit(1)).alias("n"))
            .select("profile", "term", F.col("f.ts").alias("first_ts"), F.col("f.post_id").alias("first_post_id"), "n"))


def rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """How each top-10 term of the 60-minute dictionary ranking moved since the previous minute."""
    return _rank_changes(spark, root, 60)


def rank_changes_5m(spark: SparkSession, root: str) -> DataFrame:
    """How each top-10 term of the 5-minute dictionary ranking moved since the previous minute."""
    return _rank_changes(spark, root, 5)


def _rank_changes(spark: SparkSession, root: str, length: int) -> DataFrame:
    counts = _counts(Context(spark, root), ("dictionary",), (length,))
    ranked = rk.rank_terms(counts)
    top = ranked.where(F.col("rank") <= 10).select("window_end", "term", "rank")
    prev = ranked.select(plus_minutes(F.col("window_end"), F.lit(1)).alias("window_end"), "term",
                         F.col("rank").alias("prev_rank"))
    return (top.join(prev, ["window_end", "term"], "left")
            .select("window_end", "term", "rank", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).cast("int").alias("delta")))


def rising_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms whose 5-minute count is at least 3, scored against their 60-minute rate."""
    ctx = Context(spark, root)
    busy = busy_windows(pane_counts(ctx.terms(("nouns",)), ()), ctx.ticks(), least=3)
    return busy.select("window_end", "term", F.col("n_short").alias("n5"), F.col("n_long").alias("n60"),
                       ((F.col("n_short") / 5.0) / (F.col("n_long") / 60.0)).cast("double").alias("score"))


def term_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Posts per day mentioning both of two dictionary terms, pairs with at least 2 posts.

    Pairs are formed within one post's distinct terms, so their number is
    bounded by the length of that post's text.
    """
    t = Context(spark, root).terms(("dictionary",))
    posts = t.groupBy(F.to_date("ts").alias("day"), "post_id").agg(F.collect_set("term").alias("terms"))
    pairs = (posts.select("day", "terms", F.explode("terms").alias("term_a"))
             .select("day", "term_a", F.explode("terms").alias("term_b"))
             .where(F.col("term_a") < F.col("term_b")))
    return (pairs.groupBy("day", "term_a", "term_b").agg(F.count(F.lit(1)).alias("n_posts"))
            .where(F.col("n_posts") >= 2))


def approx_distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct nouns per 60-minute window, from per-minute sketches.

    Each pane keeps an HLL sketch of its terms; a window unions the 60 pane
    sketches it covers.  With lgConfigK 14 the relative standard error is
    about 0.8%.
    """
    ctx = Context(spark, root)
    ticks = ctx.ticks()
    t = ctx.terms(("nouns",))
    sketches = t.groupBy(F.date_trunc("minute", "ts").alias("pane")).agg(F.hll_sketch_agg("term", 14).alias("s"))
    ends = (sketches.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(60))))
            .withColumn("window_end", plus_minutes(F.col("pane"), F.col("k")))
            .where(ticks.contains(F.col("window_end"))))
    est = ends.groupBy("window_end").agg(F.hll_sketch_estimate(F.hll_union_agg("s", True)).alias("e"))
    return (ticks.frame(spark).join(est, "window_end", "left")
            .select("window_end", F.coalesce(F.col("e"), F.lit(0)).cast("double").alias("approx_n_terms")))


def approx_top_terms(spark: SparkSession, root: str, phi: float = 0.001, epsilon: float = 0.0001) -> DataFrame:
    """Heavy-hitter nouns of the whole feed with bounded memory (see ``heavy_hitters``)."""
    from trendterms.operators.sketches import heavy_hitters
    t = Context(spark, root).terms(("nouns",)).select("term")
    return heavy_hitters(t, "term", phi, epsilon)


def approx_sliding_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every minute the nouns that make up a hundredth of the last hour or day, from one stored summary a minute."""
    from trendterms.operators.sketches import pane_summaries, sliding_heavy_hitters
    ctx = Context(spark, root)
    panes = checkpointed(pane_counts(ctx.terms(("nouns",)), ()))
    stored = run_folder(spark, "summaries") + "/minutes"
    pane_summaries(panes).write.parquet(stored)
    return sliding_heavy_hitters(spark.read.parquet(stored), ctx.ticks(), (60, 24 * 60))


def kafka_publish(spark: SparkSession, root: str) -> DataFrame:
    """Send the dictionary messages to the queue, per topic in window_end order.

    The servers come from the session setting
    ``spark.trendterms.kafka.bootstrap.servers``; without it nothing is sent.
    Returns the rows in the order they are sent.
    """
    from trendterms.sinks.kafka import ordered_messages, publish
    messages = topic_routing(spark, root)
    servers = spark.conf.get(SERVERS, None)
    if servers:
        publish(messages, servers)
    return ordered_messages(messages)


def event_time_trending(spark: SparkSession, root: str, delay_minutes: int = 10) -> DataFrame:
    """Backfill of the event-time rankings: windows by posting time, late rows dropped.

    The watermark rule of the live job (batches are arrival minutes) is
    evaluated over the whole arrival history, so this returns what the
    stream emits: windows with a counted term and an end at most
    ``delay_minutes`` before the latest posting time.
    """
    from trendterms.operators.windows import MINUTE_US
    from trendterms.streaming.watermark import on_time_rows

    ctx = Context(spark, root)
    settings = ctx.settings("default")
    rules = ctx.config_rules(settings, ("dictionary",))
    rows = ctx.posts().where(F.col("text").isNotNull())
    on_time = on_time_rows(rows, delay_minutes).select("post_id", F.col("created_at").alias("ts"), "text")
    terms = rules.terms(on_time)
    first, top = rows.agg(F.unix_micros(F.date_trunc("minute", F.min("created_at"))),
                          F.unix_micros(F.max("created_at"))).first()
    if top is None or top - delay_minutes * MINUTE_US < first + MINUTE_US:
        return spark.createDataFrame([], "window_end timestamp, topic string, value string")
    last = top - delay_minutes * MINUTE_US
    ticks = TickRange(first + MINUTE_US, last - last % MINUTE_US)
    counts = window_counts(terms, ticks)
    return rk.route(rk.payloads(rankings(counts, settings.k)))
