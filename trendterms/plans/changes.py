"""Reports on what lies behind the dictionary rankings and how they change."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendterms.operators import ranking as rk
from trendterms.operators.windows import MINUTE_US, WINDOW_LENGTHS, pane_counts, sliding_counts
from trendterms.plans.context import Context
from trendterms.plans.groups import Group, group_terms
from trendterms.plans.pipeline import rankings, window_counts
from trendterms.session import checkpointed

TOP = 10


def trend_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When each term trended: unbroken stretches of minutes in the hourly top ten."""
    ctx = Context(spark, root)
    return episodes(rankings(window_counts(ctx.terms(("dictionary",)), ctx.ticks(), (60,)), TOP))


def episodes(ranked: DataFrame) -> DataFrame:
    """Longest runs of consecutive minutes per term of ``(window_end, term, rank, n)``.

    Within a run, the minute less the row's number in the term is constant.
    A term has at most one row per minute.
    """
    minute = (F.unix_micros("window_end") / MINUTE_US).cast("long")
    run = minute - F.row_number().over(Window.partitionBy("term").orderBy("window_end"))
    peak = F.max(F.struct("n", (-F.unix_micros("window_end")).alias("neg_us")))
    return (ranked.withColumn("run", run).groupBy("term", "run")
            .agg(F.min("window_end").alias("first_window_end"), F.max("window_end").alias("last_window_end"),
                 F.count(F.lit(1)).alias("n_minutes"), F.min("rank").alias("best_rank"), peak.alias("peak"))
            .select("term", "first_window_end", "last_window_end", "n_minutes", "best_rank",
                    F.col("peak.n").alias("peak_n"), F.timestamp_micros(-F.col("peak.neg_us")).alias("peak_window_end")))


def episode_posts(spark: SparkSession, root: str) -> DataFrame:
    """The posts behind each trend episode: those with its term in any window of the episode."""
    ctx = Context(spark, root)
    posts = ctx.posts().where(F.col("text").isNotNull()).select("post_id", F.col("received_at").alias("ts"), "text", "user_id")
    terms = ctx.component_rules(("dictionary",)).terms(posts, keep=("post_id", "ts", "user_id", "text"))
    return posts_within(terms, trend_episodes(spark, root))


def posts_within(terms: DataFrame, found: DataFrame) -> DataFrame:
    """Rows (term, first_window_end, post_id, n, ts, user_id, text) of the terms that occur in the time of an episode.

    Episodes and occurrences meet by term and hour, so a term's occurrences
    are compared only with episodes of their own hours.
    """
    begin = F.col("first_window_end") - F.expr("interval 60 minutes")
    hours = F.sequence(F.date_trunc("hour", begin), F.date_trunc("hour", "last_window_end"), F.expr("interval 1 hour"))
    spans = found.select("term", "first_window_end", "last_window_end", begin.alias("begin"), F.explode(hours).alias("hour"))
    met = (terms.withColumn("hour", F.date_trunc("hour", "ts")).join(spans, ["term", "hour"])
           .where((F.col("ts") >= F.col("begin")) & (F.col("ts") < F.col("last_window_end"))))
    return (met.groupBy("term", "first_window_end", "post_id")
            .agg(F.count("*").alias("n"), F.min(F.struct("ts", "user_id", "text")).alias("first"))
            .select("term", "first_window_end", "post_id", "n", "first.ts", "first.user_id", "first.text"))


def term_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and accounts of each term by day, language and posting client, with all subtotals."""
    ctx = Context(spark, root)
    posts = ctx.posts().where(F.col("text").isNotNull()).select(F.col("received_at").alias("ts"), "text", "user_id", "lang", F.col("source").alias("client"))
    terms = ctx.component_rules(("dictionary",)).terms(posts, keep=("ts", "user_id", "lang", "client"))
    return breakdown(terms.withColumnRenamed("client", "source"))


def breakdown(terms: DataFrame) -> DataFrame:
    """All groupings of (term, ts, user_id, lang, source) by day, lang and source.

    ``all_days``, ``all_langs`` and ``all_sources`` tell a subtotal from a missing
    value.  Occurrences are first counted per account, which then is one
    row in each grouping.
    """
    by = ("day", "lang", "source")
    sets = [[c for i, c in enumerate(by) if chosen >> i & 1] for chosen in range(8)]
    per_user = terms.groupBy("term", F.to_date("ts").alias("day"), "lang", "source", "user_id").agg(F.count("*").alias("n"))
    totals = [F.grouping(c).cast("boolean").alias(name) for c, name in zip(by, ("all_days", "all_langs", "all_sources"))]
    grouped = (per_user.groupingSets([["term", "user_id", *s] for s in sets], "term", "user_id", *by)
               .agg(F.sum("n").alias("n"), *totals))
    return (grouped.groupBy("term", *by, "all_days", "all_langs", "all_sources")
            .agg(F.sum("n").alias("n"), F.count("*").alias("n_users")))


def dictionary_switch_impact(spark: SparkSession, root: str, current: str = "anime_2026_q1.txt",
                             following: str = "anime_2026_q2.txt") -> DataFrame:
    """Daily term counts that would differ if the ``following`` dictionary file replaced the ``current`` one."""
    terms = group_terms(Context(spark, root), [Group("current", current), Group("next", following)])
    return (terms.groupBy(F.to_date("ts").alias("day"), "term")
            .agg(F.count_if(F.col("group") == "current").alias("n_current"),
                 F.count_if(F.col("group") == "next").alias("n_next"))
            .where(F.col("n_current") != F.col("n_next")))


def term_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What drives each term's count of a day: many authors, reposts, or one busy account.

    Occurrences are first counted per author, so a busy account or a hot term
    is one row per task and author when the authors are put together.
    """
    ctx = Context(spark, root)
    posts = ctx.posts().where(F.col("text").isNotNull()).select(
        "post_id", F.col("received_at").alias("ts"), "text", "user_id", "retweet_of")
    terms = ctx.component_rules(("dictionary",)).terms(posts, keep=("ts", "user_id", "retweet_of"))
    per_user = (terms.groupBy(F.to_date("ts").alias("day"), "term", "user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count("retweet_of").alias("n_reposts")))
    return (per_user.groupBy("day", "term")
            .agg(F.sum("n").alias("n"), F.sum("n_reposts").alias("n_reposts"),
                 F.count("user_id").alias("n_users"), F.max("n").alias("top_user_n")))


def term_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Top ten works of the last 60 and 5 minutes: short names count for their full title.

    Names are replaced in the minute counts, before the windows are summed.
    """
    ctx = Context(spark, root)
    works = work_titles(ctx.tables.title_aliases())
    panes = pane_counts(ctx.terms(("dictionary",)), ())
    titled = (panes.join(works, panes["term"] == works["alias"], "left")
              .groupBy(F.coalesce("title", "term").alias("term"), "pane_start").agg(F.sum("n").alias("n")))
    counts = sliding_counts(titled, ctx.ticks(), WINDOW_LENGTHS, ())
    return (rk.top_k(counts, TOP, ("window_minutes", "window_end"))
            .select("window_minutes", "window_end", "rank", F.col("term").alias("title"), "n"))


def work_titles(aliases: DataFrame) -> DataFrame:
    """Rows (alias, title): the name reached by going from name to title until one has no title.

    Of an alias's rows the latest counts.  Each round doubles the steps taken,
    so chains of any length end after a few; names whose chain runs in
    a circle are left out.
    """
    steps = checkpointed(aliases.groupBy("alias").agg(F.max_by("title", "added_at").alias("title"))
                         .where(F.col("title") != F.col("alias")))
    rounds = math.ceil(math.log2(steps.count() + 1)) + 1
    for _ in range(rounds):
        onward = steps.select(F.col("alias").alias("title"), F.col("title").alias("further"))
        joined = checkpointed(steps.join(onward, "title", "left"))
        steps = joined.select("alias", F.coalesce("further", "title").alias("title"))
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return steps
    return steps.join(steps.select(F.col("alias").alias("title")), "title", "left_anti").select("alias", "title")
