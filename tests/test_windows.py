"""Panes, sliding windows, ranking, payloads, ticks and the console report."""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from compare import duck_rows, spark_rows
from trendterms.operators import ranking as rk
from trendterms.operators.windows import TickRange, busy_windows, expand_segments, leading_segments, pane_counts, sliding_counts, window_membership, window_segments
from trendterms.plans import trending
from trendterms.plans.context import Context

B = dt.datetime(2024, 1, 1)
MINUTE = dt.timedelta(minutes=1)
# made-up term occurrences: (file, term, time)
FILES = [
    [("a", "00:00:10"), ("a", "00:00:20"), ("b", "00:00:59")],
    [("b", "00:01:00"), ("b", "00:02:30"), ("c", "00:02:40")],
    [("a", "00:07:10")],
    [("late", "00:00:30")],
    [("zz", "02:00:00")],
]


def at(hms):
    h, m, s = map(int, hms.split(":"))
    return B + dt.timedelta(hours=h, minutes=m, seconds=s)


def terms_frame(spark, files):
    rows = [(i, term, at(t)) for i, f in enumerate(files) for term, t in f]
    return spark.createDataFrame(rows, "file int, term string, ts timestamp").withColumn("profile", F.lit("p"))


def payload_map(df):
    return {r["window_end"].strftime("%H:%M"): r["payload"] for r in df.collect()}


def test_batch_windows(spark):
    terms = terms_frame(spark, FILES)
    ticks = TickRange.of(terms)
    counts = sliding_counts(pane_counts(terms), ticks, (5,))
    pay = payload_map(rk.payloads(rk.top_k(counts, 10)))
    assert pay["00:01"] == "a:2,b:1,late:1,"
    assert pay["00:02"] == "a:2,b:2,late:1,"
    assert pay["00:03"] == pay["00:05"] == "b:3,a:2,c:1,late:1,"
    assert pay["00:06"] == "b:2,c:1," and pay["00:07"] == "b:1,c:1,"
    assert all(pay[f"00:{m:02d}"] == "a:1," for m in range(8, 13))
    assert pay["02:01"] == "zz:1,"
    emitted = rk.tick_emission(rk.payloads(rk.top_k(counts, 10)), ticks, [{"profile": "p", "window_minutes": 5}])
    full = payload_map(emitted)
    assert len(full) == ticks.count == 121
    assert full["00:13"] == "" and full["02:00"] == ""


def test_sliding_equals_direct_windows(spark, sf001):
    ctx = Context(spark, sf001)
    terms = ctx.terms()
    ticks = ctx.ticks()
    got = spark_rows(sliding_counts(pane_counts(terms), ticks).select("profile", "window_minutes", "window_end", "term", "n"))
    want = collections.Counter()
    for L in (60, 5):
        d = (window_membership(terms, ticks, L).groupBy("profile", "window_end", "term").count()
             .select("profile", F.lit(L).alias("window_minutes"), "window_end", "term", F.col("count").alias("n")))
        want += spark_rows(d)
    assert got == want


def test_window_laws(spark, sf001):
    c60 = {(r[0], r[1], r[2]): r[3] for r in trending.sliding_counts_60m(spark, sf001).collect()}
    c5 = {(r[0], r[1], r[2]): r[3] for r in trending.sliding_counts_5m(spark, sf001).collect()}
    assert all(n <= c60[k] for k, n in c5.items())
    ranked = trending.rank_terms(spark, sf001)
    totals = {(r[0], r[1], r[2]): r[3] for r in trending.distinct_terms(spark, sf001).collect()}
    tops = ranked.groupBy("profile", "window_minutes", "window_end").agg(F.max("rank").alias("m")).collect()
    assert all(totals[(r[0], r[1], r[2])] == r["m"] for r in tops)
    ticks = Context(spark, sf001).ticks().count
    assert trending.tick_emission(spark, sf001).count() == 3 * 2 * ticks
    routed = trending.topic_routing(spark, sf001)
    assert routed.count() == 2 * ticks
    assert {r[0] for r in routed.select("topic").distinct().collect()} == {"ikazuchi0", "ikazuchi0.view"}


def test_ranking_order_and_payload(spark):
    rows = [("p", 5, B, "b", 2), ("p", 5, B, "a", 2), ("p", 5, B, "c:,", 3), ("p", 5, B, "d", 1)]
    counts = spark.createDataFrame(rows, "profile string, window_minutes int, window_end timestamp, term string, n long")
    ranked = [(r["rank"], r["term"]) for r in rk.rank_terms(counts).orderBy("rank").collect()]
    assert ranked == [(1, "c:,"), (2, "a"), (3, "b"), (4, "d")]
    pay = rk.payloads(rk.top_k(counts, 3)).first()["payload"]
    assert pay == "c:,:3,a:2,b:2,"


def test_console_report(spark, sf001):
    lines = trending.console_report(spark, sf001)
    heads = lines.where("line_no = 0")
    ticks = Context(spark, sf001).ticks().count
    assert heads.count() == 2 * ticks
    sample = {r["window_minutes"]: r["line"] for r in heads.limit(50).collect()}
    assert any(v.startswith("Popular topics in last 60*60 seconds (") for k, v in sample.items() if k == 60)
    body = lines.where("line_no > 0").first()["line"]
    assert body.endswith(" tweets)")


def test_trending_messages_shape(spark, sf001):
    df = trending.trending_dictionary_terms(spark, sf001)
    ticks = Context(spark, sf001).ticks().count
    assert df.count() == 2 * ticks
    assert df.select("window_end", "topic").distinct().count() == 2 * ticks


def test_distinct_terms_equals_expanded_count(spark, odd):
    ctx = Context(spark, odd)
    counts = sliding_counts(pane_counts(ctx.terms()), ctx.ticks())
    per_window = collections.Counter((r[0], r[1], r[2]) for r in counts.select(
        "profile", "window_minutes", "window_end").collect())
    got = {(r[0], r[1], r[2]): r[3] for r in trending.distinct_terms(spark, odd).collect()}
    assert len(got) == 3 * 2 * ctx.ticks().count
    assert {k: v for k, v in got.items() if v} == dict(per_window)


def test_busy_windows_equal_joined_counts_without_a_join(spark):
    panes = pane_counts(terms_frame(spark, FILES + [[("a", "00:03:%02d" % i) for i in range(5)]]), ())
    ticks = TickRange.of(terms_frame(spark, FILES))
    busy = busy_windows(panes, ticks, least=3)
    counts = sliding_counts(panes, ticks, keys=())
    pick = lambda length, name: counts.where(F.col("window_minutes") == length).select("window_end", "term", F.col("n").alias(name))
    joined = pick(5, "n_short").where("n_short >= 3").join(pick(60, "n_long"), ["window_end", "term"])
    assert sorted(busy.collect()) == sorted(joined.collect()) != []
    assert "Join" not in busy._jdf.queryExecution().optimizedPlan().toString()
    assert busy_windows(panes, TickRange(None, None), least=3).collect() == []


def test_rare_terms_are_not_listed_for_rankings(spark):
    """The first K stay the same, ties included, and terms far below them get no window rows."""
    pick = random.Random(5)
    rows = [("p", B + MINUTE * m, f"t{i}", 1 + pick.randrange(200 // (i + 1)))
            for m in range(150) if not 70 <= m < 80 for i in range(100 if m < 120 else 4) if pick.random() < 0.5]      # made-up counts
    panes = spark.createDataFrame(rows, "profile string, pane_start timestamp, term string, n long")
    ticks = TickRange.of(panes, "pane_start")
    segments = window_segments(panes, ticks).persist()
    counts, leading = expand_segments(segments), expand_segments(leading_segments(segments, ticks, 5))
    assert spark_rows(rk.top_k(leading, 5).select(*counts.columns, "rank")) == spark_rows(rk.top_k(counts, 5).select(*counts.columns, "rank"))
    whole_hour = (F.col("window_minutes") == 60) & (F.col("window_end") >= F.lit(at("01:00:00")))
    assert leading.where(whole_hour).count() < counts.where(whole_hour).count() / 3
