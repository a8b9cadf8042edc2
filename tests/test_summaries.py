"""Frequent terms of sliding windows from bounded summaries against exact counts."""

import collections
import datetime as dt
import random

from trendterms.operators.sketches import pane_summaries, sliding_heavy_hitters
from trendterms.operators.windows import TickRange
from trendterms.plans import trending

START = dt.datetime(2026, 4, 17, 22, 30)
MINUTE = dt.timedelta(minutes=1)


def windows(panes, last, length):
    """Exact counts of each window end; panes are {minute: {term: n}}."""
    for tick in range(1, last + 2):
        count = collections.Counter()
        for minute in range(max(0, tick - length), tick):
            count.update(panes.get(minute, {}))
        yield tick, count


def check(rows, panes, last, lengths, phi, error):
    got = collections.defaultdict(dict)
    for r in rows:
        assert r["term"] not in got[r["window_minutes"], r["window_end"]]
        got[r["window_minutes"], r["window_end"]][r["term"]] = r["est_n"]
    lossy = 0
    for length in lengths:
        for tick, exact in windows(panes, last, length):
            found, total = got.pop((length, START + tick * MINUTE), {}), sum(exact.values())
            assert {t for t, n in exact.items() if n >= phi * total} <= found.keys()
            for term, n in found.items():
                assert exact[term] >= (phi - error) * total - 1e-9 and 0 <= exact[term] - n <= error * total
                lossy += n != exact[term]
    assert not got
    return lossy


def test_frequent_terms_stay_within_the_error(spark):
    pick, panes = random.Random(7), {}
    for minute in range(200):
        # a quiet stretch, and terms whose share changes with time
        if not 70 <= minute < 140:
            draws = [f"t{int(pick.paretovariate(0.5 + minute / 200)) % 300}" for _ in range(pick.choice([3, 60, 900]))]
            # zz is rare at first, so that summaries leave it out, and frequent later
            panes[minute] = collections.Counter(draws + ["zz"] * (1 if minute < 150 else 90))
    rows = [(START + m * MINUTE, t, n) for m, counts in panes.items() for t, n in counts.items()]
    frame = spark.createDataFrame(rows, "pane_start timestamp, term string, n long")
    us = [int((START + m * MINUTE).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6) for m in (1, 200)]
    for phi, error, loses in ((0.05, 0.02, True), (0.01, 0.001, False)):
        summaries = pane_summaries(frame, error)
        assert summaries.where("term is not null").groupBy("pane_start").count().agg({"count": "max"}).first()[0] <= 1 / error
        found = sliding_heavy_hitters(summaries, TickRange(*us), (60, 150), phi, error).collect()
        assert (check(found, panes, 199, (60, 150), phi, error) > 0) == loses


def test_no_terms_give_no_rows(spark):
    none = spark.createDataFrame([], "pane_start timestamp, term string, n long")
    assert sliding_heavy_hitters(pane_summaries(none), TickRange(None, None), (60,)).collect() == []


def test_sliding_top_terms_equal_exact_counts_on_a_small_feed(spark, sf001):
    exact = collections.defaultdict(dict)
    for r in trending.sliding_counts_60m(spark, sf001).where("profile = 'nouns'").collect():
        exact[r["window_end"]][r["term"]] = r["n"]
    found = [r for r in trending.approx_sliding_top_terms(spark, sf001).collect() if r["window_minutes"] == 60]
    want = {(end, t, n) for end, counts in exact.items() for t, n in counts.items() if n >= 0.01 * sum(counts.values())}
    assert want <= {(r["window_end"], r["term"], r["est_n"]) for r in found}
    assert all(exact[r["window_end"]][r["term"]] == r["est_n"] for r in found) and found
