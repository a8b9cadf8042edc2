"""Bounded-memory frequency summaries.

``heavy_hitters`` finds every value whose count is at least ``phi * N`` in
one pass over a column.  Each partition keeps a Misra-Gries summary of at
most ``ceil(1 / epsilon)`` counters, updated batch by batch; a summary
undercounts any value by at most ``epsilon`` times the partition's rows.
The per-partition summaries are then summed with a normal Spark
aggregation, so the total undercount stays below ``epsilon * N``.
Reporting values whose summed estimate reaches ``(phi - epsilon) * N``
therefore returns every true heavy hitter and nothing below
``(phi - epsilon) * N``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendterms.operators.windows import TickRange, expand_segments, plus_minutes, sliding_counts, window_segments
from trendterms.session import checkpointed


def _misra_gries(capacity: int, column: str):
    def summarize(batches):
        counters: dict = {}
        rows = 0
        for batch in batches:
            values = batch[column].dropna()
            rows += len(batch)
            for value, n in values.value_counts(sort=False).items():
                counters[value] = counters.get(value, 0) + int(n)
            if len(counters) > capacity:
                # subtract the (capacity+1)-th largest count from every counter
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: c - cut for k, c in counters.items() if c > cut}
        out = pd.DataFrame({"value": list(counters.keys()), "est": list(counters.values())})
        out = pd.concat([out, pd.DataFrame({"value": [None], "est": [rows]})], ignore_index=True)
        yield out
    return summarize


def heavy_hitters(df: DataFrame, column: str, phi: float = 0.001, epsilon: float = 0.0001) -> DataFrame:
    """Rows (``column``, est_n) for every value with count >= phi * N.

    ``est_n`` is within ``epsilon * N`` of the exact count (never above it).
    """
    if not 0 < epsilon < phi:
        raise ValueError("need 0 < epsilon < phi")
    capacity = math.ceil(1.0 / epsilon)
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _misra_gries(capacity, column), "value string, est long")
    # the null-value row of each summary carries that partition's row count
    totals = checkpointed(summaries.groupBy("value").agg(F.sum("est").alias("est")))
    # exactly one row: the total, joined on a constant key as a one-row broadcast
    n_rows = totals.where(F.col("value").isNull()).select(F.lit(1).alias("one"), F.col("est").alias("n_total"))
    kept = totals.where(F.col("value").isNotNull()).withColumn("one", F.lit(1)).join(F.broadcast(n_rows), "one")
    return (kept.where(F.col("est") >= (phi - epsilon) * F.col("n_total"))
            .select(F.col("value").alias(column), F.col("est").cast("long").alias("est_n")))


def pane_summaries(panes: DataFrame, error: float = 0.001) -> DataFrame:
    """The most frequent terms of each minute: pane_start, term, n, for panes of the same columns.

    A minute keeps ``1 / error`` terms at most, and one row with a null term and
    the occurrences of all of its terms.  A term that is left out has no more
    than ``error`` times these, so sums over any minutes are too small by at
    most ``error`` times all their occurrences, and never too large.
    """
    size = math.ceil(1 / error)
    by_count = Window.partitionBy("pane_start").orderBy(F.desc("n"), "term")
    kept = (panes.where("term is not null").withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= size)
            .select("pane_start", "term", "n"))
    totals = panes.groupBy("pane_start").agg(F.sum("n").alias("n")).select("pane_start", F.lit(None).cast("string").alias("term"), "n")
    return kept.union(totals)


def sliding_heavy_hitters(summaries: DataFrame, ticks: TickRange, lengths, phi: float = 0.01, error: float = 0.001) -> DataFrame:
    """Frequent terms of every window from ``pane_summaries``: window_minutes, window_end, term, est_n.

    Each term with at least ``phi`` of a window's occurrences is reported, and
    none with less than ``phi - error``.  ``est_n`` is too small by at most
    ``error`` times the window's occurrences.  A term's count stays the same for
    stretches of time, and only hours in which it can be frequent are expanded
    into their minutes.
    """
    hour, share = F.date_trunc("hour", "window_end").alias("hour"), phi - error
    # the null terms of the summaries are the totals
    totals = (sliding_counts(summaries.where("term is null").withColumn("term", F.lit("")), ticks, lengths, ())
              .select("window_minutes", "window_end", F.col("n").alias("total")))
    least = totals.groupBy("window_minutes", hour).agg(F.min("total").alias("least"))
    hours = F.sequence(F.date_trunc("hour", "lo"), F.date_trunc("hour", "hi"), F.expr("interval 1 hour"))
    possible = (window_segments(summaries.where("term is not null"), ticks, lengths, ())
                .withColumn("hour", F.explode(hours)).join(least, ["window_minutes", "hour"]).where(F.col("c") >= share * F.col("least"))
                .withColumn("lo", F.greatest("lo", "hour")).withColumn("hi", F.least("hi", plus_minutes(F.col("hour"), F.lit(59)))))
    return (expand_segments(possible, (), "est_n").join(totals, ["window_minutes", "window_end"])
            .where(F.col("est_n") >= share * F.col("total")).select("window_minutes", "window_end", "term", "est_n"))
