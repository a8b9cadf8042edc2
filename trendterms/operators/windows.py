"""Minute panes, sliding windows and the minute ticks they are reported on.

Terms are first counted per one-minute pane.  A sliding window of length L
ending at tick T is ``[T - L, T)``; its counts are the sum of the panes that
start inside it.  Each pane is expanded once into the window ends it feeds
(L of them per length), so the raw terms are aggregated only once and both
window lengths come from the same panes.

Panes are hash-partitioned by term before the expansion.  The window sums
then group by a superset of the partitioning keys and need no second
shuffle, and a hot term adds at most one pane per minute to its partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
WINDOW_LENGTHS = (60, 5)


def minute_floor(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def plus_minutes(ts: Column, minutes: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + minutes.cast("long") * MINUTE_US)


@dataclass(frozen=True)
class TickRange:
    """Ticks every whole minute from ``first`` through ``last`` (epoch microseconds)."""

    first_us: int | None
    last_us: int | None

    @classmethod
    def of(cls, posts: DataFrame, ts_col: str = "ts") -> "TickRange":
        """Ticks from the minute after the earliest ts through the minute after the latest."""
        row = posts.agg(F.unix_micros(minute_floor(F.min(ts_col))).alias("lo"),
                        F.unix_micros(minute_floor(F.max(ts_col))).alias("hi")).first()
        if row is None or row["lo"] is None:
            return cls(None, None)
        return cls(row["lo"] + MINUTE_US, row["hi"] + MINUTE_US)

    @property
    def empty(self) -> bool:
        return self.first_us is None

    @property
    def count(self) -> int:
        return 0 if self.empty else (self.last_us - self.first_us) // MINUTE_US + 1

    def first(self) -> Column:
        return F.timestamp_micros(F.lit(self.first_us))

    def last(self) -> Column:
        return F.timestamp_micros(F.lit(self.last_us))

    def contains(self, ts: Column) -> Column:
        if self.empty:
            return F.lit(False)
        return ts.between(self.first(), self.last())

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per tick: ``window_end``."""
        ids = spark.range(self.count)
        return ids.select(F.timestamp_micros(F.lit(self.first_us or 0) + F.col("id") * MINUTE_US).alias("window_end"))


def pane_counts(terms: DataFrame, keys=("profile",), ts_col: str = "ts") -> DataFrame:
    """Occurrences per (keys, pane_start, term).  Partial aggregation runs map-side."""
    return (terms.groupBy(*keys, minute_floor(F.col(ts_col)).alias("pane_start"), "term")
            .agg(F.count(F.lit(1)).alias("n")))


def stretches(changes: DataFrame, ticks: TickRange, keys) -> DataFrame:
    """Stretches ``lo`` through ``hi`` inside ``ticks`` with one count ``c`` above 0, from changes ``d`` at minutes ``t``."""
    from pyspark.sql import Window

    points = changes.groupBy(*keys, "t").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*keys).orderBy("t")
    segs = (points.withColumn("c", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("t_next", F.lead("t").over(w))
            .where(F.col("c") > 0))
    count = F.col("c").cast("long").alias("c")
    if ticks.empty:
        return segs.where(F.lit(False)).select(*keys, F.col("t").alias("lo"), F.col("t").alias("hi"), count)
    lo = F.greatest(F.col("t"), ticks.first())
    hi = F.least(F.timestamp_micros(F.unix_micros("t_next") - MINUTE_US), ticks.last())
    return segs.select(*keys, lo.alias("lo"), hi.alias("hi"), count).where(F.col("lo") <= F.col("hi"))


def window_segments(panes: DataFrame, ticks: TickRange, lengths=WINDOW_LENGTHS, keys=("profile",),
                    value: str = "n") -> DataFrame:
    """Constant stretches of each term's window count: keys, window_minutes, term, lo, hi, c.

    A pane starting at minute p counts in the windows ending at p+1 .. p+L,
    so a term's window count changes only where a pane enters (p+1) or
    leaves (p+L+1).  The panes become those change points and a running sum
    per term gives the count ``c`` of every window end in ``[lo, hi]``
    (clipped to ``ticks``; only stretches with c > 0).  Panes are
    partitioned by term once; merging change points and the running sum
    reuse that partitioning.  A hot term adds two change points per minute
    and length to its partition, never its raw rows.
    """
    part = (*keys, "term")
    # by term alone: constant keys (one profile) would hide the partitioning from later steps
    spread = panes.select(*part, "pane_start", value).repartition("term")
    moves = []
    for L in lengths:
        moves.append(F.struct(F.lit(int(L)).alias("w"), F.lit(1).alias("k"), F.col(value).alias("d")))
        moves.append(F.struct(F.lit(int(L)).alias("w"), F.lit(int(L) + 1).alias("k"), (-F.col(value)).alias("d")))
    events = (spread.select(*part, "pane_start", F.explode(F.array(*moves)).alias("m"))
              .select(*part, F.col("m.w").alias("window_minutes"),
                      plus_minutes(F.col("pane_start"), F.col("m.k")).alias("t"), F.col("m.d").alias("d")))
    return stretches(events, ticks, (*part, "window_minutes")).select(*keys, "window_minutes", "term", "lo", "hi", "c")


def expand_segments(segs: DataFrame, keys=("profile",), value: str = "n") -> DataFrame:
    """One row per window end of each stretch: keys, window_minutes, window_end, term, n."""
    ends = F.sequence(F.col("lo"), F.col("hi"), F.expr("interval 1 minute"))
    return segs.select(*keys, "window_minutes", F.explode(ends).alias("window_end"), "term",
                       F.col("c").alias(value))


def sliding_counts(panes: DataFrame, ticks: TickRange, lengths=WINDOW_LENGTHS, keys=("profile",),
                   value: str = "n") -> DataFrame:
    """Counts over ``[T - L, T)`` for every tick T and length L: keys, window_minutes, window_end, term, n.

    Only windows with a count are returned, and only ticks inside ``ticks``.
    Every (term, window) row is produced once from the constant stretches of
    :func:`window_segments`, without aggregating an L-fold copy of the panes.
    """
    return expand_segments(window_segments(panes, ticks, lengths, keys, value), keys, value)


def busy_windows(panes: DataFrame, ticks: TickRange, least: int, short: int = 5, long: int = 60) -> DataFrame:
    """Windows in which a term has ``least`` occurrences in the last ``short`` minutes: window_end, term, n_short, n_long.

    Both counts are running sums over the same change points of a term, so
    the windows of the two lengths needn't be joined, and only stretches with
    enough occurrences are expanded.
    """
    from pyspark.sql import Window

    n = F.col("n")
    moves = F.array(*[F.struct(F.lit(k).alias("k"), a.alias("short"), b.alias("long"))
                      for k, a, b in ((1, n, n), (short + 1, -n, F.lit(0)), (long + 1, F.lit(0), -n))])
    points = (panes.select("term", "pane_start", "n").repartition("term")
              .select("term", "pane_start", F.explode(moves).alias("m"))
              .groupBy("term", plus_minutes(F.col("pane_start"), F.col("m.k")).alias("t"))
              .agg(F.sum("m.short").alias("short"), F.sum("m.long").alias("long")))
    w = Window.partitionBy("term").orderBy("t")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    stretches = points.select("term", "t", F.sum("short").over(so_far).alias("n_short"), F.sum("long").over(so_far).alias("n_long"),
                              F.lead("t").over(w).alias("t_next")).where(F.col("n_short") >= max(1, least))
    if ticks.empty:
        return stretches.where(F.lit(False)).select(F.col("t").alias("window_end"), "term", "n_short", "n_long")
    lo = F.greatest(F.col("t"), ticks.first())
    hi = F.least(F.timestamp_micros(F.unix_micros("t_next") - MINUTE_US), ticks.last())
    ends = F.sequence("lo", "hi", F.expr("interval 1 minute"))
    return (stretches.select("term", "n_short", "n_long", lo.alias("lo"), hi.alias("hi")).where("lo <= hi")
            .select(F.explode(ends).alias("window_end"), "term", "n_short", "n_long"))


def window_membership(rows: DataFrame, ticks: TickRange, length: int, ts_col: str = "ts") -> DataFrame:
    """Each row once per window end T with ``ts`` in ``[T - length, T)`` and T inside ``ticks``."""
    pane = minute_floor(F.col(ts_col))
    out = rows.withColumn("window_end", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(int(length))), lambda k: plus_minutes(pane, k))))
    return out.where(ticks.contains(F.col("window_end")))


def distinct_from_segments(segs: DataFrame, ticks: TickRange, keys=("profile",)) -> DataFrame:
    """Distinct terms per window (keys, window_minutes, window_end, n_terms), ticks with terms only.

    Each stretch adds one term from ``lo`` through ``hi``: +1 at ``lo`` and
    -1 a minute after ``hi``.  Summing these per minute aggregates partially
    before the shuffle, leaving at most one row per tick and length; a running
    sum over those rows gives the count at every change, which holds until
    the next change.  No window row of any term is expanded.
    """
    from pyspark.sql import Window

    wkeys = [*keys, "window_minutes"]
    moves = F.array(F.struct(F.col("lo").alias("t"), F.lit(1).alias("d")),
                    F.struct(plus_minutes(F.col("hi"), F.lit(1)).alias("t"), F.lit(-1).alias("d")))
    deltas = (segs.select(*wkeys, F.explode(moves).alias("m"))
              .groupBy(*wkeys, F.col("m.t").alias("t")).agg(F.sum("m.d").alias("d")))
    w = Window.partitionBy(*wkeys).orderBy("t")
    steps = (deltas.withColumn("n", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("t_next", F.lead("t").over(w))
             .where((F.col("n") > 0) & F.col("t_next").isNotNull()))
    ends = F.sequence(F.col("t"), F.timestamp_micros(F.unix_micros("t_next") - MINUTE_US), F.expr("interval 1 minute"))
    out = steps.select(*wkeys, F.explode(ends).alias("window_end"), F.col("n").cast("long").alias("n_terms"))
    return out.where(ticks.contains(F.col("window_end")))


def leading_segments(segs: DataFrame, ticks: TickRange, k: int, keys=("profile",)) -> DataFrame:
    """The stretches that can hold one of the ``k`` largest counts of a window; most rare terms drop out.

    Counts are graded, two grades for each doubling.  The terms of each grade
    are counted per window as in :func:`distinct_from_segments`.  Once the upper
    grades of a window hold ``k`` terms, no lower one can reach the first ``k``.
    Each hour keeps the lowest such grade of its windows, and stretches are cut
    at full hours to be compared with it.  ``segs`` is read twice, so it should be stored.
    """
    from pyspark.sql import Window

    groups = [*keys, "window_minutes"]
    graded = segs.withColumn("grade", F.floor(2 * F.log2("c")).cast("int"))
    terms = distinct_from_segments(graded, ticks, (*keys, "grade"))
    so_far = F.sum("n_terms").over(Window.partitionBy(*groups, "window_end").orderBy(F.desc("grade")))
    enough = (terms.withColumn("enough", F.when(so_far >= k, F.col("grade")))
              .groupBy(*groups, "window_end").agg(F.coalesce(F.max("enough"), F.lit(0)).alias("enough")))
    hours = enough.groupBy(*groups, F.date_trunc("hour", "window_end").alias("hour")).agg(F.min("enough").alias("least"))
    within = F.sequence(F.date_trunc("hour", "lo"), F.date_trunc("hour", "hi"), F.expr("interval 1 hour"))
    return (graded.withColumn("hour", F.explode(within)).join(F.broadcast(hours), [*groups, "hour"]).where("grade >= least")
            .select(*groups, "term", F.greatest("lo", "hour").alias("lo"),
                    F.least(F.col("hi"), plus_minutes(F.col("hour"), F.lit(59))).alias("hi"), "c"))
