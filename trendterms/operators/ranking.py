"""Ranking, top-K, message payloads, per-minute emission and the console report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendterms.operators.windows import TickRange

TOPIC_LONG = "ikazuchi0"          # topic of the 60-minute ranking
TOPIC_SHORT = "ikazuchi0.view"    # topic of the 5-minute ranking
HEADER_LONG = "Popular topics in last 60*60 seconds (%d words):"
HEADER_SHORT = "Popular topics in last short (%d words):"
LINE = "%s (%d tweets)"

WINDOW_KEYS = ("profile", "window_minutes", "window_end")


def rank_terms(counts: DataFrame, keys=WINDOW_KEYS) -> DataFrame:
    """rank = 1, 2, ... by n descending, then term ascending, within each window."""
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc("term"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def top_k(counts: DataFrame, k: int | str = 10, keys=WINDOW_KEYS) -> DataFrame:
    """The first K ranks of each window.  ``k`` may name a per-row column.

    With a constant K, Spark limits each window's rows before the shuffle
    (a partial window-group limit), so hot windows shuffle at most K rows
    per partition.
    """
    ranked = rank_terms(counts, keys)
    limit = F.col(k) if isinstance(k, str) else F.lit(int(k))
    return ranked.where(F.col("rank") <= limit)


def distinct_terms(counts: DataFrame, keys=WINDOW_KEYS) -> DataFrame:
    return counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_terms"))


def payloads(ranking: DataFrame, keys=WINDOW_KEYS) -> DataFrame:
    """``term:n,term:n,`` in rank order, per window with at least one term.

    Groups hold at most K rows, so the collected list is bounded.
    """
    items = F.array_sort(F.collect_list(F.struct("rank", "term", "n")))
    text = F.concat_ws("", F.transform(items, lambda x: F.concat(x["term"], F.lit(":"), x["n"].cast("string"), F.lit(","))))
    return ranking.groupBy(*keys).agg(text.alias("payload"))


def tick_grid(ticks: TickRange, spark, combos: list[dict]) -> DataFrame:
    """Every tick crossed with a small fixed list of key combinations (e.g. profile x length)."""
    grid = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in c.items()]) for c in combos])
    names = list(combos[0].keys())
    return (ticks.frame(spark).select("window_end", F.explode(grid).alias("c"))
            .select(*[F.col("c." + n).alias(n) for n in names], "window_end"))


def tick_emission(payload: DataFrame, ticks: TickRange, combos: list[dict]) -> DataFrame:
    """One row per tick and key combination, payload '' where the window is empty."""
    spark = payload.sparkSession
    grid = tick_grid(ticks, spark, combos)
    keys = list(combos[0].keys()) + ["window_end"]
    return (grid.join(payload, keys, "left")
            .select(*keys, F.coalesce("payload", F.lit("")).alias("payload")))


def topic_of(window_minutes) -> F.Column:
    return F.when(window_minutes == 60, F.lit(TOPIC_LONG)).when(window_minutes == 5, F.lit(TOPIC_SHORT))


def route(emitted: DataFrame, extra=()) -> DataFrame:
    """Messages: the 60-minute payload to the main topic, the 5-minute one to the view topic."""
    return emitted.select(*extra, "window_end", topic_of(F.col("window_minutes")).alias("topic"),
                          F.col("payload").alias("value"))


def console_lines(totals: DataFrame, ranking: DataFrame, extra=()) -> DataFrame:
    """Report lines: line 0 is the header with the distinct-term count, then one per rank.

    ``totals`` has one row per window (``window_minutes, window_end, n_terms``),
    including empty windows.
    """
    header = F.when(F.col("window_minutes") == 60, F.format_string(HEADER_LONG, F.col("n_terms"))) \
        .otherwise(F.format_string(HEADER_SHORT, F.col("n_terms")))
    heads = totals.select(*extra, "window_minutes", "window_end", F.lit(0).alias("line_no"), header.alias("line"))
    body = ranking.select(*extra, "window_minutes", "window_end", F.col("rank").alias("line_no"),
                          F.format_string(LINE, F.col("term"), F.col("n")).alias("line"))
    return heads.unionByName(body)
