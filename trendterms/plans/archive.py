"""A durable archive of every minute's top-K rankings, merged into by later runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendterms.operators.windows import TickRange
from trendterms.plans.context import Context, default_k
from trendterms.plans.pipeline import leading_counts, rankings
from trendterms.sinks.tables import read_stored, replace_windows
from trendterms.sources.posts import post_source


def archive_rankings(ctx: Context, posts: DataFrame, archive_dir: str) -> TickRange:
    """Compute top-K rankings (all profiles, both lengths) of ``posts`` and upsert them.

    Every window of the run's tick range replaces what the archive held for
    it; windows outside the range are kept.  Returns the run's tick range.
    """
    stream = post_source(posts)[0]
    ticks = TickRange.of(stream)
    if ticks.empty:
        return ticks
    k = default_k(ctx)
    top = rankings(leading_counts(ctx.component_rules().terms(stream), ticks, k), k).select("profile", "window_minutes", "window_end", "rank", "term", "n")
    replace_windows(ctx.spark, archive_dir, top, ticks.first_us, ticks.last_us)
    return ticks


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    return read_stored(spark, archive_dir,
                       "profile string, window_minutes int, window_end timestamp, rank int, term string, n long")
