"""The trending job with everything it delivers: messages, report and what was set aside."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendterms.operators import ranking as rk
from trendterms.operators.windows import (
    WINDOW_LENGTHS, distinct_from_segments, expand_segments, leading_segments, pane_counts, window_segments,
)
from trendterms.plans.context import Context
from trendterms.plans.pipeline import rankings
from trendterms.sinks.console import print_lines, prints_report
from trendterms.sinks.kafka import publisher
from trendterms.sources.dictionary import dictionary_rejects
from trendterms.sources.posts import post_source

SERVERS = "spark.trendterms.kafka.bootstrap.servers"


def set_aside_rejects(ctx: Context, folder: str, files=None) -> None:
    """Write the malformed lines of the dictionary files, one folder a file."""
    dictionary_rejects(ctx.tables.dict_lines(), files).write.partitionBy("file_name").parquet(folder)


def deliver_trending(ctx: Context, profile: str, out_dir: str, config: str = "default",
                     publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Rank a profile's terms for every minute and write all results below ``out_dir``.

    ``messages`` holds one row per window end and topic, ``report`` the console
    lines, ``quarantine/posts`` the posts without text and
    ``quarantine/dictionary`` the malformed lines of the configured dictionary.
    Messages are also sent when ``publish`` or the session's queue servers are
    given, and the report is printed when the session asks for it.  Terms are
    counted once; messages and report come from the stored window counts.
    """
    spark, settings, ticks = ctx.spark, ctx.settings(config), ctx.ticks()
    stream, no_text = post_source(ctx.posts())
    no_text.write.parquet(f"{out_dir}/quarantine/posts")
    set_aside_rejects(ctx, f"{out_dir}/quarantine/dictionary", [settings.dictionary_file] if settings.dictionary_file else [])

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")

    segments = stored(window_segments(pane_counts(ctx.config_rules(settings, (profile,)).terms(stream)), ticks), "stretches")
    ranking = stored(rankings(expand_segments(leading_segments(segments, ticks, settings.k)), settings.k), "rankings")
    combos = [{"profile": profile, "window_minutes": length} for length in WINDOW_LENGTHS]
    messages = stored(rk.route(rk.tick_emission(rk.payloads(ranking), ticks, combos)), "messages")
    totals = (rk.tick_grid(ticks, spark, combos).join(distinct_from_segments(segments, ticks), list(rk.WINDOW_KEYS), "left")
              .withColumn("n_terms", F.coalesce("n_terms", F.lit(0))))
    report = stored(rk.console_lines(totals, ranking), "report")
    publish = publish or publisher(spark.conf.get(SERVERS, None))
    if publish:
        publish(messages)
    if prints_report(spark):
        print_lines(report)
    return messages
