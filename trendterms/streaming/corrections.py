"""Rankings by posting time that are issued at once and corrected whenever late posts change them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendterms.operators import ranking as rk
from trendterms.plans.pipeline import TermRules
from trendterms.session import checkpointed
from trendterms.streaming.engine import _batch_path, _exists, _trigger, _write_partition

#: Minutes that a ranking covers, and its length.
LENGTH, TOP = 60, 10

PANES = "posted long, known long, term string, n long, batch_id long"
CHANGES = "window_end timestamp, issued_at timestamp, change string, rank int, term string, n long"


def arrival_panes(terms: DataFrame) -> DataFrame:
    """Occurrences (created_at, received_at, term) counted by posting minute and by the minute from which they are known."""
    minute = lambda c: F.expr(f"unix_seconds({c}) div 60")
    return (terms.where("created_at is not null and term is not null")
            .groupBy(minute("created_at").alias("posted"), (minute("received_at") + 1).alias("known"), "term")
            .agg(F.count("*").alias("n")))


def ranking_changes(panes: DataFrame, after: int | None, until: int, length: int = LENGTH, top: int = TOP) -> DataFrame:
    """What changes in the rankings between the minutes ``after`` and ``until`` (minutes since 1970).

    ``panes`` are those of ``arrival_panes``.  A ranking is issued at its window's
    end; what is known later makes new versions of it.  Counts only grow, so
    a version can only hold terms of the first one's top and late ones that reach its last place.
    """
    begun = F.greatest("w", F.lit(after)) if after is not None else F.col("w")
    # at most two changes of a first version's count for each pane; only what is known later is spread over its windows
    known = F.greatest("known", F.col("posted") + 1)
    enters = F.when(F.col("known") <= F.lit(after).cast("long"), F.col("posted") + 1).otherwise(known)
    moves = F.array(F.struct(enters.alias("t"), F.col("n").alias("d")),
                    F.struct((F.col("posted") + length + 1).alias("t"), (-F.col("n")).alias("d")))
    points = (panes.where(enters <= F.col("posted") + length).select("term", F.explode(moves).alias("p"))
              .groupBy("term", F.col("p.t").alias("t")).agg(F.sum("p.d").alias("d")))
    by_time = Window.partitionBy("term").orderBy("t")
    first = checkpointed(
        points.select("term", "t", F.sum("d").over(by_time).alias("n"), F.lead("t").over(by_time).alias("until"))
        .where(F.col("n") > 0).where(F.col("t") <= until)
        .select("term", "n", F.explode(F.sequence("t", F.least(F.col("until") - 1, F.lit(until)))).alias("w")))
    late = (panes.where(F.col("known") > F.greatest(F.col("posted") + 1, F.lit(after)))
            .withColumn("w", F.explode(F.expr(f"sequence(posted + 1, least(known - 1, posted + {length}))")))
            .where((F.col("known") <= until) & (F.col("known") > begun))
            .groupBy("w", "term", F.col("known").alias("m")).agg(F.sum("n").alias("n")))
    late = checkpointed(late)
    if after is not None:
        moved = late.select("w").distinct()
        first = first.where(F.col("w") > after).unionByName(first.where(F.col("w") <= after).join(moved, "w", "left_semi"))
    # counts only grow: a term that ends below the first version's last place never takes one
    top_first = rk.top_k(first, top, ("w",))
    bar = top_first.where(F.col("rank") == top).select("w", F.col("n").alias("bar"))
    grown = (late.groupBy("w", "term").agg(F.sum("n").alias("more")).join(first, ["w", "term"], "left").join(bar, "w", "left")
             .where(F.col("more") + F.coalesce("n", F.lit(0)) >= F.coalesce("bar", F.lit(0))))
    named = checkpointed(top_first.select("w", "term").union(grown.select("w", "term")).distinct())
    late = late.join(named, ["w", "term"], "left_semi")
    sums = first.join(named, ["w", "term"], "left_semi").select("w", "term", begun.alias("m"), "n").union(late.select("w", "term", "m", "n"))
    versions = (first.select("w").union(late.select("w")).distinct().select("w", begun.alias("m"))
                .union(late.select("w", "m")).distinct())
    order = Window.partitionBy("w").orderBy("m")
    versions = (versions.withColumn("v", F.row_number().over(order)).withColumn("next_m", F.lead("m").over(order)))
    counted = (named.join(versions, "w").join(sums, ["w", "term", "m"], "left")
               .withColumn("n", F.sum("n").over(Window.partitionBy("w", "term").orderBy("m"))).where("n > 0"))
    ranked = rk.top_k(counted, top, ("w", "m"))
    # a line that stays the same through several versions is issued with the first and withdrawn after the last
    same = Window.partitionBy("w", "rank", "term", "n").orderBy("v")
    lines = (ranked.withColumn("is_new", F.coalesce(F.lag("v").over(same) != F.col("v") - 1, F.lit(True)))
             .withColumn("is_last", F.coalesce(F.lead("v").over(same) != F.col("v") + 1, F.lit(True))))
    known_before = F.lit(False) if after is None else (F.col("v") == 1) & (F.col("w") <= after)
    changes = F.array_compact(F.array(
        F.when(F.col("is_new") & ~known_before, F.struct(F.lit("issue").alias("change"), F.col("m").alias("at"))),
        F.when(F.col("is_last") & F.col("next_m").isNotNull(), F.struct(F.lit("withdraw").alias("change"), F.col("next_m").alias("at")))))
    return (lines.select("w", "rank", "term", "n", F.explode(changes).alias("c"))
            .select(F.timestamp_seconds(F.col("w") * 60).alias("window_end"), F.timestamp_seconds(F.col("c.at") * 60).alias("issued_at"),
                    "c.change", "rank", "term", "n"))


def start_ranking_corrections(posts: DataFrame, rules: TermRules, out_dir: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Append the changes of every minute's hourly ranking to ``<out_dir>/changes``.

    Posts must arrive in order.  Counts by posting minute are kept, as a ranking
    of any age can change; a batch reads those from the oldest minute that
    its late posts touch.  Each batch writes folders of its own, so one that is
    repeated after a failure replaces what it wrote.
    """
    one = TermRules(rules.tokenizer, rules.keywords, rules.text_rules, rules.gate_pattern, ("dictionary",), rules.min_length)
    panes_path, marks_path = f"{out_dir}/panes", f"{out_dir}/marks"

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        path = _batch_path(marks_path, batch_id - 1)
        after = spark.read.schema("minute long").parquet(path).first()[0] if _exists(spark, path) else None
        latest = batch.agg(F.expr("unix_seconds(max(received_at)) div 60")).first()[0]
        until = max((m for m in (after, latest) if m is not None), default=None)
        terms = one.terms(batch.where("text is not null"), keep=("created_at", "received_at"))
        _write_partition(arrival_panes(terms), panes_path, batch_id)
        batch.unpersist()
        if until is not None and until != after:
            panes = spark.read.schema(PANES).parquet(panes_path).where(F.col("batch_id") <= batch_id)
            if after is not None:
                oldest = panes.where(F.col("known") > after).agg(F.min("posted")).first()[0]
                panes = panes.where(F.col("posted") > min(after if oldest is None else oldest, after) - LENGTH)
            _write_partition(ranking_changes(panes, after, until), f"{out_dir}/changes", batch_id)
        _write_partition(spark.createDataFrame([(until,)], "minute long"), marks_path, batch_id)

    writer = posts.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_ranking_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """All changes so far; applied in the order of ``issued_at``, withdrawals first, they leave the rankings as they stand."""
    return spark.read.schema(CHANGES).parquet(f"{out_dir}/changes").drop("batch_id")
