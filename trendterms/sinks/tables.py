"""Durable Parquet tables updated by key: a post table and a ranking archive.

A table is a folder with ``rows`` (one folder for each update, partitioned by
day) and ``versions`` (for each update, the list of day folders that make up
the table after it).  An update writes new day folders first and its version
last.  Until the version is complete readers see the table as it was, so a
crash at any point loses nothing, and the update can simply run again.  Day
folders that an update leaves out stay on disk, where older versions find
them.  One job at a time may update a table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendterms.session import checkpointed

_VERSION_SCHEMA = "day string, folder string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def _day_folders(spark: SparkSession, table_dir: str) -> list[tuple[str, str]]:
    """``(day, folder)`` of the latest complete version."""
    for name in reversed(_names(spark, f"{table_dir}/versions")):
        path = f"{table_dir}/versions/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return [tuple(r) for r in spark.read.schema(_VERSION_SCHEMA).parquet(path).collect()]
    return []


def _day(time: str) -> F.Column:
    return F.coalesce(F.to_date(time).cast("string"), F.lit("none"))


def _rows(spark: SparkSession, table_dir: str, folders: list[tuple[str, str]], schema: StructType) -> DataFrame:
    """The rows of some day folders, with their ``day``."""
    full = StructType(list(schema)).add("day", "string")
    if not folders:
        return spark.createDataFrame([], full)
    return (spark.read.schema(full).option("basePath", f"{table_dir}/rows")
            .parquet(*[f"{table_dir}/rows/{folder}" for _, folder in folders]).select(*full.names))


def read_stored(spark: SparkSession, table_dir: str, schema: StructType | str) -> DataFrame:
    """The table as its latest complete update left it; empty before the first one."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return _rows(spark, table_dir, _day_folders(spark, table_dir), schema).drop("day")


def _update(spark: SparkSession, table_dir: str, rows: DataFrame, unchanged: list[tuple[str, str]]) -> None:
    """Make the table ``rows`` (with their ``day``) and the unchanged day folders."""
    run = f"run={uuid.uuid4().hex}"
    rows.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{table_dir}/rows/{run}")
    written = [(name.removeprefix("day="), f"{run}/{name}")
               for name in _names(spark, f"{table_dir}/rows/{run}") if name.startswith("day=")]
    last = max((int(name) for name in _names(spark, f"{table_dir}/versions")), default=0)
    (spark.createDataFrame(unchanged + written, _VERSION_SCHEMA).coalesce(1)
     .write.parquet(f"{table_dir}/versions/{last + 1:010d}"))


def merge_by_key(spark: SparkSession, table_dir: str, batch: DataFrame, key: str = "post_id",
                 order=("received_at",), removed: DataFrame | None = None) -> None:
    """Upsert ``batch`` into a table keyed by ``key``; per key the smallest ``order`` wins.

    On a tie the stored row wins, so merging a batch again changes nothing.
    Rows are stored by the day of the first ``order`` column.  Of the stored
    rows only key and order are read; only days with a beaten row, or with a
    key in ``removed``, are written anew.  Keys in ``removed`` don't enter
    the table either.
    """
    columns, schema = batch.columns, batch.schema
    folders = _day_folders(spark, table_dir)
    stored = _rows(spark, table_dir, folders, schema)
    known = stored.select(F.col(key).alias("known_key"), F.struct(*order).alias("known_order"), F.col("day").alias("known_day"))
    rest = [c for c in columns if c != key and c not in order]
    first = (batch.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("first"))
             .select(key, *[F.col("first")[c].alias(c) for c in columns if c != key]))
    if removed is not None:
        removed = removed.select(F.col(key).alias("removed_key")).distinct()
        first = first.join(removed, F.col(key) == F.col("removed_key"), "left_anti")
    better = F.col("known_order").isNull() | (F.struct(*order) < F.col("known_order"))
    new = checkpointed(first.join(known, F.col(key).eqNullSafe(F.col("known_key")), "left").where(better))
    out_of_date = new.where(F.col("known_day").isNotNull()).select(F.col(key).alias("old_key"), "known_day")
    if removed is not None:
        out_of_date = checkpointed(out_of_date.union(
            known.join(removed, F.col("known_key") == F.col("removed_key")).select("known_key", "known_day")))
    days = {r[0] for r in out_of_date.select("known_day").distinct().collect()}
    stay = (_rows(spark, table_dir, [f for f in folders if f[0] in days], schema)
            .join(out_of_date.select("old_key"), F.col(key).eqNullSafe(F.col("old_key")), "left_anti"))
    fresh = new.select(*columns, _day(order[0]).alias("day"))
    _update(spark, table_dir, stay.unionByName(fresh), [f for f in folders if f[0] not in days])


def replace_windows(spark: SparkSession, archive_dir: str, rows: DataFrame, first_us: int, last_us: int,
                    window_col: str = "window_end") -> None:
    """Replace every archived window with ``window_end`` in [first, last] by ``rows``.

    The archive is stored by the day of ``window_end``.  Only days that the run
    covers are read and written anew, also those for which it has no rows.
    """
    first, last = (dt.datetime.fromtimestamp(us // 1_000_000, dt.timezone.utc).date().isoformat() for us in (first_us, last_us))
    folders = _day_folders(spark, archive_dir)
    covered = [f for f in folders if first <= f[0] <= last]
    outside = ~F.unix_micros(F.col(window_col)).between(first_us, last_us)
    new = rows.withColumn("day", _day(window_col))
    _update(spark, archive_dir, _rows(spark, archive_dir, covered, rows.schema).where(outside).unionByName(new),
            [f for f in folders if f not in covered])
