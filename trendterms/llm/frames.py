"""Helpers for frames that several operators of this package need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendterms.session import work_root


def kept(frame: DataFrame) -> DataFrame:
    """The rows computed once and stored in the shared checkpoint folder.

    Later reads survive the loss of an executor and do not repeat the work.
    """
    root = work_root(frame.sparkSession)
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return frame.checkpoint()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(frame: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id and the text, under the names ``id`` and ``text``."""
    return frame.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, or something like it if the frame has such a column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
