"""Labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    folds: int | None = None, held_out: int | None = None) -> DataFrame:
    """At most ``rows`` documents of ``id, text`` with ``label`` and ``weight``, none of the held-out fold.

    The sample is the same for the same rows: those with the smallest hashes of
    their ids, as many of each class.  ``weight`` is how many labelled documents
    each one stands for.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").cast("long").alias("known"), F.col(label).alias("label"))
    if folds:
        known = known.where(fold("known", folds) != held_out)
    total = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        stands_for = max(1.0, total.get(value, 0) / (rows // 2))
        part = (known.where(F.col("label") == value).orderBy(F.xxhash64("known"), "known").limit(rows // 2)
                .withColumn("weight", F.lit(stands_for)))
        chosen = part if chosen is None else chosen.union(part)
    return docs.join(F.broadcast(chosen), F.col("id") == F.col("known")).select("id", "text", "label", "weight")
