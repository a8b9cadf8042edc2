"""Packing tokenized documents into training sequences of one length.

Each document is cut into full sequences and a rest.  The rests are placed by
a cutting-stock program over the histogram of their lengths; its patterns are
then given to the documents by their rank among those of the same length.
Only the histogram and the patterns pass through Spark's driver, and both are
bounded by the sequence length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendterms.llm.byte_bpe import library_encoding
from trendterms.llm.cutting_stock import filling_patterns
from trendterms.llm.frames import id_and_text, kept, read_table
from trendterms.llm.pretokens import tokenizer_file
from trendterms.llm.words import slices

END_ID = 0

_encodings: dict[str, tuple[tiktoken.Encoding, np.ndarray]] = {}


def encode_texts(texts: list[str | None], path: str) -> list[bytes]:
    """Token ids of whole texts as little-endian 32-bit numbers, without added tokens."""
    if path not in _encodings:
        _encodings[path] = library_encoding(path)
    tokens, own_id = _encodings[path]
    return [own_id[tokens.encode_to_numpy(text or "", allowed_special="all")].astype("<u4").tobytes() for text in texts]


def token_pieces(docs: DataFrame, path: str, capacity: int) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens``: full sequences and a rest of each ``id, text``."""
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for name, ids in zip(batch.column("id").to_pylist(), encode_texts(batch.column("text").to_pylist(), path)):
                ids += end
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start:start + 4 * capacity]
                    rows.append((name, start // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _slots(histogram: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """For each length, rows of first rank, first sequence, pieces a sequence and offset of the first."""
    lengths = np.array(sorted(histogram), np.int64)
    slots, placed, sequence = defaultdict(list), defaultdict(int), 0
    for pattern, times in filling_patterns(lengths, np.array([histogram[n] for n in lengths.tolist()], np.int64), capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            slots[length].append((placed[length], sequence, n, offset))
            placed[length] += n * times
            offset += n * length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def pack(docs: DataFrame, capacity: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Place all tokens of ``docs`` (``doc_id, text``) in sequences of at most ``capacity``.

    One row for each piece of a document: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``.  Every document ends with id 0, so a null
    or empty text has one token.  Rows that repeat an id are packed each.
    """
    path = vocabulary or tokenizer_file("byte_bpe_50k.json")
    made = kept(token_pieces(id_and_text(docs), path, capacity))
    # rank within a length, over parts of bounded size: many documents may have the same length
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) * 4
    salted = made.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int"))
    sizes = salted.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = kept(sizes.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.sparkContext.broadcast(_slots(histogram, capacity))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    ranked = (salted.withColumn("nth", F.row_number().over(within) - 1)
              .join(sizes.drop("n"), ["length", "part"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("earlier") + F.col("nth")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros((2, len(length)), np.int64)
            for one in np.unique(length):
                here = np.flatnonzero(length == one)
                table = slots.value[int(one)]
                first, base, n, begin = table[np.searchsorted(table[:, 0], rank[here], side="right") - 1].T
                sequence[here] = base + (rank[here] - first) // n
                offset[here] = begin + (rank[here] - first) % n * one
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                    "sequence_id long, offset long")


def packed_documents(spark, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 1,024 tokens."""
    return pack(read_table(spark, folder, "documents"))
