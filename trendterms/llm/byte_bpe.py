"""Byte-level BPE encoding of whole texts, long ones in parallel, and decoding.

Pre-tokens are found from left to right, each beginning where the last one
ends.  A long text is therefore cut into overlapping chunks that look for
pre-tokens independently: as soon as two neighbours see a boundary at the same
place, they agree on all that follows.  There the text is cut into pieces,
which are encoded each by itself.  Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendterms.llm.frames import id_and_text, read_table
from trendterms.llm.pretokens import tokenizer_file
from trendterms.llm.token_counts import byte_letters
from trendterms.llm.words import slices

#: How the vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of a chunk, and how far it reads into the next one.
CHUNK, OVERLAP = 250_000, 2_000
#: At the end of a chunk the last characters can be split otherwise than in the whole text.
UNSURE = 4

_SPLIT, _SPACE = regex.compile(SPLIT), regex.compile(r"\s")
_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file, read once by each Python worker."""
    if path not in _encodings:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        _encodings[path] = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path]


def library_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary of a byte-level ``.json`` file, and its own id for each id that the encoding gives.

    Merges are numbered in their order; special tokens come last.
    """
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    of_letter, ids = byte_letters(), parts["model"]["vocab"]
    merges = (m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"])
    tokens = [*of_letter, *(a + b for a, b in merges)]
    ranks = {bytes(map(of_letter.__getitem__, token)): rank for rank, token in enumerate(tokens)}
    special = [(t["content"], t["id"]) for t in parts.get("added_tokens", ())]
    made = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={text: len(tokens) + i for i, (text, _) in enumerate(special)})
    return made, np.array([*map(ids.__getitem__, tokens), *(i for _, i in special)], np.uint32)


def id_lists(ids: list[list[int]]) -> pa.Array:
    ends = np.append(0, np.cumsum([len(i) for i in ids], dtype=np.int64)).astype(np.int32)
    flat = np.fromiter((i for own in ids for i in own), np.int32, int(ends[-1]))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _encoded(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with the column ``text`` replaced by the token ids of each text; a null text has none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(path)
        for batch in slices(batches, "text"):
            ids = id_lists([tokens.encode_ordinary(text or "") for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*batch.schema.names[:-1], "ids"])

    others = [c for c in rows.columns if c != "text"]
    kinds = dict(rows.dtypes)
    return rows.select(*others, "text").mapInArrow(encode, ", ".join([*(f"{c} {kinds[c]}" for c in others), "ids array<int>"]))


def boundaries(text: str) -> list[tuple[int, bool]]:
    """Where pre-tokens begin in the text, and whether they do so whatever stands before.

    A white space after another character always begins a pre-token.  Places
    after white space are left out: it would be split otherwise at the end of a text.
    """
    starts = (m.start() for m in _SPLIT.finditer(text))
    return [(at, _SPACE.match(text, at) is not None) for at in starts if at and not _SPACE.match(text, at - 1)]


def cut_places(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``text_id, cut``: where the texts of ``text_id, nth, text`` can be cut, in characters.

    Chunks begin every ``chunk`` characters and reach ``overlap`` characters into the next one.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, head_sure, tail = [], [], []
            for nth, text in zip(batch.column("nth").to_pylist(), batch.column("text").to_pylist()):
                found = [(at + nth * chunk, at, sure) for at, sure in boundaries(text)]
                head.append([place for place, at, _ in found if at < overlap])
                head_sure.append([place for place, at, sure in found if at < overlap and sure])
                tail.append([place for place, at, _ in found if chunk <= at < len(text) - UNSURE])
            places = [pa.array(x, pa.list_(pa.int64())) for x in (head, head_sure, tail)]
            yield pa.RecordBatch.from_arrays([batch.column("text_id"), batch.column("nth"), *places],
                                             ["text_id", "nth", "head", "head_sure", "tail"])

    seen = chunks.mapInArrow(look, "text_id string, nth int, head array<long>, head_sure array<long>, tail array<long>")
    order = Window.partitionBy("text_id").orderBy("nth")
    met = (seen.withColumn("before", F.lag("tail").over(order)).where("nth > 0")
           .withColumn("sure", F.expr("array_min(array_intersect(head_sure, before))"))
           .withColumn("common", F.expr("array_min(array_intersect(head, before))")))
    # where two chunks don't meet, the later one may be out of step, and then only sure places count
    astray = F.max(F.col("common").isNull()).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (met.select("text_id", F.coalesce("sure", F.when(~astray, F.col("common"))).alias("cut"))
            .where("cut is not null"))


def _encoded_in_pieces(texts: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    """``text_id, ids`` of long texts ``text_id, text``."""
    chunks = (texts.select("text_id", F.posexplode(F.expr(
        f"transform(sequence(0, (char_length(text) - 1) div {chunk}), k -> substring(text, int(k * {chunk} + 1), {chunk + overlap}))"))
        .alias("nth", "text")).repartition("text_id", "nth"))
    cuts = cut_places(chunks, chunk, overlap).groupBy("text_id").agg(F.sort_array(F.collect_set("cut")).alias("cuts"))
    bounded = (texts.join(cuts, "text_id", "left")
               .withColumn("cuts", F.expr("concat(array(0L), coalesce(cuts, array()), array(bigint(char_length(text))))")))
    pieces = (bounded.select("text_id", F.posexplode(F.expr(
        "transform(sequence(0, size(cuts) - 2), i -> substring(text, int(cuts[i] + 1), int(cuts[i + 1] - cuts[i])))"))
        .alias("nth", "text")).repartition("text_id", "nth"))
    return (_encoded(pieces, path).groupBy("text_id").agg(F.array_sort(F.collect_list(F.struct("nth", "ids"))).alias("parts"))
            .select("text_id", F.expr("flatten(transform(parts, p -> p.ids))").alias("ids")))


def encode(docs: DataFrame, vocabulary: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, ids``: the token ids of each row of ``docs`` (``doc_id, text``), without special tokens.

    ``vocabulary`` is the path of a rank file.  A null or empty text has no
    tokens.  Rows that repeat an id, or have none, are encoded each.  Texts of
    more than ``chunk`` characters are encoded once, however often they occur,
    in pieces spread over many tasks.
    """
    rows = id_and_text(docs).withColumnRenamed("id", "doc_id")
    is_long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    long = rows.where(is_long).withColumn("text_id", F.sha2("text", 256))
    texts = long.groupBy("text_id").agg(F.first("text").alias("text"))
    return _encoded(rows.where(~is_long), vocabulary).union(
        long.select("doc_id", "text_id").join(_encoded_in_pieces(texts, vocabulary, chunk, overlap), "text_id").select("doc_id", "ids"))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``encoded`` with a further column ``decoded``: the bytes that their ``ids`` stand for."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(vocabulary)
        for batch in batches:
            column = batch.column("ids").fill_null([])
            ids, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy()
            # one text's ids at a time: as Python numbers they take nine times the memory
            made = pa.array([tokens.decode_bytes(own.tolist()) for own in np.split(ids, np.cumsum(sizes)[:-1])] if len(sizes) else [],
                            pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(join, ", ".join(f"{c} {kind}" for c, kind in encoded.dtypes) + ", decoded binary")


def encoded_documents(spark, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table, with digests of the ids and of what they decode to."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return (decode(encode(read_table(spark, folder, "documents"), vocabulary), vocabulary)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
