"""Aligning the tokens of two tokenizers over a corpus.

Texts are shuffled by their whole content, so that each distinct text is
tokenized and aligned once.  Tokens that end at the same byte cut a text into
groups; tokens of the two vocabularies in one group are linked.  Links are
counted over the corpus, a text as often as it occurs, and the measures of a
text are joined to all documents that have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendterms.llm.byte_bpe import library_encoding
from trendterms.llm.frames import read_table
from trendterms.llm.pretokens import tokenizer_file
from trendterms.llm.words import slices
from trendterms.session import run_folder

#: Bytes of text that are aligned at once.
SLICE_BYTES = 500_000
#: The most frequent pairs, which hold most links, are joined without a shuffle.  An entry takes about 30 bytes.
FREQUENT = 100_000
#: Ids of the second vocabulary fit below this.
_SHIFT = 1 << 24


@dataclass
class Vocabulary:
    """A tokenizer as functions: ids of whole texts, and the bytes of each id."""

    encode: object
    token_bytes: list[bytes]

    def __post_init__(self) -> None:
        self.size = np.array([len(b) for b in self.token_bytes], np.int64)


def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE file (``.json``); texts get a space in front."""
    tokens, own_id = library_encoding(path)
    token_bytes = [b""] * (int(own_id.max()) + 1)
    for spelled in tokens.token_byte_values():
        token_bytes[own_id[tokens.encode_single_token(spelled)]] = spelled
    return Vocabulary(lambda texts: [own_id[tokens.encode_ordinary(" " + text)].astype(np.int64) for text in texts], token_bytes)


def piece_vocabulary(path: str) -> Vocabulary:
    """A sentencepiece file (``.model``), which puts a space in front itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    token_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return Vocabulary(lambda texts: [np.array(ids, np.int64) for ids in model.encode(texts, num_threads=1)], token_bytes)


class Aligner:
    """Aligns texts in the two vocabularies."""

    def __init__(self, first: str, second: str) -> None:
        self.first, self.second = byte_level_vocabulary(first), piece_vocabulary(second)
        # every id with what can follow it: the next id of its side, the other side, or the next group
        self.shown = [f"{i}{mark}" for i in range(max(len(self.first.size), len(self.second.size))) for mark in ",|;"]

    def _tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text on both sides; none where they don't spell the text."""
        sides = []
        for vocabulary in (self.first, self.second):
            spell = vocabulary.token_bytes.__getitem__
            ids = vocabulary.encode(texts)
            sides.append((ids, [b"".join(map(spell, own.tolist())) == b" " + t.encode() for own, t in zip(ids, texts)]))
        (a, good_a), (b, good_b) = sides
        none = np.zeros(0, np.int64)
        return tuple([own if x and y else none for own, x, y in zip(ids, good_a, good_b)] for ids in (a, b))

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Numbers of tokens, groups and links of each text, its groups as text, and its distinct links with how often each occurs."""
        n = len(texts)
        ids_a, ids_b = self._tokens(texts)
        n_a, n_b = (np.array([len(i) for i in ids], np.int64) for ids in (ids_a, ids_b))
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        end_a, end_b = np.cumsum(self.first.size[a]), np.cumsum(self.second.size[b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        text_of = np.repeat(np.arange(n), n_a)[np.searchsorted(end_a, ends)]
        in_a, in_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
        made = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text_of, minlength=n),
                "n_links": np.bincount(text_of, in_a * in_b, n).astype(np.int64)}
        return {k: pa.array(v) for k, v in made.items()} | {
            "groups": pa.array(self._shown_groups(a, b, group_a, group_b, in_a, in_b, n_a + n_b), pa.string()),
            **self._links(a, b, group_a, group_b, text_of, n)}

    def _shown_groups(self, a, b, group_a, group_b, in_a, in_b, sizes) -> list[str]:
        before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        code = np.zeros(len(a) + len(b), np.int64)
        last_a, last_b = np.append(group_a[1:] != group_a[:-1], True)[:len(a)], np.append(group_b[1:] != group_b[:-1], True)[:len(b)]
        code[np.arange(len(a)) + before_b[group_a]] = 3 * a + last_a
        code[np.arange(len(b)) + (before_a + in_a)[group_b]] = 3 * b + 2 * last_b
        show, code, cuts = self.shown.__getitem__, code.tolist(), np.append(0, np.cumsum(sizes)).tolist()
        return ["".join(map(show, code[i:j]))[:-1] for i, j in zip(cuts, cuts[1:])]

    @staticmethod
    def _links(a, b, group_a, group_b, text_of, n) -> dict[str, pa.Array]:
        """All pairs of distinct ids within each group, added up for each text."""
        own_a, times_a = np.unique(group_a * _SHIFT + a, return_counts=True)
        own_b, times_b = np.unique(group_b * _SHIFT + b, return_counts=True)
        of_a = own_a // _SHIFT
        first = np.searchsorted(own_b, of_a * _SHIFT)
        width = np.searchsorted(own_b, (of_a + 1) * _SHIFT) - first
        left = np.repeat(np.arange(len(own_a)), width)
        right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(first, width)
        pair, times = own_a[left] % _SHIFT * _SHIFT + own_b[right] % _SHIFT, times_a[left] * times_b[right]
        text = text_of[of_a[left]]
        order = np.lexsort((pair, text))
        pair, text, times = pair[order], text[order], times[order]
        new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1]))[:len(pair)])
        ends = pa.array(np.append(0, np.cumsum(np.bincount(text[new], minlength=n))).astype(np.int32))
        total = np.add.reduceat(times, new) if len(new) else times
        return {"pairs": pa.ListArray.from_arrays(ends, pa.array(pair[new])), "times": pa.ListArray.from_arrays(ends, pa.array(total.astype(np.int32)))}


_aligners: dict[tuple[str, str], Aligner] = {}


def align_texts(texts: DataFrame, first: str, second: str) -> DataFrame:
    """The alignment of each row of ``text, copies``; ``text`` gives way to ``text_id``, its SHA-256.

    Adds ``n_a, n_b, n_groups, n_links``, ``groups`` (the ids of both sides as
    ``a1,a2|b1;a3|b2``) and the distinct links: ``pairs`` (first id times 2^24
    plus second id) with ``times``, how often each occurs.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first, second) not in _aligners:
            _aligners[first, second] = Aligner(first, second)
        for batch in slices(batches, "text", SLICE_BYTES):
            made = _aligners[first, second].align(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("text_id"), batch.column("copies"), *made.values()],
                                             ["text_id", "copies", *made])

    return (texts.select(F.sha2("text", 256).alias("text_id"), "copies", "text")
            .mapInArrow(align, "text_id string, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                               "pairs array<long>, times array<int>"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: documents that hold each pair linked, and whether no pair of its first id has more."""
    counts = (aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("count"))
              .withColumn("a", F.expr(f"pair div {_SHIFT}")))
    most = counts.groupBy(F.col("a").alias("of")).agg(F.max("count").alias("most"))
    return counts.join(most, F.col("a") == F.col("of")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _link_sums(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``text_id, n_best, count_sum``: each text's links with the corpus-wide counts of their pairs."""
    links = aligned.select("text_id", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "text_id", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    frequent = counts.orderBy(F.desc("count"), "pair").limit(FREQUENT)
    met = links.join(F.broadcast(frequent), "pair", "left")
    rare = (met.where("count is null").select("text_id", "pair", "times")
            .join(counts.join(F.broadcast(frequent.select("pair")), "pair", "left_anti"), "pair"))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")]
    parts = [rows.groupBy("text_id").agg(*sums) for rows in (met.where("count is not null"), rare)]
    return parts[0].union(parts[1]).groupBy("text_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_measures(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How well the tokens of two vocabularies match in each row of ``docs`` (``doc_id, text``).

    Columns: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``.  ``n_best`` counts the links whose pair no other pair of
    the first token exceeds in documents, ``count_sum`` adds up those documents.
    Null and empty texts, and texts that a vocabulary can't spell, have zeros
    and an empty digest.  Rows that repeat an id, or have none, count each.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "alignment")
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    (align_texts(texts, first, second)
     .withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
     .write.parquet(f"{folder}/aligned"))
    aligned = spark.read.parquet(f"{folder}/aligned")
    pair_counts(aligned).write.parquet(f"{folder}/counts")
    sums = _link_sums(aligned, spark.read.parquet(f"{folder}/counts"))
    measured = aligned.join(sums, "text_id", "left").drop("copies", "pairs", "times")
    # rows without a text are spread by a number of their own
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                      F.coalesce(F.sha2("text", 256), F.xxhash64("doc_id").cast("string")).alias("text_id"))
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return (ids.join(measured, "text_id", "left")
            .select("doc_id", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in numbers),
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))


def document_alignment(spark, folder: str) -> DataFrame:
    """Alignment measures of the whole ``documents`` table, for a byte-level and a piece vocabulary."""
    return alignment_measures(read_table(spark, folder, "documents"),
                              tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
