"""Token counts by byte-pair encoding, with many pieces of text merged at once.

All distinct pre-tokens of a batch are held as one ragged array of symbols.
In each step every pre-token applies its own lowest-ranked pair, all of them
in one array operation, until no pair is left; what survives is counted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from trendterms.llm.frames import id_and_text, read_table
from trendterms.llm.pretokens import pieces, spelled, tokenizer_file
from trendterms.llm.words import slices

#: How byte-level vocabularies split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct pieces whose counts a worker remembers.
REMEMBERED = 800_000
_NONE = np.int64(2**62)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, with the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeTable:
    """The merges of a byte-level vocabulary file as arrays."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.symbols = len(vocabulary) + 1
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.of_byte[byte] = vocabulary[letter]
        pair = np.array([vocabulary[a] * self.symbols + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pair)
        self.pair, self.rank = np.append(pair[order], _NONE), order
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        special = sorted((t["content"] for t in parts.get("added_tokens", ())), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.symbols + right
        at = np.searchsorted(self.pair, pair)
        return np.where(self.pair[at] == pair, np.append(self.rank, _NONE)[at], _NONE)

    def count(self, pretokens: list[str]) -> np.ndarray:
        """How many tokens each pre-token becomes."""
        coded = [p.encode("utf-8", "surrogatepass") for p in pretokens]
        size = np.fromiter(map(len, coded), np.int64, len(coded))
        symbol = self.of_byte[np.frombuffer(b"".join(coded), np.uint8)]
        owner = np.repeat(np.arange(len(coded)), size)
        result = np.zeros(len(coded), np.int64)
        while len(symbol):
            rank = np.full(len(symbol), _NONE)
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            rank[inner] = self.ranks(symbol[inner], symbol[inner + 1])
            begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least = np.minimum.reduceat(rank, begin)
            lengths = np.diff(np.append(begin, len(symbol)))
            done = least == _NONE
            result[owner[begin[done]]] = lengths[done]
            least, done = np.repeat(least, lengths), np.repeat(done, lengths)
            merge = (rank == least) & ~done
            # in a run like "aaa" the pair occurs at neighbouring places; take every other one from the left
            at = np.arange(len(symbol))
            run = at - np.maximum.accumulate(np.where(merge, -1, at))
            merge &= run % 2 == 1
            symbol = np.where(merge, self.made[np.where(merge, least, 0)], symbol)
            keep = ~done & ~np.append(False, merge[:-1])
            symbol, owner = symbol[keep], owner[keep]
        return result


class TokenCounter:
    """Counts the tokens of whole texts and remembers the pieces it has seen."""

    def __init__(self, path: str) -> None:
        self.table = MergeTable(path)
        self.seen: dict[str, int] = {}

    def _learn(self, new: list[str]) -> None:
        pretokens, special, size = [], [], []
        for piece in new:
            piece = spelled(piece)
            parts = self.table.special.split(piece) if self.table.special else [piece]
            own = [p for part in parts for p in SPLIT.findall(part)]
            pretokens += own
            special.append(len(parts) - 1)
            size.append(len(own))
        distinct = {p: i for i, p in enumerate(dict.fromkeys(pretokens))}
        each = self.table.count(list(distinct))
        total = np.append(0, np.cumsum(each[[distinct[p] for p in pretokens]] if pretokens else []))
        cuts = np.append(0, np.cumsum(size)).astype(np.int64)
        counts = (total[cuts[1:]] - total[cuts[:-1]] + special).astype(np.int64)
        self.seen.update(zip(new, counts.tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        cut = [pieces(text or "") for text in texts]
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = set().union(*cut).difference(self.seen)
        if new:
            self._learn(list(new))
        return [sum(map(self.seen.__getitem__, own)) for own in cut]


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (``doc_id, text``).

    ``vocabulary`` is the path of a byte-level BPE file.  The strings of special
    tokens count as one token each; no tokens are added.  A null text is empty.
    """
    path = vocabulary or tokenizer_file("byte_bpe_50k.json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            tokens = pa.array(counter.count(texts), pa.int64())
            size = pa.array([len((t or "").encode()) for t in texts], pa.int64())
            over = pa.array([n.as_py() > limit for n in tokens], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("id"), size, tokens, over],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return id_and_text(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


_counters: dict[str, TokenCounter] = {}


def _counter(path: str) -> TokenCounter:
    """One counter for all tasks of a Python worker."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def document_token_counts(spark, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(read_table(spark, folder, "documents"))
