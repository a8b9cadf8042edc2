"""Benchmark passages in training documents, found with a generalised suffix automaton.

All benchmark items are added to one automaton of words.  A document's words
are streamed through it; the length of the longest match that ends at each
word tells which windows of ten item words occur.  Only stretches of a
document in which every word pair occurs in some item can hold a window, and
only these are streamed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendterms.llm.frames import id_and_text, kept, read_table, unused_name
from trendterms.llm.repeated_passages import span_cutter
from trendterms.llm.words import mix, read_words, slices

WINDOW_WORDS = 10
#: Benchmark text that one automaton holds; a larger benchmark takes several passes over the documents.
AUTOMATON_CHARS = 2_000_000
_PAIR_BITS = np.uint64(64 - 22)


def _pairs(code: np.ndarray) -> np.ndarray:
    """A 22-bit code of each word with its successor."""
    return (mix(code[:-1] * np.uint64(3) + code[1:]) >> _PAIR_BITS).astype(np.int64)


class ItemAutomaton:
    """Suffix automaton over several items' words that knows the items of each window."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW_WORDS) -> None:
        self.window = window
        #: Items of a single word are looked up by it, as they would make every word worth streaming.
        self.single: dict[int, set[int]] = {}
        for number, (_, code) in enumerate(items):
            if len(code) == 1:
                self.single.setdefault(int(code[0]), set()).add(number)
        self.names = [name for name, _ in items]
        items = [(name, code if len(code) > 1 else code[:0]) for name, code in items]
        self.length, self.link, self.next = [0], [-1], [{}]
        self.shortest = min((min(len(code), window) for _, code in items if len(code)), default=0)
        self.known = np.zeros(1 << 22, bool)
        for _, code in items:
            self.known[_pairs(code)] = True
            last = 0
            for word in code.tolist():
                last = self._extend(last, word)
        self.holders: list[set[int]] = [set() for _ in self.length]
        self.whole: list[list[tuple[int, int]]] = [[] for _ in self.length]
        for number, (_, code) in enumerate(items):
            state = 0
            for word in code.tolist():
                state = self.next[state][word]
                up = state
                while up and number not in self.holders[up]:
                    self.holders[up].add(number)
                    up = self.link[up]
            if 0 < len(code) < window:
                self.whole[state].append((len(code), number))
        #: Nearest state, on the way of suffix links, at which a short item ends.
        self.short = [0] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.short[state] = state if self.whole[state] else self.short[self.link[state]]

    def _add(self, length: int, link: int, following: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the longest string that ``state`` reads with ``word`` to exactly one word more."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def occurrences(self, code: np.ndarray) -> Iterator[tuple[int, int, set[int]]]:
        """Begin and end of every window that occurs in the words, with the numbers of its items."""
        if self.single:
            for at, word in enumerate(code.tolist()):
                if word in self.single:
                    yield at, at + 1, self.single[word]
        if not self.shortest or len(code) < self.shortest:
            return
        on = np.diff(np.concatenate(([0], self.known[_pairs(code)].astype(np.int8), [0])))
        stretches = [(a, b + 1) for a, b in zip(np.flatnonzero(on == 1).tolist(), np.flatnonzero(on == -1).tolist())
                     if b + 1 - a >= self.shortest]
        for begin, end in stretches:
            state = matched = 0
            for at, word in enumerate(code[begin:end].tolist(), begin + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word not in self.next[state]:
                    continue
                state, matched = self.next[state][word], matched + 1
                if matched >= self.window:
                    held = state
                    while self.length[self.link[held]] >= self.window:
                        held = self.link[held]
                    yield at - self.window, at, self.holders[held]
                short = self.short[state]
                while short:
                    for words, number in self.whole[short]:
                        if words <= matched:
                            yield at - words, at, {number}
                    short = self.short[self.link[short]]


HITS = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


def hit_search(docs: DataFrame, items: DataFrame, hits: str, window: int = WINDOW_WORDS):
    """``docs`` (with ``text``) and a function over its batches that fills the last column, ``hits``: ``n_words, spans, items``.

    ``spans`` are the stretches of words inside occurring windows of ``items``
    (``id, text``), ``items`` the ids of the items that these come from.  Null
    texts have no words; items without words are skipped.  The items are read in
    blocks of bounded size.  Each has an automaton and a pass of its own, which
    adds to what the passes before have found in the row.
    """
    items = items.where("text is not null").select(F.col("id").cast("string").alias("id"), "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // AUTOMATON_CHARS + 1
    context = docs.sparkSession.sparkContext
    docs = docs.withColumn(hits, F.lit(None).cast(HITS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        words = read_words(pa.array([r["text"] for r in rows], pa.string()))
        ends = words.first
        automaton = context.broadcast([(r["id"] or "", words.code[ends[i]:ends[i + 1]]) for i, r in enumerate(rows)])
        search = _searcher(automaton, window, docs.columns)
        if block == blocks - 1:
            return docs, search
        # kept between passes, so that a task holds one automaton at a time
        docs = kept(docs.mapInArrow(search, docs.schema))


_built: dict[tuple[int, int], ItemAutomaton] = {}


def _searcher(block, window: int, columns: list[str]):
    """Marks the hits of one block's items; the last column holds those of earlier blocks."""
    key = (block._jbroadcast.id(), window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _built:
            _built.clear()
            _built[key] = ItemAutomaton(block.value, window)
        automaton = _built[key]
        for batch in slices(batches, "text"):
            words, rows = read_words(batch.column("text")), []
            earlier = batch.column(len(columns) - 1)
            earlier = [None] * batch.num_rows if earlier.null_count == batch.num_rows else earlier.to_pylist()
            for begin, end, before in zip(words.first[:-1].tolist(), words.first[1:].tolist(), earlier):
                spans = [(s["start"], s["end"]) for s in before["spans"]] if before else []
                names = set(before["items"]) if before else set()
                for a, b, holders in automaton.occurrences(words.code[begin:end]):
                    names.update(automaton.names[i] for i in holders)
                    if spans and spans[-1][0] <= a <= spans[-1][1]:
                        a, b = spans[-1][0], max(b, spans.pop()[1])
                    spans.append((a, b))
                rows.append({"n_words": end - begin, "spans": _joined(spans), "items": sorted(names)})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, batch.schema.types[-1])], columns)

    return search


def _joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The spans in order, those that touch as one."""
    made: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if made and start <= made[-1]["end"]:
            made[-1]["end"] = max(end, made[-1]["end"])
        else:
            made.append({"start": start, "end": end})
    return made


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document stands in a benchmark, and in which items.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``.  One row for
    each row of ``docs``, also where ids repeat or are null; ``items_sha256`` is
    the digest of the comma-joined ids.
    """
    rows, search = hit_search(id_and_text(docs), _items(items), "hits")
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.mapInArrow(search, rows.schema).select(
        F.col("id").alias("doc_id"), "hits.n_words", n_hit.alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), (F.size("hits.spans") > 0).alias("contaminated"))


def _items(items: DataFrame) -> DataFrame:
    return items.select(F.col("item_id").alias("id"), "text")


def decontaminate(docs: DataFrame, items: DataFrame, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the benchmark passages in their texts.

    ``docs`` has ``doc_id, text`` and any other columns, ``items`` has
    ``item_id, text``.  A document of which more than ``max_coverage`` stands in
    the benchmark is left out as a whole.  Null texts stay.
    """
    hits, columns = unused_name(docs, "hits"), docs.columns
    rows, search = hit_search(docs, _items(items), hits)
    cut = span_cutter(columns, "text", hits)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut(_mostly_own(search(batches), max_coverage))

    return rows.mapInArrow(remove, docs.schema)


def _mostly_own(batches: Iterator[pa.RecordBatch], max_coverage: float) -> Iterator[pa.RecordBatch]:
    """Rows of which no more than ``max_coverage`` was hit; the last column holds only the spans then."""
    for batch in batches:
        found = batch.columns[-1].to_pylist()
        keep = [sum(s["end"] - s["start"] for s in row["spans"]) <= max_coverage * row["n_words"] for row in found]
        spans = pa.array([row["spans"] for row in found], batch.schema.types[-1].field("spans").type)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], spans], batch.schema.names).filter(pa.array(keep, pa.bool_()))


def benchmark_contamination(spark, folder: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by the ``benchmark`` table."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
