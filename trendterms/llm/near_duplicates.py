"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the multiset of its runs of five words.  Its signature is a
BagMinHash: every shingle owns one Poisson process for each block of a dyadic
grid of weights (0-1, 1-2, 2-4, ...), a document of weight w sees the points
below w, and each signature component keeps the earliest point that falls on
it.  Two signatures agree in a component with a probability equal to the
weighted Jaccard similarity.  Groups of components form bands; documents that
share a band are compared with the exact multiset overlap: first with the most
central of them, then those that are not of its class with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendterms.llm.components import component_of
from trendterms.llm.frames import id_and_text, kept, read_table, unused_name
from trendterms.llm.words import CODE_BITS, by_text, mix, read_words, shingles, slices

SHINGLE_WORDS = 5
BANDS, ROWS = 12, 4
#: Documents on each side of a block of comparisons, and their shingles, on average.
BLOCK, BLOCK_SHINGLES = 256, 400_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, 44-bit code, times it occurs."""
    words = read_words(texts)
    code, at = shingles(words, SHINGLE_WORDS)
    both = by_text(words.text_of_word[at], code)
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1])) if len(both) else np.zeros(0, np.int64)
    text = (both[first] >> CODE_BITS).astype(np.int64)
    return text, both[first] - (text.astype(np.uint64) << CODE_BITS), np.diff(np.append(first, len(both)))


def _unit(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def bag_signatures(text: np.ndarray, code: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Times of the earliest points, one row of ``size`` for each text; infinite for a text without shingles."""
    best = np.full(texts * size, np.inf)
    total = np.bincount(text, weight, texts)
    until = np.full(texts, np.inf)
    until[total > 0] = size / total[total > 0] * (np.log(size) + 4)
    open_texts = total > 0
    while open_texts.any():
        mine = open_texts[text]
        level, low = 0, 0
        owner, element, count = text[mine], code[mine], weight[mine]
        while len(owner):
            high = 1 << level
            width = high - low
            state = mix(element * _GOLDEN + np.uint64(level + 1))
            time, who, seen = np.zeros(len(owner)), owner, count
            while len(who):
                state = mix(state + _GOLDEN)
                time = time - np.log(_unit(state)) / width
                alive = time <= until[who]
                state, time, who, seen = state[alive], time[alive], who[alive], seen[alive]
                drawn = mix(state ^ _GOLDEN)
                counts = low + _unit(mix(drawn)) * width < seen
                slot = who * size + (drawn % np.uint64(size)).astype(np.int64)
                np.minimum.at(best, slot[counts], time[counts])
            more = count > high
            owner, element, count = owner[more], element[more], count[more]
            low, level = high, level + 1
        open_texts = open_texts & np.isinf(best.reshape(texts, size)).any(axis=1)
        until[open_texts] *= 2
    return best.reshape(texts, size)


def signature_table(docs: DataFrame) -> DataFrame:
    """``id, content, size, bands`` of each row of ``id, text``.

    ``content`` is a code of the whole multiset, ``size`` the number of its
    shingles, and ``bands`` holds one code for each band of the signature.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = batch.num_rows
            text, code, weight = bags(batch.column("text"))
            best = bag_signatures(text, code, weight, n, BANDS * ROWS).view(np.uint64).reshape(n, BANDS, ROWS)
            content = np.zeros(n, np.uint64)
            np.add.at(content, text, mix(mix(code + _GOLDEN) + weight.astype(np.uint64)))
            band = np.zeros(best.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                band = mix(band * _GOLDEN + best[:, :, row])
            ends = np.arange(0, band.size + 1, BANDS, dtype=np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(band.reshape(-1).view(np.int64)))
            size = pa.array(np.bincount(text, weight, n).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(content.view(np.int64)), size, bands],
                                             ["id", "content", "size", "bands"])

    return docs.mapInArrow(sign, "id long, content long, size long, bands array<long>")


def _bag_table(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, bag``: the codes of all shingles of the wanted documents, each as often as it occurs."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, code, weight = bags(batch.column("text"))
            # a shingle that occurs n times stands n times, as a set of numbered copies
            copies = np.repeat(code, weight)
            nth = np.arange(len(copies)) - np.repeat(np.cumsum(weight) - weight, weight)
            codes = (mix(copies + nth.astype(np.uint64) * _GOLDEN) >> np.uint64(32)).astype(np.uint32)
            cuts = np.append(0, np.cumsum(np.bincount(text, weight, batch.num_rows).astype(np.int64)))
            bag = pa.array([codes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), bag], ["id", "bag"])

    found = docs.join(wanted.select(F.col("id").alias("member")), F.col("id") == F.col("member")).select("id", "text")
    return found.mapInArrow(fill, "id long, bag binary")


def _overlaps(pairs: DataFrame, bagged: DataFrame) -> DataFrame:
    """``id, leader, similarity`` of each pair: the exact weighted Jaccard similarity."""
    leaders = bagged.select(F.col("id").alias("whose"), F.col("bag").alias("leader_bag"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = []
            for a, b in zip(batch.column("bag"), batch.column("leader_bag")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (a, b))
                both = len(np.intersect1d(x, y))
                score.append(both / max(1, len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("leader"), pa.array(score, pa.float64())],
                                             ["id", "leader", "similarity"])

    return (pairs.join(bagged, "id").join(leaders, F.col("leader") == F.col("whose"))
            .select("id", "leader", "bag", "leader_bag")
            .mapInArrow(compare, "id long, leader long, similarity double"))


def _with_leaders(rows: DataFrame) -> DataFrame:
    """``id, size, band, company, leader`` of the rows that share a band with others.

    The leader of a band is the document that has most company in all its
    bands: among copies with small changes that is the text they come from.
    """
    shared = rows.groupBy("band").agg(F.count("*").alias("company")).where("company > 1")
    members = kept(rows.join(shared, "band"))
    central = members.groupBy("id").agg(F.sum("company").alias("total"))
    leaders = (members.select("id", "band").join(central, "id")
               .groupBy("band").agg(F.max(F.struct("total", -F.col("id"))).alias("first")))
    return kept(members.join(leaders, "band").select("id", "size", "band", "company", (-F.col("first.col2")).alias("leader")))


def similar_in_block(bags_of: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each bag the first one that it is linked with by similar bags; all pairs are compared."""
    n = len(bags_of)
    size = np.array([len(bag) for bag in bags_of])
    codes, column, times = np.unique(np.concatenate(bags_of), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(n), size), times[column] > 1
    column, owner = (np.cumsum(times > 1) - 1)[column[common]], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((n, n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 1 << 14):
        a, b = np.searchsorted(column, [low, low + (1 << 14)])
        holds = np.zeros((n, column[b - 1] - low + 1), np.float32)
        holds[owner[a:b], column[a:b] - low] = 1
        both += holds @ holds.T
    similar = both >= threshold * np.maximum(1, size[:, None] + size - both)
    np.fill_diagonal(similar, True)
    first = np.arange(n)
    while (nearer := np.where(similar, first, n).min(axis=1)).tolist() != first.tolist():
        first = nearer
    return first


def _compared_in_blocks(members: DataFrame, bagged: DataFrame, threshold: float) -> DataFrame:
    """``id, leader`` linking the similar documents of each band of ``id, band, size, strange``.

    Each document marked ``strange`` meets all others of its band.  The
    comparisons are dealt out in blocks of bounded size, so a large band is the
    work of many tasks.  Of bands with the same documents one is enough.
    """
    parts = [F.ceil(F.greatest(F.sum(F.when(own, 1)) / BLOCK, F.sum(F.when(own, F.col("size"))) / BLOCK_SHINGLES))
             for own in (F.col("strange"), F.lit(True))]
    bands = (members.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id", "strange").cast("decimal(20,0)")).alias("who"),
                                         parts[0].alias("tall"), parts[1].alias("wide"))
             .where("tall > 0").groupBy("n", "who", "tall", "wide").agg(F.min("band").alias("band")))
    cells = (members.join(bands.select("band", "tall", "wide"), "band")
             .withColumn("cell", F.explode(F.expr("""array_union(
                 transform(sequence(0, tall - 1), r -> r * wide + pmod(xxhash64(id), wide)),
                 if(strange, transform(sequence(0, wide - 1), c -> pmod(xxhash64(id), tall) * wide + c), array()))"""))))

    def compare(block: pa.Table) -> pa.Table:
        ids = block.column("id").to_numpy()
        first = similar_in_block([np.frombuffer(v.as_buffer(), np.uint32) for v in block.column("bag")], threshold)
        linked = first != np.arange(len(ids))
        return pa.table({"id": ids[linked], "leader": ids[first[linked]]})

    return (cells.select("id", "band", "cell").join(bagged, "id")
            .groupBy("band", "cell").applyInArrow(compare, "id long, leader long"))


def near_duplicate_links(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``id, leader`` for documents of ``id, text``: links that join all similar ones into classes.

    Within a band each document is compared with one leader, so a group of n
    copies costs n comparisons.  Documents that are then outside the leader's
    class are compared with everyone in the band.
    """
    signed = kept(signature_table(docs).where("id is not null and size > 0"))
    same = signed.groupBy("content").agg(F.min("id").alias("original"))
    links = signed.join(same, "content").where("id <> original").select("id", F.col("original").alias("leader"))
    firsts = signed.join(same.select(F.col("original").alias("id")), "id", "left_semi")
    members = _with_leaders(firsts.select("id", "size", F.explode("bands").alias("band")).distinct())
    bagged = kept(_bag_table(docs, members.select("id").distinct()))
    pairs = members.where("id <> leader").select("id", "leader").distinct()
    links = links.union(_overlaps(pairs, bagged).where(F.col("similarity") >= threshold).select("id", "leader"))
    links = kept(component_of(links).toDF("id", "leader"))
    placed = (members.where("company > 2").join(links.toDF("node", "class"), F.col("id") == F.col("node"), "left")
              .select("id", "size", "band", "leader", F.coalesce("class", "id").alias("class")))
    heads = placed.where("id = leader").select("band", F.col("class").alias("head"))
    placed = kept(placed.join(heads, "band").select("id", "size", "band", (F.col("class") != F.col("head")).alias("strange")))
    return links.union(_compared_in_blocks(placed, bagged, threshold))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` for each document: the smallest id of its group of near-duplicates.

    A document without a near-duplicate is its own class, and so is one
    without words (null, empty or only punctuation).  Rows with a null id have
    no class.  Rows that repeat an id count as one document.
    """
    docs = id_and_text(docs, id_column, text_column)
    grouped = component_of(near_duplicate_links(docs, threshold))
    return (docs.where("id is not null").select("id").distinct()
            .join(grouped, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("component", "id").alias("class_id")))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of near-duplicates; rows with a null id stay."""
    surplus = unused_name(docs, "surplus")
    others = near_duplicate_groups(docs, id_column, text_column).where("class_id <> doc_id").select(F.col("doc_id").alias(surplus))
    return docs.join(others, F.col(id_column) == F.col(surplus), "left_anti")


def document_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
