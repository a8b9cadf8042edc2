"""Compressing vectors to one short code for each of their parts.

Vectors become integers and are cut into equal parts; every part position has
a codebook, trained in rounds of assigning parts to their nearest entry and
moving the entries to the mean of their parts.  The nearest entry is found in
a tree over the entries (a GNAT): a node keeps a few split points and, for
each of them, the range of distances to every child.  A query's distances to
the split points rule out whole children.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendterms.llm.frames import kept, read_table

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Components of this size or more count as not finite: squared distances must fit 64 bits.
LIMIT = 2**20
#: Vectors that a task works on at once.
SLICE_ROWS = 20_000
SPLITS, LEAF = 4, 6
#: Relative room for rounding; a subtree goes only when it is farther away by more than this.
ROOM = 1e-12


def squared(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points to one entry."""
    apart = points - entry
    return np.einsum("ij,ij->i", apart, apart)


class EntryTree:
    """Nearest-entry search in one codebook; of equally near entries the first one wins."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None) -> None:
        self.entries = entries
        members = np.arange(len(entries)) if members is None else members
        self.children: list[EntryTree | None] = []
        if len(members) <= LEAF:
            self.points = members
            return
        far = squared(entries[members], entries[members[0]])
        chosen = [0]
        while len(chosen) < SPLITS and far.max() > 0:
            chosen.append(int(far.argmax()))
            far = np.minimum(far, squared(entries[members], entries[members[chosen[-1]]]))
        self.points = members[chosen]
        apart = np.stack([squared(entries[members], entries[p]) for p in self.points])
        nearest = apart.argmin(axis=0)
        rest = np.ones(len(members), bool)
        rest[chosen] = False
        own = [np.flatnonzero(rest & (nearest == child)) for child in range(len(chosen))]
        if len(chosen) == 1:
            # all entries are equal, so none can be nearer than the first
            own = [own[0][:0]]
        self.children = [EntryTree(entries, members[o]) if len(o) else None for o in own]
        distance = np.sqrt(apart)
        self.low = np.stack([distance[:, o].min(axis=1) if len(o) else distance[:, 0] for o in own], axis=1)
        self.high = np.stack([distance[:, o].max(axis=1) if len(o) else distance[:, 0] for o in own], axis=1)

    def search(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance."""
        index = np.full(len(parts), len(self.entries))
        error = np.full(len(parts), np.iinfo(np.int64).max)
        self._visit(parts, np.arange(len(parts)), index, error)
        return index, error

    def _visit(self, parts: np.ndarray, rows: np.ndarray, index: np.ndarray, error: np.ndarray) -> None:
        apart = np.stack([squared(parts[rows], self.entries[p]) for p in self.points])
        for point, found in zip(self.points, apart):
            best = error[rows]
            nearer = (found < best) | ((found == best) & (point < index[rows]))
            index[rows[nearer]], error[rows[nearer]] = point, found[nearer]
        if not any(self.children):
            return
        nearest, distance = apart.argmin(axis=0), np.sqrt(apart)
        # parts go to the child of their nearest split point first, which leaves little to look for elsewhere
        for at_home in (True, False):
            for number, child in enumerate(self.children):
                mine = np.flatnonzero((nearest == number) == at_home) if child else ()
                if not len(mine):
                    continue
                bound, away = np.sqrt(error[rows[mine]]), distance[:, mine]
                low, high = self.low[:, number, None], self.high[:, number, None]
                beyond = away * (1 - ROOM) > (high + bound) * (1 + ROOM)
                within = (away + bound) * (1 + ROOM) < low * (1 - ROOM)
                left = rows[mine[~(beyond | within).any(axis=0)]]
                if len(left):
                    child._visit(parts, left, index, error)


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Integer parts of equally long vectors: position, vector, component; filled up with zeros."""
    n = len(vectors)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)
    width = -(-values.shape[1] // parts)
    whole = np.zeros((n, parts * width), np.int64)
    whole[:, :values.shape[1]] = np.floor(values * SCALE)
    return np.ascontiguousarray(whole.reshape(n, parts, width).transpose(1, 0, 2))


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray):
    """Batches of bounded size with their parts, nearest entries and squared distances."""
    trees = [EntryTree(book) for book in codebooks]
    for batch in batches:
        for begin in range(0, batch.num_rows, SLICE_ROWS):
            some = batch.slice(begin, SLICE_ROWS)
            parts = _parts(some.column("vector"), len(codebooks))
            index, error = zip(*(tree.search(part) for tree, part in zip(trees, parts)))
            yield some, parts, np.stack(index), np.stack(error)


def _moved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of the parts nearest to it, rounded down."""
    positions, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(positions * entries, np.int64)
        total = np.zeros((positions * entries, width), np.int64)
        for _, parts, index, _ in _assigned(batches, codebooks):
            for position in range(positions):
                cell = position * entries + index[position]
                count += np.bincount(cell, minlength=len(count))
                np.add.at(total, cell, parts[position])
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cell", "n", "total"])

    sums = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(width)]
    found = (rows.select("vector").mapInArrow(add_up, "cell long, n long, total array<long>")
             .groupBy("cell").agg(F.sum("n").alias("n"), *sums).collect())
    moved = codebooks.reshape(-1, width).copy()
    for cell, n, *total in found:
        moved[cell] = [t // n for t in total]
    return moved.reshape(codebooks.shape)


def train_codebooks(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray | None:
    """Codebooks for ``id, vector``: position, entry, component; None for an empty table.

    They start as the vectors with the smallest ids.  Only the codebooks pass
    through Spark's driver.
    """
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    if not first:
        return None
    codebooks = _parts(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), parts)
    for _ in range(rounds):
        codebooks = _moved(rows, codebooks)
    return codebooks


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id, vector, label`` of the rows whose vector has only finite components and the common length.

    The common length is that of the usable vector with the smallest id.
    """
    label = F.col("label") if "label" in table.columns else F.lit(None).cast("int")
    rows = (table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), label.alias("label"))
            .where(f"size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < {LIMIT})"))
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").select(F.size("vector")).first()
    return rows.where(F.size("vector") == first[0]) if first else rows


def encode_vectors(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id, label, code, error`` for each of ``id, vector, label``.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance between the vector and what the code stands for.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, index, error in _assigned(batches, codebooks):
            codes = [row.tobytes().hex() for row in np.ascontiguousarray(index.T.astype(np.uint8))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(codes, pa.string()),
                                              pa.array(error.sum(axis=0))], ["id", "label", "code", "error"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def decode_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id, vector``: the vectors that the codes of ``id, code`` stand for."""
    books = codebooks.astype(np.float64) / SCALE

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = [np.frombuffer(bytes.fromhex(code), np.uint8) for code in batch.column("code").to_pylist()]
            vectors = [books[np.arange(len(row)), row].reshape(-1) for row in index]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(vectors, pa.list_(pa.float64()))], ["id", "vector"])

    return codes.select("id", "code").mapInArrow(decode, f"id {dict(codes.dtypes)['id']}, vector array<double>")


def compress_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for each row with a usable vector.

    Vectors that are null, empty, of another length or with a component that is
    null, not finite or beyond a million give no row.  Rows that repeat an id
    have a row each, a null id is kept and comes last.  ``label_error`` adds up
    the errors of all rows with the same label; null is a label too.
    """
    rows = usable_vectors(table, id_column, vector_column)
    codebooks = train_codebooks(rows)
    if codebooks is None:
        codebooks = np.zeros((1, 1, 1), np.int64)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    coded = kept(encode_vectors(rows, codebooks))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark, folder: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
