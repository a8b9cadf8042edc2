"""Document quality from text statistics by regularised quadratic discriminants.

Each class is a normal distribution of transformed statistics.  Its covariance
is shrunk towards a diagonal, and its Cholesky factor is computed once, so a
document costs two triangular products.  The score is the probability of the
good class, from the difference of the log densities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendterms.llm.frames import id_and_text, read_table
from trendterms.llm.labels import fold, labelled_sample
from trendterms.llm.words import CODE_BITS, by_text, read_words, shingles, slices

#: Labelled documents that the classes are fitted on.
SAMPLE_ROWS = 20_000
SHRINKAGE = 0.1

#: Kinds of characters, with the share that each has in plain prose.
_KINDS = {
    "upper": (range(0x41, 0x5B), 0.02), "space": ((0x20, 0x09), 0.15),
    "break": ((0x0A, 0x0D), 0.005), "stop": (b".!?,;:'\"()-", 0.03), "symbol": (b"#$%&*+/<=>@[\\]^_`{|}~", 0.002),
}
#: Characters and words of plain prose that every text is measured with, so that a few odd ones don't judge a short text.
_PLAIN_CHARS, _PLAIN_WORDS = 100, 40


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text.

    Logarithms of the shares of capitals, space, line breaks, sentence
    marks and symbols and of punctuation that follows punctuation; mean and
    spread of word lengths; shares of repeated words and of repeated runs of
    three words.  A text without words has the statistics of plain prose.
    """
    words = read_words(texts)
    n, size = len(texts), np.diff(words.offsets)

    def share(marked: np.ndarray, plain: float) -> np.ndarray:
        total = np.append(0, np.cumsum(marked))[words.offsets]
        return np.log((np.diff(total) + plain * _PLAIN_CHARS) / (size + _PLAIN_CHARS) + 0.002)

    rows = []
    marks = np.zeros(len(words.data), bool)
    for name, (kind, plain) in _KINDS.items():
        table = np.zeros(256, bool)
        table[list(kind)] = True
        rows.append(share(table[words.data], plain))
        if name in ("stop", "symbol"):
            marks |= table[words.data]
    rows.append(share(marks & np.append(False, marks[:-1])[:len(marks)], 0.001))

    length, text = (words.end - words.start).astype(float), words.text_of_word
    count = words.counts + _PLAIN_WORDS
    mean = (np.bincount(text, length, n) + 5 * _PLAIN_WORDS) / count
    square = (np.bincount(text, length**2, n) + 34 * _PLAIN_WORDS) / count
    rows += [np.log(mean), np.log(np.sqrt(np.maximum(0.01, square - mean**2)))]
    runs, at = shingles(words, 3)
    for code, owner, plain in ((words.code, text, 0.2), (runs, text[at], 0.01)):
        both = by_text(owner, code)
        same = both[1:][both[1:] == both[:-1]]
        repeated = np.bincount((same >> CODE_BITS).astype(np.int64), minlength=n)
        rows.append(np.log((repeated + plain * _PLAIN_WORDS) / (np.bincount(owner, minlength=n) + _PLAIN_WORDS) + 0.02))
    return np.column_stack(rows)


class QuadraticDiscriminant:
    """Two normal distributions with cached Cholesky factors and the prior log odds."""

    def __init__(self, rows: np.ndarray, good: np.ndarray) -> None:
        self.centre, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        rows = (rows - self.centre) / self.scale
        self.classes = []
        for own in (rows[good == 0], rows[good == 1]):
            covariance = np.cov(own, rowvar=False)
            target = np.eye(rows.shape[1]) * np.trace(covariance) / len(covariance)
            factor = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * target + 1e-6 * np.eye(len(covariance)))
            self.classes.append((own.mean(axis=0), np.linalg.inv(factor), np.log(np.diag(factor)).sum()))

    def score(self, rows: np.ndarray) -> np.ndarray:
        rows = (rows - self.centre) / self.scale
        bad, good = (-0.5 * (((rows - mean) @ inverse.T)**2).sum(axis=1) - volume for mean, inverse, volume in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -50, 50)))


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int | None = None,
                held_out: int | None = None) -> QuadraticDiscriminant | None:
    """Fit the classes on a bounded sample of labelled rows, without those of fold ``held_out``.

    Only the sample's statistics leave the executors.  None with fewer than two
    labelled rows of a class.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label").cast(pa.int32()), pa.array(rows.tolist(), pa.list_(pa.float64()))],
                ["id", "label", "row"])

    sample = (labelled_sample(id_and_text(docs), labels, "quality", SAMPLE_ROWS, folds, held_out)
              .mapInArrow(measure, "id long, label int, row array<double>").toPandas().sort_values("id", kind="stable"))
    good = sample["label"].to_numpy()
    if min((good == 0).sum(), (good == 1).sum()) < 2:
        return None
    return QuadraticDiscriminant(np.stack(sample["row"].to_numpy()), good)


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int | None = None, held_out: int | None = None) -> DataFrame:
    """``id, score`` for each row of ``docs`` (``doc_id, text``), fitted on ``labels`` (``doc_id, quality``).

    Null and empty texts are scored as plain prose.  Without labels to fit the
    classes on every document scores 1.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, folds, held_out))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = model.value.score(statistics(batch.column("text"))) if model.value else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["id", "score"])

    return id_and_text(docs).mapInArrow(score, "id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a text whose score is at least ``least``, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            good = batch.column("text").is_valid().to_numpy(zero_copy_only=False)
            if model.value:
                good &= model.value.score(statistics(batch.column("text"))) >= least
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(choose, docs.schema)


def held_out_quality(spark, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a quarter of the labels is held out to judge them."""
    scored = quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), 4, 2)
    return scored.select(F.col("id").alias("doc_id"), (fold("id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
