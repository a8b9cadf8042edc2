"""Toxicity scores from subword embeddings and a linear softmax.

A word is the bag of its character n-grams, so a misspelt or unseen word has
nearly the vector of the word it comes from.  The vectors of a few successive
words are averaged and passed to a linear softmax; embeddings and softmax are
trained together.  A document's log odds add up what its stretches give, and a
stretch without insults gives nothing, hence a long text is neither cleared nor
condemned by what surrounds an insult.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendterms.llm.frames import id_and_text, read_table
from trendterms.llm.labels import fold, labelled_sample
from trendterms.llm.words import mix, read_words, slices

BUCKETS = 1 << 17
DIMENSIONS = 8
STRETCH_WORDS = 8
#: Labelled documents that the model is fitted on, half of them toxic if there are so many.
SAMPLE_ROWS = 3_000
EPOCHS = 150
#: Subwords that occur in fewer of the sample's texts, summed over their words, are not trained.
LEAST_TEXTS = 5
STEP = 0.01
#: How strongly training pulls vectors back to zero; subwords of few texts hardly get away from it.
DECAY = 1e-4
#: Factor on the averaged vectors, so that few subwords among many can tell.
GAIN = 20.0
#: Log odds of a stretch without evidence.
PLAIN_STRETCH = -3.0


def subwords(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's 3- to 5-byte n-grams and 6- to 9-byte beginnings, and where each word's begin."""
    size = end - start + 2
    begin = np.cumsum(size) - size
    inner = np.repeat(start - begin - 1, size) + np.arange(size.sum())
    letter = data[np.clip(inner, 0, len(data) - 1)].astype(np.uint64)
    letter = np.where((letter >= 65) & (letter <= 90), letter + np.uint64(32), letter)
    letter[begin], letter[begin + size - 1] = 1, 2
    last = np.repeat(begin + size, size)
    at = np.arange(len(letter))
    gram, keys, owners = np.zeros(len(letter), np.uint64), [], []
    owner = np.repeat(np.arange(len(size), dtype=np.int32), size)
    for n in range(1, 11):
        gram = gram * np.uint64(257) + letter[np.minimum(at + n - 1, len(letter) - 1)]
        if n >= 3:
            fits = at + n <= last if n <= 5 else begin[size >= n]
            keys.append(mix(gram[fits] + np.uint64(n)))
            owners.append(owner[fits])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    key = (np.concatenate(keys)[order] % np.uint64(BUCKETS)).astype(np.int32)
    return key, np.searchsorted(owners[order], np.arange(len(size)))


class SubwordClassifier:
    """The fitted model: what each subword adds to the score of a stretch."""

    def __init__(self, weight: np.ndarray, bias: float) -> None:
        self.weight, self.bias = weight, bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; that of no evidence for a text without words."""
        words = read_words(texts)
        if not len(words.code):
            return np.full(len(texts), _chance(self.bias))
        _, first, which = np.unique(words.code, return_index=True, return_inverse=True)
        key, begin = subwords(words.data, words.start[first], words.end[first])
        each = np.add.reduceat(self.weight[key], begin) / np.diff(np.append(begin, len(key)))
        stretch, text = _stretches(words.first)
        logit = np.add.reduceat(each[which], stretch) / STRETCH_WORDS + PLAIN_STRETCH
        return _chance(_evidence(logit, text, len(texts)) + self.bias)


def _chance(logit: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -logit))


def _evidence(logit: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """What the stretches of each text add to its log odds."""
    return np.bincount(text, np.logaddexp(0, logit) - np.logaddexp(0, PLAIN_STRETCH), texts)


def _stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of words begins, and its text."""
    number = -(-np.diff(first) // STRETCH_WORDS)
    text = np.repeat(np.arange(len(number)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    return first[text] + nth * STRETCH_WORDS, text


def fit(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray | None = None, seed: int = 7) -> SubwordClassifier:
    """Train embeddings and softmax on labelled texts, each with a weight, by gradient descent with Adam's steps."""
    weight = np.ones(len(texts)) if weight is None or not len(texts) else weight / weight.mean()
    words = read_words(texts)
    if not len(words.code) or not len(toxic) or toxic.min() == toxic.max():
        share = np.clip(np.average(toxic, weights=weight) if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
        return SubwordClassifier(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    _, index, which = np.unique(words.code, return_index=True, return_inverse=True)
    pairs = np.unique(which.astype(np.int64) * len(texts) + words.text_of_word)
    holders = np.bincount(pairs // len(texts), minlength=len(index))
    key, begin = subwords(words.data, words.start[index], words.end[index])
    size = np.diff(np.append(begin, len(key)))
    owner = np.repeat(np.arange(len(index), dtype=np.int32), size)
    common = np.bincount(key, holders[owner], BUCKETS)[key] >= LEAST_TEXTS
    key, owner = key[common], owner[common]
    stretch, text = _stretches(words.first)
    place = np.repeat(np.arange(len(stretch)), np.diff(np.append(stretch, len(which))))

    random = np.random.default_rng(seed)
    used = np.unique(key)
    local = np.searchsorted(used, key)
    embedding, softmax, bias = random.normal(0, 0.01, (len(used), DIMENSIONS)), random.normal(0, 1, DIMENSIONS), np.array([-2.0])
    values = (embedding, softmax, bias)
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for epoch in range(1, EPOCHS + 1):
        each = GAIN * np.bincount(owner, (embedding @ softmax)[local], len(index)) / size
        logit = np.bincount(place, each[which], len(stretch)) / STRETCH_WORDS + PLAIN_STRETCH
        error = weight * (_chance(_evidence(logit, text, len(texts)) + bias[0]) - toxic) / len(texts)
        of_stretches = error[text] * _chance(logit)
        of_words = GAIN * np.bincount(which, of_stretches[place], len(index)) / STRETCH_WORDS / size
        of_subwords = np.bincount(local, of_words[owner], len(used))
        slopes = (np.outer(of_subwords, softmax) + DECAY * embedding, of_subwords @ embedding, np.array([error.sum()]))
        for value, m, s, slope in zip(values, mean, square, slopes):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            value -= STEP * m / (1 - 0.9 ** epoch) / (np.sqrt(s / (1 - 0.99 ** epoch)) + 1e-8)
    learnt = np.zeros(BUCKETS)
    learnt[used] = GAIN * (embedding @ softmax)
    return SubwordClassifier(learnt, float(bias[0]))


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int | None = None, held_out: int | None = None) -> DataFrame:
    """``id, score`` for each row of ``docs`` (``doc_id, text``), fitted on ``labels`` (``doc_id, toxic``).

    Only a bounded sample of labelled rows is read for training, without those
    of fold ``held_out``.  Null and empty texts get the score of no evidence.
    """
    docs = id_and_text(docs)
    rows = labelled_sample(docs, labels, "toxic", SAMPLE_ROWS, folds, held_out).toArrow()
    order = np.argsort(rows["id"].to_numpy(), kind="stable")
    rows = rows.take(pa.array(order))
    model = docs.sparkSession.sparkContext.broadcast(
        fit(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.int64),
            rows["weight"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.value.score(batch.column("text")))],
                                             ["id", "score"])

    return docs.mapInArrow(score, "id long, score double")


def held_out_toxicity(spark, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a fifth of the labels is held out to judge them."""
    scored = toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), 5, 0)
    return scored.select(F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
