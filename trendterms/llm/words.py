"""Words of whole Arrow columns as numpy arrays.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z are
lower-cased.  Words are kept as 64-bit codes with their byte positions, so a
task handles millions of them without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that a task works on at once; a longer text is a slice of its own.
SLICE_BYTES = 1_000_000
#: Texts in a slice; their numbers stand above the codes in ``by_text``.
SLICE_TEXTS = 1 << 20
CODE_BITS = np.uint64(44)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[:0x30] = _LOWER[0x3A:0x41] = _LOWER[0x5B:0x61] = _LOWER[0x7B:0x80] = 0
_LOWER[0x41:0x5B] += 32

_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that all bits are usable."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer slice comes."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = max(n, SLICE_BYTES + SLICE_BYTES // 4)
            for name, base in (("up", _BASE), ("down", _UNBASE)):
                powers = np.full(n, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        return cls.up, cls.down


@dataclass
class Words:
    """The words of some texts: text ``i`` has the words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text begins; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def read_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    n = len(data)
    low = _LOWER[data]
    inside = low != 0
    begins = np.zeros(n + 1, bool)
    begins[offsets] = True
    start = np.flatnonzero(inside & (begins[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (begins[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    up, down = _Powers.to(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUE[low] * up[:n], out=total[1:])
    code = mix((total[end] - total[start]) * down[start])
    return Words(data, offsets, start, end, code, np.searchsorted(start, offsets))


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``k`` words and the word each begins at.

    A text of fewer words, but not none, is one run.
    """
    n = len(words.code)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(words.first[1:], words.counts)
    at = np.arange(n)
    begins = np.zeros(n + 1, bool)
    begins[words.first] = True
    keep = np.flatnonzero(begins[:n] | (at + k <= last))
    code = np.zeros(len(keep), np.uint64)
    padded = np.concatenate((words.code, np.zeros(k, np.uint64)))
    for j in range(k):
        code = code * _STEP + np.where(keep + j < last[keep], padded[keep + j], np.uint64(0))
    return mix(code), keep


def by_text(text: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The lower 44 bits of each code below the number of its text, in order."""
    return np.sort((text.astype(np.uint64) << CODE_BITS) | (code & ((np.uint64(1) << CODE_BITS) - np.uint64(1))))


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``max_bytes`` at most."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + max_bytes, side="right")) - 1
            end = min(max(begin + 1, end), begin + SLICE_TEXTS)
            yield batch.slice(begin, end - begin)
            begin = end


def without_words(texts: pa.Array, words: Words, cut: np.ndarray) -> pa.Array:
    """The texts without the words marked in ``cut`` and what stands between two of them."""
    drop = np.zeros(len(words.data) + 1, np.int32)
    if len(cut):
        text = words.text_of_word
        joined = cut & np.append(cut[1:] & (text[1:] == text[:-1]), False)
        until = np.where(joined, np.append(words.start[1:], 0), words.end)
        drop[words.start[cut]] += 1
        np.add.at(drop, until[cut], -1)
    keep = np.cumsum(drop[:-1]) == 0
    kept = np.concatenate(([0], np.cumsum(keep)))[words.offsets]
    made = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(kept.astype(np.int64)),
                                            pa.py_buffer(words.data[keep].tobytes()))
    return pa.array([None if null else text for null, text in zip(texts.is_null().to_pylist(), made.to_pylist())],
                    pa.string())
