"""Leftmost-longest scan of whole Arrow string columns for listed words and runs of one script.

All texts of a batch are scanned at once as arrays of code points, so the work
per letter does not depend on how many words are listed.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from trendterms.llm.words import text_bytes

#: Bytes of text that are scanned at once; a longer text is scanned by itself.
SLICE_BYTES = 2_000_000
#: Stands between two texts; no word and no script has it.
_GAP = 0x1FFFFF

TOKENS = "array<struct<source:string,pos:int,token:string>>"
_TOKEN = pa.struct([("source", pa.string()), ("pos", pa.int32()), ("token", pa.string())])


def code_points(data: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Code points of UTF-8 bytes, given where each begins."""
    first = data[lead].astype(np.int64)
    more = np.append(data & 63, np.zeros(3, np.uint8)).astype(np.int64)
    b, c, d = more[lead + 1], more[lead + 2], more[lead + 3]
    return np.select([first < 0xC0, first < 0xE0, first < 0xF0],
                     [first, (first & 31) << 6 | b, (first & 15) << 12 | b << 6 | c],
                     (first & 7) << 18 | b << 12 | c << 6 | d)


class Scanner:
    """Finds the longest listed word at each place, or else a run of one of ``scripts`` (lists of code point ranges)."""

    def __init__(self, words: Iterable[str], scripts: Iterable[list[tuple[int, int]]] = ()):
        following, ends = {}, [False]
        for word in words:
            node = 0
            for letter in map(ord, word):
                node = following.setdefault(node << 21 | letter, len(ends))
                if node == len(ends):
                    ends.append(False)
            ends[node] = node > 0
        self.edges = np.array(sorted(following), np.int64)
        self.nodes = np.array([following[edge] for edge in self.edges.tolist()], np.int64)
        self.ends = np.array(ends)
        self.script = np.zeros(0x10000, np.uint8)
        for number, ranges in enumerate(scripts, 1):
            for low, high in ranges:
                self.script[low:high + 1] = number

    def _lengths(self, codes: np.ndarray) -> np.ndarray:
        """Length of the token that can begin at each place; 0 for none."""
        script = self.script[np.minimum(codes, 0xFFFF)]
        change = np.append(np.flatnonzero(np.diff(script)) + 1, len(codes))
        length = np.where(script > 0, np.repeat(change, np.diff(change, prepend=0)) - np.arange(len(codes)), 0)
        at, node, n = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
        while len(at) and len(self.edges):
            edge = node << 21 | codes[at + n]
            found = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            known = self.edges[found] == edge
            at, node, n = at[known], self.nodes[found[known]], n + 1
            length[at[self.ends[node]]] = n
        return length

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text number, position (from 1), first byte and end byte of each token of the texts."""
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        begin = np.searchsorted(lead, offsets)
        texts = len(offsets) - 1
        place = np.arange(len(lead)) + np.repeat(np.arange(texts), np.diff(begin))
        codes = np.full(len(lead) + texts, _GAP, np.int64)
        codes[place] = code_points(data, lead)
        byte = np.empty(len(codes), np.int64)
        byte[place] = lead
        byte[begin[1:] + np.arange(texts)] = offsets[1:]
        length = self._lengths(codes)
        # the next token at or after each place, and after the token that begins there
        after = np.append(np.where(length > 0, np.arange(len(codes)), len(codes)), len(codes))
        after = np.minimum.accumulate(after[::-1])[::-1]
        follow, tokens, at = after[np.arange(len(codes)) + length].tolist(), [], int(after[0])
        while at < len(codes):
            tokens.append(at)
            at = follow[at]
        start = np.array(tokens, np.int64)
        first = begin[:-1] + np.arange(texts)
        text = np.searchsorted(first, start, side="right") - 1
        return text, start - first[text] + 1, byte[start], byte[start + length[start]]


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - start
    offsets = np.append(0, np.cumsum(size))
    letters = data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))


def _without_hits(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with one space in place of each hit."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    inside[end] -= 1
    keep = np.cumsum(inside[:-1]) == 0
    data = data.copy()
    data[start], keep[start] = 0x20, True
    return data[keep], np.append(0, np.cumsum(keep))[offsets]


def scan_tokens(texts: pa.Array, dictionary: Scanner, general: Scanner) -> pa.Array:
    """``source, pos, token`` of each text: dictionary hits, then the general tokens of the text without them.

    Positions of general tokens count in the text that has one space in place of each hit.
    """
    data, offsets = text_bytes(texts)
    cuts, parts = [0], []
    while cuts[-1] < len(texts):
        last = np.searchsorted(offsets, offsets[cuts[-1]] + SLICE_BYTES, side="right") - 1
        cuts.append(int(min(len(texts), max(cuts[-1] + 1, last))))
    for a, b in zip(cuts[:-1], cuts[1:]):
        part, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        text, pos, start, end = dictionary.find(part, bounds)
        rest, rest_bounds = _without_hits(part, bounds, start, end)
        more, more_pos, more_start, more_end = general.find(rest, rest_bounds)
        source = pa.array(["dictionary", "general"]).take(pa.array(np.repeat([0, 1], [len(text), len(more)])))
        tokens = pa.concat_arrays([_strings(part, start, end), _strings(rest, more_start, more_end)])
        owner = np.append(text, more)
        order = np.argsort(owner, kind="stable")
        rows = [x.take(pa.array(order)) for x in (source, pa.array(np.append(pos, more_pos).astype(np.int32)), tokens)]
        ends = np.searchsorted(owner[order], np.arange(b - a + 1)).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(rows, fields=list(_TOKEN))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(_TOKEN))
