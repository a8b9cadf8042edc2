"""The batch scanner against a code point by code point scan."""

import brute
import numpy as np
import pyarrow as pa

from trendterms.operators.scan import Scanner, scan_tokens
from trendterms.operators.tokenize import DIGITS, HIRAGANA, KANJI, KATAKANA, LATIN

LISTED = {"星空", "星空カフェ", "ねこ", "a b", "凪", "😀😀"}
LEXICON = {"関西", "関西国際", "空港", "のに", " 空", "国"}


def _expected(text):
    hits = brute.longest_scan(text, LISTED)
    rest, out, i = brute.replace_hits(text, hits), [("dictionary", p, t) for p, t in hits], 0
    while i < len(rest):
        n = next((n for n in range(5, 0, -1) if rest[i:i + n] in LEXICON and i + n <= len(rest)), 0)
        kind = brute.char_class(rest[i])
        if not n and kind:
            n = next((n for n in range(1, len(rest) - i) if brute.char_class(rest[i + n]) != kind), len(rest) - i)
        if n:
            out.append(("general", i + 1, rest[i:i + n]))
        i += max(n, 1)
    return out


def test_batch_scan_equals_a_scan_by_code_points():
    random = np.random.default_rng(3)
    # made-up texts of letters that listed words, unlisted runs and gaps are made of
    letters = list("星空カフェねこ凪関西国際港のにab1 é、😀\n") + ["星空カフェ", "a b"]
    texts = [None, "", " ", *["".join(random.choice(letters, n)) for n in random.integers(0, 40, 500)],
             "".join(random.choice(letters, 20_000))]
    scripts = (KANJI, KATAKANA, HIRAGANA, LATIN, DIGITS)
    found = scan_tokens(pa.array(texts).slice(1), Scanner(LISTED), Scanner(LEXICON, scripts)).to_pylist()
    assert [[(t["source"], t["pos"], t["token"]) for t in row] for row in found] == [_expected(t) for t in texts[1:]]
    nothing = scan_tokens(pa.array([None, "ab"], pa.string()), Scanner([]), Scanner([])).to_pylist()
    assert nothing == [[], []]
