"""Plain-Python versions of the text rules and scans, written from their definitions.

They loop over code points one at a time and are only meant to check the
Spark jobs on small inputs.
"""

from __future__ import annotations

import re

KANJI = lambda c: 0x4E00 <= ord(c) <= 0x9FFF or c == "々"
KATAKANA = lambda c: 0x30A1 <= ord(c) <= 0x30FA or c == "ー"
HIRAGANA = lambda c: 0x3040 <= ord(c) <= 0x309F
LATIN = lambda c: (c.isascii() and c.isalpha()) or 0xC0 <= ord(c) <= 0xD6 or 0xD8 <= ord(c) <= 0xF6 \
    or 0xF8 <= ord(c) <= 0xFF or 0xFF21 <= ord(c) <= 0xFF3A or 0xFF41 <= ord(c) <= 0xFF5A
DIGIT = lambda c: "0" <= c <= "9" or 0xFF10 <= ord(c) <= 0xFF19
CLASSES = [("kanji", KANJI), ("katakana", KATAKANA), ("hiragana", HIRAGANA), ("latin", LATIN), ("digit", DIGIT)]


def char_class(c):
    for name, test in CLASSES:
        if test(c):
            return name
    return None


def gate(text):
    return any(HIRAGANA(c) for c in text)


def strip_urls(text):
    return re.sub(r"https?://[\x21-\x7e]+", "", text)


def clean(text):
    return strip_urls(text).replace("ｗ", "")


def longest_scan(text, surfaces):
    """(pos, surface) hits, leftmost-longest, non-overlapping; pos is 1-based."""
    maxlen = max((len(s) for s in surfaces), default=0)
    out, i = [], 0
    while i < len(text):
        for n in range(min(maxlen, len(text) - i), 0, -1):
            if text[i:i + n] in surfaces:
                out.append((i + 1, text[i:i + n]))
                i += n
                break
        else:
            i += 1
    return out


def replace_hits(text, hits):
    out, i = [], 0
    for pos, s in hits:
        out.append(text[i:pos - 1])
        out.append(" ")
        i = pos - 1 + len(s)
    out.append(text[i:])
    return "".join(out)


def general_scan(text, usable):
    maxlen = max((len(s) for s in usable), default=0)
    out, i = [], 0
    while i < len(text):
        for n in range(min(maxlen, len(text) - i), 0, -1):
            if text[i:i + n] in usable:
                out.append((i + 1, text[i:i + n]))
                i += n
                break
        else:
            cls = char_class(text[i])
            if cls is None:
                i += 1
                continue
            j = i
            while j < len(text) and char_class(text[j]) == cls:
                j += 1
            out.append((i + 1, text[i:j]))
            i = j
    return out


def utf16_len(s):
    return len(s.encode("utf-16-be")) // 2
