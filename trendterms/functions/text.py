"""Text rules for gating and cleaning post text, as Column expressions.

Two rule sets exist.  ``intended`` does what the service means to do: gate
on hiragana, delete links and delete the full-width laughter mark.
``literal`` reproduces the service's patterns exactly as written, where yen
signs stand in place of backslashes: its gate tests for code points U+0030
to U+00A5, its link rule deletes greedily up to the last slash on a line,
and its laughter rule matches a seven-character string that never occurs in
ordinary text.  All patterns are Java regular expressions evaluated inside
the JVM, so they stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gate patterns: a post passes when its raw text contains one such code point.
HIRAGANA_GATE = r"[\x{3040}-\x{309F}]"          # hiragana block, U+3040..U+309F
LITERAL_GATE = r"[\x{30}-\x{A5}]"                 # the written class: '0' .. yen sign

# Link patterns.
URL_INTENDED = r"https?://[\x{21}-\x{7E}]+"       # scheme + longest printable-ASCII run
URL_LITERAL = r"https*://[^\n\r\x{85}\x{2028}\x{2029}]*/"   # greedy to the last '/' on a line

# Laughter patterns.
LAUGH_INTENDED = r"\x{FF57}"                      # full-width small w
LAUGH_LITERAL = r"\Q¥¥uff57\E"                    # the seven characters as written

# A token made only of ASCII letters or only of ASCII digits.
ASCII_TOKEN = r"\A(?:[A-Za-z]+|[0-9]+)\z"

TEXT_RULES = ("intended", "literal")

_GATES = {"intended": HIRAGANA_GATE, "literal": LITERAL_GATE}
_URLS = {"intended": URL_INTENDED, "literal": URL_LITERAL}
_LAUGHS = {"intended": LAUGH_INTENDED, "literal": LAUGH_LITERAL}


def _rules(text_rules: str) -> str:
    if text_rules not in TEXT_RULES:
        raise ValueError(f"text_rules must be one of {TEXT_RULES}, got {text_rules!r}")
    return text_rules


def has_script(col: Column, pattern: str) -> Column:
    """True when ``col`` contains at least one match of ``pattern``."""
    return col.rlike(pattern)


def passes_gate(col: Column, text_rules: str = "intended", pattern: str | None = None) -> Column:
    """The script gate on raw text.  ``pattern`` overrides the rule set's class."""
    return has_script(col, pattern or _GATES[_rules(text_rules)])


def strip_urls(col: Column, text_rules: str = "intended") -> Column:
    return F.regexp_replace(col, _URLS[_rules(text_rules)], "")


def strip_laughter(col: Column, text_rules: str = "intended") -> Column:
    return F.regexp_replace(col, _LAUGHS[_rules(text_rules)], "")


def clean(col: Column, text_rules: str = "intended") -> Column:
    """Delete links, then laughter marks."""
    return strip_laughter(strip_urls(col, text_rules), text_rules)


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: astral-plane code points count two."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def is_ascii_token(col: Column) -> Column:
    return col.rlike(ASCII_TOKEN)


def matches_keywords(col: Column, phrases: list[list[str]]) -> Column:
    """True when the lower-cased text contains every word of some phrase.

    ``phrases`` is a list of word lists (or ``(phrase, words)`` pairs).  No
    phrases means every row matches.
    Lower-casing is done by Spark on both sides, so the same Unicode case
    mapping applies to text and keywords.
    """
    if not phrases:
        return F.lit(True)
    lowered = F.lower(col)
    clauses = []
    for words in phrases:
        if isinstance(words, tuple):
            words = words[1]
        parts = [lowered.contains(F.lower(F.lit(w))) for w in words]
        clause = parts[0]
        for p in parts[1:]:
            clause = clause & p
        clauses.append(clause)
    result = clauses[0]
    for c in clauses[1:]:
        result = result | c
    return F.coalesce(result, F.lit(False))


def parse_keywords(setting: str | None) -> list[tuple[str, list[str]]]:
    """Split a keyword setting into ``(phrase, words)`` pairs.

    Commas separate phrases; each phrase is trimmed and empty ones dropped.
    Words inside a phrase are separated by runs of white space, including
    the ideographic space.  A phrase listed twice is kept once.
    """
    if not setting:
        return []
    phrases: list[tuple[str, list[str]]] = []
    seen = set()
    for item in setting.split(","):
        item = item.strip()
        words = item.split()
        if words and item not in seen:
            seen.add(item)
            phrases.append((item, words))
    return phrases
