"""Build longest-match regular expressions from word lists.

A list of surfaces becomes one prefix-tree (trie) pattern.  At any position
the pattern matches the longest listed surface starting there: every node
tries its longer continuations first and may stop only where a surface ends.
Siblings differ in their first character, so backtracking is bounded by the
depth of the tree.  Nodes with many children dispatch on code point ranges
first, so a position costs a few range tests instead of one test per child.

The pattern runs in the JVM through ``regexp_extract_all``,
``regexp_replace`` and ``split``, whose left-to-right, non-overlapping scan
gives leftmost-longest tokenization.
"""

from __future__ import annotations

_END = ""          # trie key marking that a surface ends at this node
_FANOUT = 16       # children above this are split by code point range


def _lit(ch: str) -> str:
    """A Java-regex literal for one code point."""
    if ch.isascii() and ch.isalnum():
        return ch
    cp = ord(ch)
    if cp < 0x80 or 0xD800 <= cp <= 0xDFFF or cp in (0x85, 0x2028, 0x2029):
        return "\\x{%X}" % cp
    return ch


def _range(lo: str, hi: str) -> str:
    if lo == hi:
        return "[\\x{%X}]" % ord(lo)
    return "[\\x{%X}-\\x{%X}]" % (ord(lo), ord(hi))


def _alternation(children: list[tuple[str, dict]]) -> str:
    if len(children) <= _FANOUT:
        alts = [_lit(ch) + _node(sub) for ch, sub in children]
        return alts[0] if len(alts) == 1 else "(?:" + "|".join(alts) + ")"
    mid = len(children) // 2
    left, right = children[:mid], children[mid:]
    return ("(?:(?=" + _range(left[0][0], left[-1][0]) + ")" + _alternation(left)
            + "|(?=" + _range(right[0][0], right[-1][0]) + ")" + _alternation(right) + ")")


def _node(node: dict) -> str:
    children = sorted((ch, sub) for ch, sub in node.items() if ch != _END)
    if not children:
        return ""
    body = _alternation(children)
    if _END in node:
        return "(?:" + body + ")?"
    return body


def longest_match_pattern(words) -> str | None:
    """A pattern matching the longest word of ``words`` at each position.

    Empty words are ignored.  Returns ``None`` when no word is left, because
    an empty pattern would match everywhere.
    """
    trie: dict = {}
    count = 0
    for w in words:
        if not w:
            continue
        node = trie
        for ch in w:
            node = node.setdefault(ch, {})
        node[_END] = True
        count += 1
    if not count:
        return None
    return _node(trie)


def class_pattern(ranges) -> str:
    """A character class from ``(lo, hi)`` code point pairs."""
    parts = []
    for lo, hi in ranges:
        parts.append("\\x{%X}" % lo if lo == hi else "\\x{%X}-\\x{%X}" % (lo, hi))
    return "[" + "".join(parts) + "]"
