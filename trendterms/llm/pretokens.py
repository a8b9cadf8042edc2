"""Cutting texts at places that no token of a byte-level tokenizer crosses."""

from __future__ import annotations

import os
import re

#: White space and what follows it.  U+001C to U+001F are white space to Python only.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """Names of the pieces that make up the text; ``spelled`` tells what each stands for.

    The tokenizer treats them independently of each other: a token never holds
    white space after another character, so a text can be cut before any white
    space that follows something else.  Most pieces are a word after a space,
    named without it, which spares a pattern search over ordinary text.
    """
    if " ".join(text.split()) != text.replace("\n", " "):
        return [" " + piece for piece in _PIECE.findall(text)]
    if not text:
        return []
    names = text.replace("\n", " \n").split(" ")
    names[0] = " " + names[0]
    return names


def spelled(name: str) -> str:
    """The characters of a piece."""
    if name[0] == " ":
        return name[1:]
    return name if name[0] == "\n" else " " + name
