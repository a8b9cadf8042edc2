"""DataFrame operators: tokenizing, term selection, windows and ranking."""
