"""Readers for posts, queue records, dictionaries, the lexicon and settings."""
