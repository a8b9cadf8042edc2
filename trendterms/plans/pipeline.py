"""The trending pipeline: gate, clean, tokenize, select terms, count, rank, emit.

``extract_terms`` works on batch and streaming frames alike.  The batch
backfill ``trending`` then counts panes, slides both windows, ranks, keeps
the top K and emits one message per topic for every minute tick.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendterms.functions import text as tx
from trendterms.operators import ranking as rk
from trendterms.operators.terms import PROFILES, select_terms
from trendterms.operators.tokenize import TokenizerModel
from trendterms.operators.windows import (
    WINDOW_LENGTHS, TickRange, expand_segments, leading_segments, pane_counts, sliding_counts, window_segments,
)
from trendterms.session import stored
from trendterms.sources.posts import keyword_filter


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan that yields fewer partitions than the cluster has cores.

    Large inputs come in many files and are left as they are; only a scan
    too coarse for the cluster (a handful of large row groups) is
    redistributed before the CPU-heavy text work.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def gate_and_clean(stream: DataFrame, text_rules: str = "intended", gate_pattern: str | None = None,
                   gate: bool = True, keep=("post_id", "ts")) -> DataFrame:
    """Posts passing the script gate on raw text, with ``text_clean``."""
    text = F.col("text")
    df = stream.where(tx.passes_gate(text, text_rules, gate_pattern)) if gate else stream
    return df.select(*keep, tx.clean(text, text_rules).alias("text_clean"))


@dataclass
class TermRules:
    """How posts become terms: keywords, text rules, tokenizer and profiles."""

    tokenizer: TokenizerModel
    keywords: list = field(default_factory=list)
    text_rules: str = "intended"
    gate_pattern: str | None = None
    profiles: tuple = PROFILES
    min_length: int = 2

    def clean(self, stream: DataFrame, keep=("post_id", "ts")) -> DataFrame:
        posts = spread(stream.select(*dict.fromkeys((*keep, "text"))))
        return gate_and_clean(keyword_filter(posts, self.keywords), self.text_rules, self.gate_pattern, keep=keep)

    @property
    def needs_general(self) -> bool:
        return any(p != "dictionary" for p in self.profiles)

    def tokens(self, stream: DataFrame, keep=("post_id", "ts")) -> DataFrame:
        return self.tokenizer.tokens(self.clean(stream, keep), keep=keep, general=self.needs_general)

    def terms(self, stream: DataFrame, keep=("post_id", "ts")) -> DataFrame:
        return select_terms(self.tokens(stream, keep), self.profiles, self.min_length, keep=keep)

    def stream_terms(self, stream: DataFrame, keep=("ts",)) -> DataFrame:
        """One profile's terms, keeping a null-term row for every post without terms.

        Gate and keyword conditions are evaluated inside the token array
        rather than as filters, so every post reaches the rows downstream and
        a watermark defined on the stream sees every arrival.
        """
        from trendterms.operators.terms import profile_test
        if len(self.profiles) != 1:
            raise ValueError("stream_terms takes exactly one profile")
        text = F.col("text")
        ok = F.coalesce(tx.passes_gate(text, self.text_rules, self.gate_pattern)
                        & tx.matches_keywords(text, self.keywords), F.lit(False))
        cleaned = F.when(ok, tx.clean(text, self.text_rules))
        exploded = self.tokenizer.explode_tokens(stream, cleaned, keep, self.needs_general, outer=True)
        looked = self.tokenizer.lookup(exploded, self.needs_general)
        term = F.when(F.coalesce(profile_test(self.profiles[0], self.min_length), F.lit(False)), F.col("token"))
        return looked.select(*keep, term.alias("term"))


def window_counts(terms: DataFrame, ticks: TickRange, lengths=WINDOW_LENGTHS, keys=("profile",)) -> DataFrame:
    """keys, window_minutes, window_end, term, n for every tick and window length."""
    return sliding_counts(pane_counts(terms, keys), ticks, lengths, keys)


def leading_counts(terms: DataFrame, ticks: TickRange, k: int) -> DataFrame:
    """As :func:`window_counts`, but without most terms that can't be among the first ``k`` of their window."""
    segments = stored(window_segments(pane_counts(terms), ticks), "stretches")
    return expand_segments(leading_segments(segments, ticks, k))


def rankings(counts: DataFrame, k, keys=("profile",)) -> DataFrame:
    return rk.top_k(counts, k, (*keys, "window_minutes", "window_end"))


def emitted_payloads(counts: DataFrame, ticks: TickRange, k, combos: list[dict], keys=("profile",)) -> DataFrame:
    """One row per tick and key combination with the top-K payload ('' when empty)."""
    wkeys = (*keys, "window_minutes", "window_end")
    pay = rk.payloads(rankings(counts, k, keys), wkeys)
    return rk.tick_emission(pay, ticks, combos)


def trending_messages(stream: DataFrame, rules: TermRules, ticks: TickRange, k: int, profile: str) -> DataFrame:
    """Messages (window_end, topic, value) of one profile for every tick: the batch backfill."""
    one = TermRules(rules.tokenizer, rules.keywords, rules.text_rules, rules.gate_pattern, (profile,), rules.min_length)
    counts = window_counts(one.terms(stream), ticks)
    combos = [{"profile": profile, "window_minutes": L} for L in WINDOW_LENGTHS]
    emitted = emitted_payloads(counts, ticks, k, combos)
    return rk.route(emitted)
