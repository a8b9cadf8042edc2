"""Dictionary terms and their rankings for several dictionaries and keyword lists in one pass.

The posts are read, gated and cleaned once.  Each post carries one hit
array per group (empty where none of the group's keyword lists match); the
arrays are exploded once and take their tags from the union of the groups'
dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendterms.functions import text as tx
from trendterms.operators import ranking as rk
from trendterms.operators.terms import long_enough
from trendterms.operators.tokenize import segment_pieces
from trendterms.operators.windows import WINDOW_LENGTHS, pane_counts, sliding_counts
from trendterms.plans.context import Context
from trendterms.plans.pipeline import spread
from trendterms.sources.dictionary import CUSTOM_NOUN


@dataclass(frozen=True)
class Group:
    """A dictionary file, the K of its rankings, and labelled keyword lists counted apart."""

    name: str
    dictionary_file: str | None
    k: int = 10
    labels: dict = field(default_factory=lambda: {"": []})


def group_terms(ctx: Context, groups: list[Group]) -> DataFrame:
    """Rows (group, label, ts, term): one per occurrence and label that its post matches."""
    text = F.col("text")
    posts = spread(ctx.stream().select("ts", "text").where(tx.passes_gate(text, "intended")))
    clean = tx.clean(text, "intended")
    per_group = []
    for g in groups:
        labels = F.array_compact(F.array(*[F.when(tx.matches_keywords(text, keywords), F.lit(label))
                                           for label, keywords in g.labels.items()]))
        hits = F.when(F.size(labels) > 0, ctx.tokenizer(g.dictionary_file).dictionary_hits(clean))
        per_group.append(F.struct(F.lit(g.name).alias("group"), labels.alias("labels"), hits.alias("hits")))
    hits = (posts.select("ts", F.explode(F.array(*per_group)).alias("g"))
            .select("ts", "g.group", "g.labels", F.explode("g.hits").alias("surface")))
    entries = None
    for g in groups:
        part = ctx.tokenizer(g.dictionary_file).dictionary.where(F.col("tag") == CUSTOM_NOUN).select(
            F.lit(g.name).alias("group"), "surface", "segmentation")
        entries = part if entries is None else entries.unionByName(part)
    terms = (hits.join(entries, ["group", "surface"])
             .select("group", "labels", "ts", F.explode(segment_pieces(F.col("surface"), F.col("segmentation"))).alias("term"))
             .where(long_enough(F.col("term"))))
    return terms.select("group", F.explode("labels").alias("label"), "ts", "term")


def group_messages(ctx: Context, groups: list[Group]) -> DataFrame:
    """Messages (group, label, window_end, topic, value) for every tick, ranked with each group's own K."""
    if not groups:
        return ctx.spark.createDataFrame([], "group string, label string, window_end timestamp, topic string, value string")
    keys = ("group", "label")
    window = (*keys, "window_minutes", "window_end")
    counts = sliding_counts(pane_counts(group_terms(ctx, groups), keys), ctx.ticks(), WINDOW_LENGTHS, keys)
    k = F.lit(0)
    for g in groups:
        k = F.when(F.col("group") == g.name, F.lit(g.k)).otherwise(k)
    # the largest K is a constant, so rows beyond it go before the shuffle
    ranked = rk.top_k(counts, max(g.k for g in groups), window).where(F.col("rank") <= k)
    combos = [{"group": g.name, "label": label, "window_minutes": length}
              for g in groups for label in g.labels for length in WINDOW_LENGTHS]
    return rk.route(rk.tick_emission(rk.payloads(ranked, window), ctx.ticks(), combos), extra=keys)
