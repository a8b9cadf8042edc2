"""Works instead of names: titles to suggest to accounts, and counts per work that stay as they were."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendterms.plans.changes import work_titles
from trendterms.plans.context import Context
from trendterms.session import checkpointed

#: Titles suggested to each account.
SUGGESTED = 10
#: Likenesses are added up as whole numbers, so that a score doesn't depend on the order of its parts.
_FINE = 10**12
#: Accounts' combinations of titles, and titles, that are compared in one task; rows of one matrix product.
SHELF_BLOCK, TITLE_BLOCK, ROWS_AT_ONCE = 4096, 1024, 512
#: The time span of a name that no alias entry limits.
_ALWAYS = ("0001-01-01", "9999-12-31")


def title_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten titles for every account, from what accounts with the same titles post about."""
    ctx = Context(spark, root)
    posts = ctx.posts().where(F.col("text").isNotNull()).select("user_id", "text")
    named = ctx.component_rules(("dictionary",)).terms(posts, keep=("user_id",)).select("user_id", "term").distinct()
    works = work_titles(ctx.tables.title_aliases())
    known = named.join(works, F.col("term") == F.col("alias"), "left").select("user_id", F.coalesce("title", "term").alias("title"))
    return recommend(known)


def recommend(known: DataFrame, top: int = SUGGESTED) -> DataFrame:
    """Rows (user_id, rank, title, score) from (user_id, title): titles that go with those an account knows.

    Two titles are as alike as the cosine of their accounts, and a title scores
    its likeness to all that the account knows.  Accounts that know the same
    titles get the same ones, so each combination of titles is scored once.
    """
    known = checkpointed(known.select("user_id", "title").distinct())
    # numbers in the order of the titles, so that they break ties alike
    names = checkpointed(known.select("title").distinct().withColumn("t", F.row_number().over(Window.orderBy("title")) - 1))
    users = checkpointed(known.join(names, "title").groupBy("user_id").agg(F.sort_array(F.collect_set("t")).alias("titles")))
    shelves = checkpointed(users.groupBy("titles").agg(F.count("*").alias("n"))).withColumn("shelf", F.monotonically_increasing_id())
    both = _known_together(shelves, names.count(), shelves.count())
    both = checkpointed(both)
    alone = both.where("own = other").select(F.col("own").alias("name"), F.col("n").alias("fans"))
    alike = (both.where("own <> other").join(alone, F.col("own") == F.col("name")).drop("name").withColumnRenamed("fans", "own_fans")
             .join(alone, F.col("other") == F.col("name"))
             .select("own", "other", F.round(F.col("n") / F.sqrt(F.col("own_fans") * F.col("fans")) * _FINE).cast("long").alias("likeness")))
    scores = (_likeness_sums(shelves, alike, names.count(), shelves.count(), top)
              .select("shelf", "other", F.round(F.col("likeness") / _FINE, 6).alias("score")).where("score > 0"))
    place = F.row_number().over(Window.partitionBy("shelf").orderBy(F.desc("score"), "other"))
    best = scores.withColumn("rank", place).where(F.col("rank") <= top).join(names, F.col("other") == F.col("t"))
    return (users.join(shelves.select("titles", "shelf"), "titles").select("user_id", "shelf").join(best, "shelf")
            .select("user_id", "rank", "title", "score"))


def _blocks(shelves: DataFrame, n_titles: int, n_shelves: int) -> tuple[DataFrame, int, int]:
    """The shelves dealt into blocks, each once for every panel of titles; and how many blocks and panels there are."""
    blocks, panels = -(-n_shelves // SHELF_BLOCK) or 1, -(-n_titles // TITLE_BLOCK) or 1
    return shelves.select("shelf", "n", "titles", F.pmod(F.xxhash64("shelf"), F.lit(blocks)).alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(panels - 1))).alias("panel")), blocks, panels


def _known_together(shelves: DataFrame, n_titles: int, n_shelves: int) -> DataFrame:
    """Rows (own, other, n): how many accounts know both titles, as one product of matrices a block of shelves."""

    def count(key: tuple, some: pd.DataFrame) -> pd.DataFrame:
        first, width = int(key[1]) * TITLE_BLOCK, min(TITLE_BLOCK, n_titles - int(key[1]) * TITLE_BLOCK)
        sums = np.zeros((n_titles, width))
        for begin in range(0, len(some), ROWS_AT_ONCE):
            part = some.iloc[begin:begin + ROWS_AT_ONCE]
            has = np.zeros((len(part), n_titles))
            has[np.repeat(np.arange(len(part)), part["titles"].map(len)), np.concatenate(part["titles"].to_list())] = 1
            sums += has.T @ (has[:, first:first + width] * part["n"].to_numpy()[:, None])
        own, other = np.nonzero(sums)
        return pd.DataFrame({"own": own, "other": other + first, "n": sums[own, other].astype(np.int64)})

    return (_blocks(shelves, n_titles, n_shelves)[0].groupBy("block", "panel").applyInPandas(count, "own int, other int, n long")
            .groupBy("own", "other").agg(F.sum("n").alias("n")))


def _likeness_sums(shelves: DataFrame, alike: DataFrame, n_titles: int, n_shelves: int, top: int) -> DataFrame:
    """Rows (shelf, other, likeness): the titles with the largest sums of likeness to a shelf's titles.

    Blocks of shelves meet blocks of titles, and each pair of blocks is one
    product of matrices.  Every shelf keeps its ``top`` titles of a block and those so near
    to them that rounding may make them equal.
    """
    left, blocks, _ = _blocks(shelves, n_titles, n_shelves)
    right = alike.select("own", "other", "likeness", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"),
                         F.floor(F.col("other") / TITLE_BLOCK).cast("int").alias("panel"))

    def add_up(key: tuple, some: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        first, width = int(key[1]) * TITLE_BLOCK, min(TITLE_BLOCK, n_titles - int(key[1]) * TITLE_BLOCK)
        owned, at = np.unique(pairs["own"].to_numpy(), return_inverse=True)
        likeness = np.zeros((len(owned), width))
        likeness[at, pairs["other"].to_numpy() - first] = pairs["likeness"].to_numpy()
        found = []
        for begin in range(0, len(some) if len(owned) else 0, ROWS_AT_ONCE):
            part = some.iloc[begin:begin + ROWS_AT_ONCE]
            row = np.repeat(np.arange(len(part)), part["titles"].map(len))
            title = np.concatenate(part["titles"].to_list())
            place = np.minimum(np.searchsorted(owned, title), len(owned) - 1)
            has = np.zeros((len(part), len(owned)))
            liked = owned[place] == title
            has[row[liked], place[liked]] = 1
            sums = has @ likeness          # whole numbers below 2 ** 53, so exact
            here = (title >= first) & (title < first + width)
            sums[row[here], title[here] - first] = 0
            least = np.partition(sums, -top, axis=1)[:, -top, None] if width > top else np.zeros((len(part), 1))
            shelf, other = np.nonzero((sums > 0) & (sums >= least - 2 * _FINE // 10**6))
            found.append(pd.DataFrame({"shelf": part["shelf"].to_numpy()[shelf], "other": (other + first).astype(np.int32),
                                       "likeness": sums[shelf, other].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"shelf": [], "other": [], "likeness": []})

    return (left.groupBy("block", "panel").cogroup(right.groupBy("block", "panel"))
            .applyInPandas(add_up, "shelf long, other int, likeness long"))


def work_history(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per day and work, each counted for the work that its name stood for at that time."""
    ctx = Context(spark, root)
    return daily_works(ctx.terms(("dictionary",)).select("ts", "term"), ctx.tables.title_aliases())


def daily_works(terms: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rows (day, title, n) from (ts, term): an as-of join with the works that names have stood for."""
    spans = title_spans(aliases)
    valid = (F.col("term") == F.col("name")) & (F.col("ts") >= F.col("since")) & (F.col("ts") < F.col("until"))
    return (terms.join(spans, valid, "left")
            .groupBy(F.to_date("ts").alias("day"), F.coalesce("title", "term").alias("title")).agg(F.count("*").alias("n")))


def _steps(aliases: DataFrame) -> DataFrame:
    """Where every name leads at every time, in one step: (name, title, since, until); a name without a title leads to itself."""
    always = [F.lit(day).cast("timestamp") for day in _ALWAYS]
    entries = aliases.groupBy("alias", "added_at").agg(F.max("title").alias("title"))
    after = F.lead("added_at").over(Window.partitionBy("alias").orderBy("added_at"))
    listed = entries.select(F.col("alias").alias("name"), F.coalesce("title", "alias").alias("title"),
                            F.col("added_at").alias("since"), F.coalesce(after, always[1]).alias("until"))
    unlisted = entries.groupBy("alias").agg(F.min("added_at").alias("until")).select(
        F.col("alias").alias("name"), F.col("alias").alias("title"), always[0].alias("since"), "until")
    titles = (aliases.where("title is not null").select(F.col("title").alias("name")).distinct()
              .join(aliases.select(F.col("alias").alias("name")), "name", "left_anti")
              .select("name", F.col("name").alias("title"), always[0].alias("since"), always[1].alias("until")))
    return listed.union(unlisted).union(titles)


def _followed(first: DataFrame, second: DataFrame) -> DataFrame:
    """Two steps as one, for the times at which both hold."""
    onward = second.toDF("name2", "title2", "since2", "until2")
    meets = (F.col("title") == F.col("name2")) & (F.col("since") < F.col("until2")) & (F.col("since2") < F.col("until"))
    return first.join(onward, meets).select("name", F.col("title2").alias("title"), F.greatest("since", "since2").alias("since"),
                                            F.least("until", "until2").alias("until"), (F.col("title2") != F.col("name2")).alias("moved"))


def title_spans(aliases: DataFrame) -> DataFrame:
    """Rows (name, title, since, until): the work that each name stands for from ``since`` until before ``until``.

    Entries count from when they were added.  The way from name to title is
    followed to its end with the entries of the same time; each round doubles
    the steps taken.  Times at which a name stands for itself, or leads
    round in a circle, are left out.
    """
    one = checkpointed(_steps(aliases))
    steps, rounds = one, math.ceil(math.log2(one.select("name").distinct().count() + 1)) + 1
    for _ in range(rounds):
        further = checkpointed(_followed(steps, steps))
        steps = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return _followed(steps, one.where("name = title")).drop("moved").where("name <> title")
