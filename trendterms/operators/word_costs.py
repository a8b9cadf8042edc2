"""Cheapest division of texts into words by the lexicon's word costs.

Texts are cut into blocks that no listed word reaches across, which leaves few
and short distinct blocks even in a large feed.  Each distinct block is divided
once: its substrings are joined with the words, and a fold from its end to its
start keeps the cheapest division of what follows each position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendterms.functions.patterns import class_pattern
from trendterms.operators.tokenize import DIGITS, HIRAGANA, KANJI, KATAKANA, LATIN, script_class, with_positions


def _letter(text, at) -> Column:
    return F.substring(text, at, F.lit(1))


def _block_pattern(words: DataFrame) -> str:
    """Runs of code points that have a script class or stand in some word."""
    letters = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("surface")),
                                                 lambda i: _letter(F.col("surface"), i))).alias("letter")).distinct()
    others = sorted(ord(r[0]) for r in letters.where(script_class(F.col("letter")).isNull()).collect())
    return class_pattern([*KANJI, *KATAKANA, *HIRAGANA, *LATIN, *DIGITS, *((p, p) for p in others)]) + "+"


def _starts(blocks: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """``block, starts``: each position of a block with its script class and the words that start there."""
    parts = (blocks.withColumn("i", F.explode(F.sequence(F.lit(1), F.length("block"))))
             .withColumn("n", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("block") - F.col("i") + 1)))))
    found = parts.join(words, F.substring(F.col("block"), F.col("i"), F.col("n")) == F.col("surface"), "left")
    word = F.when(F.col("surface").isNotNull(), F.struct("n", "cost"))
    start = F.struct("i", script_class(_letter(F.col("block"), F.col("i"))).alias("script"), "words")
    return (found.groupBy("block", "i").agg(F.collect_list(word).alias("words"))
            .groupBy("block").agg(F.sort_array(F.collect_list(start)).alias("starts")))


def _choice(total: Column, pieces: Column, length: Column, listed: bool, cost: Column) -> Column:
    """A division from some position on; the smallest one wins.

    Total cost comes first, then the number of pieces, then the length of the
    first piece (longer ones first), then whether it is a word.
    """
    return F.struct(total.cast("long").alias("total"), pieces.cast("int").alias("pieces"), (-length).cast("int").alias("shorter"),
                    F.lit(0 if listed else 1).alias("unlisted"), cost.cast("int").alias("cost"))


def _best_from_each_position(unlisted_cost: int) -> Column:
    """The best division from each position of ``starts`` to the end, then an empty one."""
    nothing = F.lit(None)
    init = F.struct(F.array(_choice(F.lit(0), F.lit(0), F.lit(0), True, nothing)).alias("best"),
                    F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("pieces"), F.lit(0).alias("before")).alias("run"),
                    nothing.cast("string").alias("script"))

    def step(acc: Column, at: Column) -> Column:
        after = acc["best"][0]
        ends_here = F.struct(after["total"].alias("total"), after["pieces"].alias("pieces"), (-at["i"]).alias("before"))
        # a piece that is no word may end anywhere in the run of its script; later ends first
        run = F.when(at["script"] == acc["script"], F.least(ends_here, acc["run"])).otherwise(ends_here)
        words = F.transform(at["words"], lambda w: _choice(
            acc["best"][w["n"] - 1]["total"] + w["cost"], acc["best"][w["n"] - 1]["pieces"] + 1, w["n"], True, w["cost"]))
        must_be_word = (F.size(words) > 0) & F.coalesce(at["script"].isin("kanji", "hiragana"), F.lit(False))
        other = _choice(run["total"] + F.lit(unlisted_cost), run["pieces"] + 1, 1 - at["i"] - run["before"], False, nothing)
        best = F.least(F.array_min(words), F.when(~must_be_word, other))
        return F.struct(F.concat(F.array(best), acc["best"]).alias("best"), run.alias("run"), at["script"].alias("script"))

    return F.aggregate(F.reverse("starts"), init, step, lambda acc: acc["best"])


def _pieces(unlisted_cost: int) -> Column:
    """Pieces ``i, n, cost`` of the best division of a block, without single code points of no script."""
    init = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<i:int,n:int,cost:int>>").alias("out"),
                    _best_from_each_position(unlisted_cost).alias("best"))

    def step(acc: Column, at: Column) -> Column:
        first = acc["best"][at["i"] - 1]
        piece = F.struct(at["i"].alias("i"), (-first["shorter"]).alias("n"), first["cost"].alias("cost"))
        shown = (first["unlisted"] == 0) | at["script"].isNotNull()
        here = at["i"] == acc["next"]
        return F.struct(F.when(here, at["i"] - first["shorter"]).otherwise(acc["next"]).alias("next"),
                        F.when(here & shown, F.concat(acc["out"], F.array(piece))).otherwise(acc["out"]).alias("out"),
                        acc["best"].alias("best"))

    return F.aggregate("starts", init, step, lambda acc: acc["out"])


def cheapest_words(texts: DataFrame, words: DataFrame, text_col: str = "text", keep=("post_id", "ts")) -> DataFrame:
    """One row per piece of the cheapest division of each text: keep columns, pos, token, cost.

    ``words`` has one row ``surface, cost`` per listed word.  Whatever is not
    listed can be one or more neighbouring code points of one script, at the
    highest cost of any word and with a null ``cost``; kanji and hiragana are
    left unlisted only where no word starts.  Fewer pieces win a tie, then the
    longer piece at the first difference.  ``pos`` counts code points from 1.
    Null and empty texts have no pieces, and repeated rows repeat theirs.
    """
    words = words.where(F.length("surface") > 0).select("surface", "cost")
    longest, highest = words.agg(F.max(F.length("surface")), F.max("cost")).first()
    runs = F.regexp_extract_all(F.col(text_col), F.lit(_block_pattern(words)), 0)
    blocks = (texts.select(*keep, F.explode(with_positions(runs, F.col(text_col))).alias("b"))
              .select(*keep, F.col("b.pos").alias("from"), F.col("b.token").alias("block")))
    divided = (_starts(blocks.select("block").distinct(), words, longest or 1)
               .select("block", _pieces(highest or 0).alias("pieces")))
    # explode would test each division for pieces first, and so work it out twice
    return (blocks.join(divided, "block").select(*keep, "from", "block", F.explode_outer("pieces").alias("p")).where("p is not null")
            .select(*keep, (F.col("from") + F.col("p.i") - 1).cast("int").alias("pos"),
                    F.substring(F.col("block"), F.col("p.i"), F.col("p.n")).alias("token"), F.col("p.cost").alias("cost")))
