"""User dictionaries and the base lexicon as tables.

A dictionary file is headerless CSV ``surface,segmentation,reading,tag``
without quoting, stored one line per row.  Loading strips one trailing
carriage return, skips blank lines and sets aside lines that do not split
into exactly four fields.  One entry is kept per surface: the last accepted
line in (file name, line number) order wins, across files too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUSTOM_NOUN = "カスタム名詞"       # the one tag whose entries are counted as terms

_CR = r"\r\z"
_BLANK = r"\A\s*\z"


def _lines(dict_lines: DataFrame, files=None) -> DataFrame:
    df = dict_lines
    if files is not None:
        df = df.where(F.col("file_name").isin(list(files)))
    clean = F.regexp_replace("line", _CR, "")
    return (df.withColumn("clean", clean)
            .where(~F.col("clean").rlike(_BLANK))
            .withColumn("fields", F.split("clean", ",", -1)))


def accepted_lines(dict_lines: DataFrame, files=None) -> DataFrame:
    """Every well-formed line: surface, segmentation, reading, tag, file_name, line_no."""
    f = F.col("fields")
    return (_lines(dict_lines, files).where(F.size(f) == 4)
            .select(f[0].alias("surface"), f[1].alias("segmentation"), f[2].alias("reading"),
                    f[3].alias("tag"), "file_name", "line_no"))


def dictionary_scan(dict_lines: DataFrame, files=None) -> DataFrame:
    """One entry per surface; the last accepted line in read order wins."""
    order = F.struct("file_name", "line_no")
    entry = F.struct("segmentation", "reading", "tag", "file_name", "line_no")
    return (accepted_lines(dict_lines, files)
            .groupBy("surface")
            .agg(F.max_by(entry, order).alias("e"))
            .select("surface", "e.segmentation", "e.reading", "e.tag", "e.file_name", "e.line_no"))


def dictionary_rejects(dict_lines: DataFrame, files=None) -> DataFrame:
    """Lines that are neither blank nor four comma-separated fields."""
    return (_lines(dict_lines, files).where(F.size("fields") != 4)
            .select("file_name", "line_no", "line", F.size("fields").cast("int").alias("n_fields")))


def dictionary_for_file(dict_lines: DataFrame, file_name: str | None) -> DataFrame:
    """The dictionary of one named file; empty when the file is absent or unnamed."""
    return dictionary_scan(dict_lines, [file_name] if file_name else [])


def lexicon_scan(lexicon: DataFrame) -> DataFrame:
    """One part of speech per surface: lowest cost, then pos1, pos2, pos3."""
    best = F.min(F.struct("cost", "pos1", "pos2", "pos3"))
    return (lexicon.groupBy("surface").agg(best.alias("b"))
            .select("surface", "b.pos1", "b.pos2", "b.pos3", "b.cost"))


def dictionary_tag_conflicts(dict_lines: DataFrame) -> DataFrame:
    """Surfaces whose accepted lines carry more than one tag, with the winner."""
    lines = accepted_lines(dict_lines)
    stats = (lines.groupBy("surface")
             .agg(F.array_sort(F.collect_set("tag")).alias("tags"),
                  F.count(F.lit(1)).alias("n_lines"),
                  F.max_by("tag", F.struct("file_name", "line_no")).alias("winning_tag")))
    return stats.where(F.size("tags") > 1)


def dictionary_nesting(dict_lines: DataFrame) -> DataFrame:
    """Ordered pairs (outer, inner) of distinct surfaces with inner inside outer.

    Every substring of every surface is generated and equi-joined to the
    surfaces, so no pairwise comparison is made.  Substrings are bounded by
    the square of the longest surface.
    """
    entries = dictionary_scan(dict_lines).where(F.length("surface") > 0)
    n = F.length("surface")
    subs = (entries.select(F.col("surface").alias("outer"), F.col("tag").alias("outer_tag"), n.alias("n"))
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("n"))))
            .withColumn("len", F.explode(F.sequence(F.lit(1), F.col("n") - F.col("start") + 1)))
            .where(F.col("len") < F.col("n"))
            .select("outer", "outer_tag", F.substring(F.col("outer"), F.col("start"), F.col("len")).alias("inner"))
            .distinct())
    inner = entries.select(F.col("surface").alias("inner"), F.col("tag").alias("inner_tag"))
    return subs.join(inner, "inner").select("outer", "inner", "outer_tag", "inner_tag")
