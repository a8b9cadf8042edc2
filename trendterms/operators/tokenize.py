"""Tokenize cleaned post text against a user dictionary and a base lexicon.

The tokenizer is a Spark job, not a per-row library call:

1. Dictionary pass.  All dictionary surfaces, whatever their tag, form one
   longest-match pattern; ``regexp_extract_all`` yields the leftmost-longest,
   non-overlapping hits.  Excluded entries are matched too, so a longer
   excluded entry hides the shorter custom entries inside it.
2. Segmentation.  A hit whose entry's segmentation is a true segmentation of
   its surface (equal once spaces are removed, but not equal as written) is
   expanded into its space-separated pieces.
3. General pass.  Each hit is replaced by one space.  The rest is scanned
   with the usable lexicon surfaces (longest first), falling back to the
   maximal run of one script class.  Jobs that need places of tokens scan
   whole Arrow batches instead (``scan_tokens``), with the same result.
4. Lookup.  Dictionary tokens take their entry's tag and general tokens the
   lexicon's part of speech, through broadcast joins with the two small
   lookup tables, whose sizes are checked when their patterns are built.

The dictionary and lexicon surfaces are collected once on the driver to
build the patterns and scanners; both tables are lookup data of bounded size.
Posts never leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendterms.functions.patterns import class_pattern, longest_match_pattern
from trendterms.operators.scan import TOKENS, Scanner, scan_tokens
from trendterms.sources.dictionary import lexicon_scan

# Script classes of the general pass (code point ranges).
KANJI = [(0x4E00, 0x9FFF), (0x3005, 0x3005)]              # CJK ideographs and 々
KATAKANA = [(0x30A1, 0x30FA), (0x30FC, 0x30FC)]           # katakana and the long-vowel mark ー
HIRAGANA = [(0x3040, 0x309F)]
LATIN = [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0xFF),
         (0xFF21, 0xFF3A), (0xFF41, 0xFF5A)]              # ASCII, Latin-1 and full-width letters
DIGITS = [(0x30, 0x39), (0xFF10, 0xFF19)]                 # ASCII and full-width digits

KANJI_CLASS = class_pattern(KANJI)
KATAKANA_CLASS = class_pattern(KATAKANA)
HIRAGANA_CLASS = class_pattern(HIRAGANA)
LATIN_CLASS = class_pattern(LATIN)
DIGIT_CLASS = class_pattern(DIGITS)

SCRIPT_RUNS = "|".join(c + "+" for c in (KANJI_CLASS, KATAKANA_CLASS, HIRAGANA_CLASS, LATIN_CLASS, DIGIT_CLASS))
#: An unlisted token that begins with one of these counts as a noun.
NOUN_LETTER = r"\A" + class_pattern([*KANJI, *KATAKANA, *LATIN])

NOUN = "名詞"            # part of speech: noun
COMMON = "一般"          # noun subclass: common
PROPER = "固有名詞"      # noun subclass: proper

def _in_ranges(cp: Column, ranges) -> Column:
    test = None
    for lo, hi in ranges:
        t = cp.between(lo, hi) if lo != hi else (cp == lo)
        test = t if test is None else (test | t)
    return test


def script_class(col: Column) -> Column:
    """The script class name of the first code point of ``col``, or null."""
    cp = F.ascii(col)            # the first code point
    return (F.when(_in_ranges(cp, KANJI), "kanji")
            .when(_in_ranges(cp, KATAKANA), "katakana")
            .when(_in_ranges(cp, HIRAGANA), "hiragana")
            .when(_in_ranges(cp, LATIN), "latin")
            .when(_in_ranges(cp, DIGITS), "digit"))


def compound_split(lexicon: DataFrame, kanji_min: int = 3, other_min: int = 8) -> DataFrame:
    """Long lexicon surfaces that are concatenations of other lexicon surfaces.

    A surface is long when it is all kanji with at least ``kanji_min`` code
    points, or has at least ``other_min`` otherwise.  For each long surface
    every proper substring is equi-joined to the surfaces, giving the edges
    of a word graph over its offsets; the fewest parts is the shortest path,
    computed per surface with an array fold.  Work per surface is bounded
    by the square of its length.
    """
    surfaces = lexicon.select("surface").where(F.length("surface") > 0).distinct()
    n = F.length("surface")
    all_kanji = F.col("surface").rlike(r"\A" + KANJI_CLASS + r"+\z")
    is_long = (all_kanji & (n >= kanji_min)) | (n >= other_min)
    subs = (surfaces.where(is_long).withColumn("n", n)
            .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
            .withColumn("l", F.explode(F.sequence(F.lit(1), F.col("n") - F.col("i"))))
            .where(F.col("l") < F.col("n"))
            .withColumn("part", F.expr("substring(surface, i + 1, l)")))
    parts = surfaces.select(F.col("surface").alias("part"))
    edges = (subs.join(parts, "part", "left_semi")
             .groupBy("surface", "n")
             .agg(F.collect_list(F.struct(F.col("i"), (F.col("i") + F.col("l")).alias("j"))).alias("edges")))
    # dist[j] = fewest parts covering offsets [0, j); the array holds dist[0..j-1].
    dist = F.expr("""
        aggregate(sequence(1, n), array(0),
          (acc, j) -> concat(acc, array(array_min(
              transform(filter(edges, e -> e.j = j and element_at(acc, e.i + 1) is not null),
                        e -> element_at(acc, e.i + 1) + 1)))))
    """)
    return (edges.withColumn("dist", dist)
            .select("surface", F.element_at("dist", F.col("n") + 1).cast("int").alias("n_parts"))
            .where(F.col("n_parts").isNotNull()))


def usable_surfaces(lexicon: DataFrame, split_compounds: bool = True) -> DataFrame:
    """Lexicon surfaces that the general pass looks for: without Latin letters, and compounds left to their parts."""
    usable = lexicon.select("surface").distinct().where(
        (F.length("surface") > 0) & ~F.col("surface").rlike(LATIN_CLASS))
    return usable.join(compound_split(lexicon).select("surface"), "surface", "left_anti") if split_compounds else usable


def _all_matches(df: DataFrame, text_col: str, matches_col: str, pattern: str) -> DataFrame:
    """``df`` with an array of all matches of a long pattern in a text that is never null.

    ``regexp_extract_all`` compares its whole pattern with the last row's each
    time; this one is compiled once and then only applied.
    """
    return RegexTokenizer(inputCol=text_col, outputCol=matches_col, pattern=pattern, gaps=False, toLowercase=False).transform(df)


@dataclass
class TokenizerModel:
    """Compiled patterns and lookup tables for one dictionary and lexicon."""

    dictionary: DataFrame          # dictionary_scan rows
    lexicon_pos: DataFrame         # lexicon_scan rows
    dict_pattern: str | None
    dict_scanner: Scanner
    general_source: object         # (pattern, n, scanner) or a callable computing it on first use
    n_dictionary: int

    def _general(self) -> tuple[str, int, Scanner]:
        """What the general pass needs, compiled from the lexicon on first use only."""
        if callable(self.general_source):
            self.general_source = self.general_source()
        return self.general_source

    @property
    def general_pattern(self) -> str:
        return self._general()[0]

    @property
    def n_lexicon(self) -> int:
        return self._general()[1]

    @staticmethod
    def general_pass(lexicon: DataFrame, split_compounds: bool = True) -> tuple[str, int, Scanner]:
        """Pattern, number of words and scanner of the general pass: usable lexicon surfaces, then script runs."""
        lex_surfaces = [r[0] for r in usable_surfaces(lexicon, split_compounds).collect()]
        lex_pattern = longest_match_pattern(lex_surfaces)
        general = SCRIPT_RUNS if lex_pattern is None else "(?:" + lex_pattern + ")|" + SCRIPT_RUNS
        return general, len(lex_surfaces), Scanner(lex_surfaces, (KANJI, KATAKANA, HIRAGANA, LATIN, DIGITS))

    @classmethod
    def build(cls, dictionary: DataFrame, lexicon: DataFrame | None,
              split_compounds: bool = True, general=None) -> "TokenizerModel":
        """Compile a tokenizer.

        ``general`` is what :meth:`general_pass` returns or a callable
        returning it; by default the lexicon is compiled the first time a
        general pass is needed.
        """
        spark = dictionary.sparkSession
        surfaces = [r[0] for r in dictionary.select("surface").collect()]
        dict_pattern = longest_match_pattern(surfaces)
        if lexicon is None:
            lexicon = spark.createDataFrame([], "surface string, cost int, pos1 string, pos2 string, pos3 string")
        source = general if general is not None else (lambda: cls.general_pass(lexicon, split_compounds))
        return cls(dictionary=dictionary, lexicon_pos=lexicon_scan(lexicon), dict_pattern=dict_pattern,
                   dict_scanner=Scanner(surfaces), general_source=source, n_dictionary=len(surfaces))

    # -- column expressions -------------------------------------------------

    def dictionary_hits(self, text: Column) -> Column:
        """Array of dictionary surfaces hit in ``text``, in order."""
        if self.dict_pattern is None:
            return F.array().cast("array<string>")
        return F.regexp_extract_all(text, F.lit(self.dict_pattern), 0)

    def general_text(self, text: Column) -> Column:
        """``text`` with every dictionary hit replaced by one space."""
        if self.dict_pattern is None:
            return text
        return F.regexp_replace(text, F.lit(self.dict_pattern), F.lit(" "))

    def scanned(self, text: Column) -> Column:
        """Array of (source, pos, token): dictionary hits, then general tokens with their place in :meth:`general_text`."""
        dictionary, general = self.dict_scanner, self._general()[2]

        def scan(texts: pa.Array) -> pa.Array:
            return scan_tokens(texts, dictionary, general)

        return F.arrow_udf(scan, TOKENS)(text)

    def _dict_lookup(self) -> DataFrame:
        return self.dictionary.select(F.col("surface").alias("d_surface"), F.col("tag").alias("d_tag"),
                                      segment_pieces(F.col("surface"), F.col("segmentation")).alias("d_pieces"))

    def _lex_lookup(self) -> DataFrame:
        return self.lexicon_pos.select(F.col("surface").alias("l_surface"), F.col("pos1").alias("l_pos1"),
                                     F.col("pos2").alias("l_pos2"))

    # -- DataFrame steps ----------------------------------------------------

    def explode_tokens(self, df: DataFrame, text: Column, keep, general: bool = True, outer: bool = False) -> DataFrame:
        """One row per token of ``text`` (keep columns, source, token): dictionary hits, then general tokens.

        ``general=False`` skips the general pass, for rules that count only
        dictionary terms.  ``outer=True`` keeps one null-token row for a text
        without tokens.
        """
        hits = self.dictionary_hits(text)
        if not general:
            found = df.select(*keep, F.lit("dictionary").alias("source"), (F.explode_outer if outer else F.explode)(hits).alias("token"))
            return found.withColumn("source", F.when(F.col("token").isNotNull(), F.col("source"))) if outer else found
        df = df.select(*keep, F.coalesce(hits, F.array().cast("array<string>")).alias("hits"),
                       F.coalesce(self.general_text(text), F.lit("")).alias("rest"))
        df = _all_matches(df, "rest", "words", self.general_pattern)
        both = (F.posexplode_outer if outer else F.posexplode)(F.concat("hits", "words"))
        source = F.when(F.col("i") < F.col("n_hits"), F.lit("dictionary")).when(F.col("i").isNotNull(), F.lit("general"))
        return (df.select(*keep, F.size("hits").alias("n_hits"), both.alias("i", "token"))
                .select(*keep, source.alias("source"), "token"))

    def tokens(self, clean: DataFrame, text_col: str = "text_clean", keep=("post_id", "ts"),
               general: bool = True) -> DataFrame:
        """One row per token: keep columns, token, source, tag, pos1, pos2.

        The text is scanned once per pass and exploded once; dictionary and
        general tokens then take their tag or part of speech from broadcast
        lookups.  Dictionary hits with a true segmentation become one token
        per piece.
        """
        exploded = self.explode_tokens(clean, F.col(text_col), keep, general)
        return self.lookup(exploded, general)

    def lookup(self, exploded: DataFrame, general: bool = True) -> DataFrame:
        """Attach tags (dictionary tokens) and parts of speech (general tokens)."""
        is_dict = F.col("source") == "dictionary"
        with_dict = exploded.join(self._dict_lookup(), (F.col("token") == F.col("d_surface")) & is_dict, "left")
        seg = (with_dict.withColumn("piece", F.explode(F.coalesce("d_pieces", F.array("token"))))
               .withColumn("token", F.col("piece")))
        if general:
            with_lex = seg.join(self._lex_lookup(), (F.col("token") == F.col("l_surface")) & ~is_dict, "left")
        else:
            with_lex = seg.select("*", *[F.lit(None).cast("string").alias(c) for c in ("l_surface", "l_pos1", "l_pos2")])
        known = F.col("l_surface").isNotNull()
        unknown_noun = F.col("token").rlike(NOUN_LETTER)
        pos1 = F.when(is_dict, F.lit(None)).when(known, F.col("l_pos1")).when(unknown_noun, F.lit(NOUN))
        pos2 = F.when(is_dict, F.lit(None)).when(known, F.col("l_pos2")).when(unknown_noun, F.lit(COMMON))
        cols = [c for c in exploded.columns if c not in ("source", "token")]
        return with_lex.select(*cols, "token", "source",
                               F.when(is_dict, F.col("d_tag")).cast("string").alias("tag"),
                               pos1.cast("string").alias("pos1"), pos2.cast("string").alias("pos2"))


def segment_pieces(surface: Column, segmentation: Column) -> Column:
    """Pieces of a dictionary hit: its segmentation's pieces when that is a true
    segmentation of the surface, else the surface alone."""
    true_seg = (segmentation != surface) & (F.replace(segmentation, F.lit(" "), F.lit("")) == surface)
    pieces = F.filter(F.split(segmentation, " ", -1), lambda x: x != "")
    return F.when(F.coalesce(true_seg, F.lit(False)), pieces).otherwise(F.array(surface))


def with_positions(tokens: Column, text: Column) -> Column:
    """Array of (pos, token): each token's 1-based code point start in ``text``.

    Tokens come from a left-to-right scan, so each one is the first
    occurrence of its string at or after the end of the previous token.
    """
    init = F.struct(F.lit(1).alias("next"),
                    F.array().cast("array<struct<pos:int,token:string>>").alias("out"))

    def step(acc, t):
        p = F.call_function("locate", t, text, acc["next"])
        return F.struct((p + F.length(t)).alias("next"),
                        F.concat(acc["out"], F.array(F.struct(p.cast("int").alias("pos"), t.alias("token")))).alias("out"))

    return F.aggregate(tokens, init, step, lambda acc: acc["out"])
