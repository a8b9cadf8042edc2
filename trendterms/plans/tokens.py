"""Tokenization jobs: dictionary hits, segments, general tokens, lookups and term filters.

They all use the dictionary of every file (all tags) and the intended text
rules, over the gated and cleaned post stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendterms.functions.text import is_ascii_token
from trendterms.operators.terms import is_common_or_proper_noun, is_custom_noun, long_enough, select_terms
from trendterms.operators.tokenize import script_class, segment_pieces, usable_surfaces, with_positions
from trendterms.operators.word_costs import cheapest_words
from trendterms.plans.context import Context
from trendterms.plans.pipeline import gate_and_clean, spread
from trendterms.sources.dictionary import CUSTOM_NOUN, lexicon_scan

TOKEN_COLUMNS = ["post_id", "ts", "token", "source", "tag", "pos1", "pos2"]


def _clean(ctx: Context) -> DataFrame:
    return gate_and_clean(spread(ctx.stream().select("post_id", "ts", "text")), "intended")


def _hits_with_pos(ctx: Context) -> DataFrame:
    tk = ctx.tokenizer("*")
    text = F.col("text_clean")
    hits = _clean(ctx).select("post_id", "ts", F.explode(with_positions(tk.dictionary_hits(text), text)).alias("h"))
    d = tk.dictionary.select(F.col("surface").alias("d_surface"), "tag", "segmentation")
    return (hits.select("post_id", "ts", F.col("h.pos").alias("pos"), F.col("h.token").alias("surface"))
            .join(d, F.col("surface") == F.col("d_surface"), "left").drop("d_surface"))


def dictionary_match(spark: SparkSession, root: str) -> DataFrame:
    """Leftmost-longest dictionary hits with their 1-based code point position and tag."""
    return _hits_with_pos(Context(spark, root)).select("post_id", "ts", "pos", "surface", "tag")


def dictionary_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Hits expanded into segments where the entry is a true segmentation."""
    hits = _hits_with_pos(Context(spark, root))
    pieces = segment_pieces(F.col("surface"), F.col("segmentation"))
    return hits.select("post_id", "ts", "pos", F.posexplode(pieces).alias("i", "token"), "tag") \
        .select("post_id", "ts", "pos", (F.col("i") + 1).cast("int").alias("seg_no"), "token", "tag")


def tokenize_corpus(spark: SparkSession, root: str) -> DataFrame:
    """General-pass tokens with their position in the hit-replaced text."""
    ctx = Context(spark, root)
    found = ctx.tokenizer("*").scanned(F.col("text_clean"))
    return (_clean(ctx).select("post_id", "ts", F.explode(found).alias("t")).where("t.source = 'general'")
            .select("post_id", "ts", F.col("t.pos").alias("pos"), F.col("t.token").alias("token")))


def word_cost_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """The text between dictionary hits, divided into words so that their lexicon costs are smallest."""
    ctx = Context(spark, root)
    lexicon = ctx.tables.lexicon()
    words = lexicon_scan(lexicon).join(usable_surfaces(lexicon), "surface", "left_semi")
    texts = _clean(ctx).select("post_id", "ts", ctx.tokenizer("*").general_text(F.col("text_clean")).alias("text"))
    return cheapest_words(texts, words)


def token_tag_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every token with its dictionary tag or lexicon part of speech."""
    ctx = Context(spark, root)
    return ctx.component_rules().tokens(ctx.stream()).select(*TOKEN_COLUMNS)


def _tokens(spark, root) -> DataFrame:
    return token_tag_lookup(spark, root)


def min_length_filter(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root).where(long_enough(F.col("token")))


def ascii_token_filter(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root).where(~is_ascii_token(F.col("token")))


def custom_noun_filter(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root).where(is_custom_noun(F.col("source"), F.col("tag")))


def noun_pos_filter(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root).where(is_common_or_proper_noun(F.col("source"), F.col("pos1"), F.col("pos2")))


def exclusion_terms(spark: SparkSession, root: str) -> DataFrame:
    """Suppressed dictionary occurrences per (tag, token)."""
    t = _tokens(spark, root)
    return (t.where((F.col("source") == "dictionary") & ~F.coalesce(F.col("tag") == CUSTOM_NOUN, F.lit(False)))
            .groupBy("tag", "token").agg(F.count(F.lit(1)).alias("n")))


def term_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Terms of every post under all three profiles."""
    return Context(spark, root).terms()


def term_class(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and distinct terms per (profile, term_class)."""
    return (term_extraction(spark, root).groupBy("profile", "term_class")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("term").alias("n_terms")))


def new_term_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Frequent katakana or Latin runs unknown to both the lexicon and the dictionary."""
    ctx = Context(spark, root)
    tk = ctx.tokenizer("*")
    text = F.col("text_clean")
    clean = _clean(ctx)
    runs = (clean.select("post_id", "ts", F.explode(tk.scanned(text)).alias("t"))
            .where("t.source = 'general'").select("post_id", "ts", "t.token")
            .where(script_class(F.col("token")).isin("katakana", "latin")))
    lex = ctx.tables.lexicon().select(F.col("surface").alias("token")).distinct()
    dic = tk.dictionary.select(F.col("surface").alias("token"))
    unknown = runs.join(lex, "token", "left_anti").join(dic, "token", "left_anti")
    return (unknown.groupBy(F.to_date("ts").alias("day"), "token")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("post_id").alias("n_posts"))
            .where(F.col("n_posts") >= 5))


def dictionary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per dictionary file: custom entries, and how many occur in some cleaned text.

    Each file is loaded on its own (last line wins within the file).  One
    pattern over all files' custom surfaces finds, at every text position,
    the longest surface starting there (a zero-width lookahead scan).  A
    surface occurs in a text exactly when it is a prefix of one of those
    matches, so the distinct matches are joined to the entries by prefix;
    no text is compared with every entry.
    """
    from trendterms.functions.patterns import longest_match_pattern
    from trendterms.sources.dictionary import accepted_lines

    ctx = Context(spark, root)
    lines = accepted_lines(ctx.tables.dict_lines())
    per_file = (lines.groupBy("file_name", "surface")
                .agg(F.max_by("tag", "line_no").alias("tag")))
    entries = per_file.where((F.col("tag") == CUSTOM_NOUN) & (F.length("surface") > 0))
    surfaces = [r[0] for r in entries.select("surface").distinct().collect()]
    pattern = longest_match_pattern(surfaces)
    if pattern is None:
        seen = spark.createDataFrame([], "surface string")
    else:
        found = (_clean(ctx).select(F.explode(F.regexp_extract_all(
            F.col("text_clean"), F.lit("(?=(" + pattern + "))"), 1)).alias("m")).distinct())
        seen = found.select(F.explode(F.expr("transform(sequence(1, length(m)), i -> substring(m, 1, i))"))
                            .alias("surface")).distinct()
    flagged = entries.join(seen.withColumn("hit", F.lit(True)), "surface", "left")
    stats = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_if(F.col("hit").isNotNull()).alias("n_seen"))
    files = lines.select("file_name").distinct()
    return (files.join(stats, "file_name", "left")
            .select("file_name", F.coalesce("n_entries", F.lit(0)).cast("long").alias("n_entries"),
                    F.coalesce("n_seen", F.lit(0)).cast("long").alias("n_seen")))
