"""Term selection: which tokens count as terms under each profile.

Profiles:

* ``dictionary``: dictionary tokens tagged as custom nouns.
* ``nouns_with_english``: the dictionary rule, or a general token that is a
  common or proper noun.
* ``nouns``: as ``nouns_with_english``, without tokens made only of ASCII
  letters or only of ASCII digits (custom terms included).

Every profile requires at least two UTF-16 code units.  Repeats are kept:
a term twice in a post is two occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendterms.functions.text import is_ascii_token, utf16_length
from trendterms.operators.tokenize import COMMON, NOUN, PROPER
from trendterms.sources.dictionary import CUSTOM_NOUN

PROFILES = ("dictionary", "nouns", "nouns_with_english")
MIN_LENGTH = 2


def long_enough(token: Column, min_length: int = MIN_LENGTH) -> Column:
    """At least ``min_length`` UTF-16 code units.  Tokens with that many code
    points pass at once; only shorter ones are measured in UTF-16."""
    return F.when(F.length(token) >= min_length, F.lit(True)).otherwise(utf16_length(token) >= min_length)


def is_custom_noun(source: Column, tag: Column) -> Column:
    return (source == "dictionary") & F.coalesce(tag == CUSTOM_NOUN, F.lit(False))


def is_common_or_proper_noun(source: Column, pos1: Column, pos2: Column) -> Column:
    return (source == "general") & F.coalesce((pos1 == NOUN) & pos2.isin(COMMON, PROPER), F.lit(False))


def profile_test(profile: str, min_length: int = MIN_LENGTH) -> Column:
    tok, src = F.col("token"), F.col("source")
    custom = is_custom_noun(src, F.col("tag"))
    if profile == "dictionary":
        rule = custom
    elif profile == "nouns_with_english":
        rule = custom | is_common_or_proper_noun(src, F.col("pos1"), F.col("pos2"))
    elif profile == "nouns":
        rule = (custom | is_common_or_proper_noun(src, F.col("pos1"), F.col("pos2"))) & ~is_ascii_token(tok)
    else:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    return long_enough(tok, min_length) & rule


def term_class() -> Column:
    return F.when(F.col("source") == "dictionary", F.col("tag")).otherwise(F.col("pos2"))


def select_terms(tokens: DataFrame, profiles=PROFILES, min_length: int = MIN_LENGTH,
                 keep=("post_id", "ts")) -> DataFrame:
    """Terms of ``tokens`` for each profile: keep columns, profile, term, term_class.

    Accepts any token table with ``token, source, tag, pos1, pos2``, so the
    tokens of another analyzer can be used too.  With one profile this is a
    filter; with several, each token row expands to the profiles it passes.
    """
    profiles = list(profiles)
    if len(profiles) == 1:
        out = tokens.where(profile_test(profiles[0], min_length)).withColumn("profile", F.lit(profiles[0]))
    else:
        unknown = set(profiles).difference(PROFILES)
        if unknown:
            raise ValueError(f"unknown profiles {sorted(unknown)}; expected some of {PROFILES}")
        # the widest rule holds for every term; what the others ask for besides is little
        tokens = tokens.where(profile_test("nouns_with_english", min_length))
        besides = {"dictionary": F.col("source") == "dictionary", "nouns": ~is_ascii_token(F.col("token")),
                   "nouns_with_english": F.lit(True)}
        tests = F.array(*[F.when(besides[p], F.lit(p)) for p in profiles])
        out = tokens.withColumn("profile", F.explode(F.filter(tests, lambda x: x.isNotNull())))
    return out.select(*keep, "profile", F.col("token").alias("term"), term_class().alias("term_class"))
