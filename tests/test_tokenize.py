"""Tokenizing and term selection: golden snippets and brute-force scans."""

import collections

import pytest
from pyspark.sql import functions as F

import brute
from fixtures import SNIPPETS, post_rows, write_tables
from trendterms.operators.tokenize import TokenizerModel, compound_split
from trendterms.plans import tokens
from trendterms.plans.context import Context

EXPECTED = {  # snippet -> profile -> terms (intended rules, compounds split)
    0: {"dictionary": ["星空カフェ"], "nouns": ["星空カフェ"], "nouns_with_english": ["星空カフェ"]},
    1: {"dictionary": [], "nouns": [], "nouns_with_english": []},
    2: {"dictionary": ["ねこの騎士"], "nouns": ["ねこの騎士"], "nouns_with_english": ["ねこの騎士"]},
    3: {"dictionary": ["ねこの騎士"] * 2, "nouns": ["ねこの騎士"] * 2, "nouns_with_english": ["ねこの騎士"] * 2},
    4: {"dictionary": ["Nova"], "nouns": ["映画"], "nouns_with_english": ["Nova", "映画"]},
    5: {"dictionary": ["星空カフェ"], "nouns": ["星空カフェ"], "nouns_with_english": ["星空カフェ"]},
    6: {"dictionary": ["BLUE SKY RUN"], "nouns": ["関西", "国際", "空港", "BLUE SKY RUN"],
        "nouns_with_english": ["関西", "国際", "空港", "BLUE SKY RUN"]},
    7: {"dictionary": [], "nouns": [], "nouns_with_english": []},
}


def terms_by_snippet(terms):
    got = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in terms.collect():
        got[r["post_id"] - 1][r["profile"]].append(r["term"])
    return got


@pytest.fixture()
def snippets(spark, folder):
    return write_tables(spark, folder, posts=post_rows(SNIPPETS))


def test_snippets_intended(spark, snippets):
    got = terms_by_snippet(tokens.term_extraction(spark, snippets))
    for i, profiles in EXPECTED.items():
        for p, terms in profiles.items():
            assert sorted(got[i][p]) == sorted(terms), (i, p)


def test_snippets_literal(spark, snippets):
    ctx = Context(spark, snippets)
    got = terms_by_snippet(ctx.component_rules(text_rules="literal").terms(ctx.stream()))
    for i, profiles in EXPECTED.items():
        for p, terms in profiles.items():
            want = terms if i in (2, 4, 6) else []
            assert sorted(got[i][p]) == sorted(want), (i, p)


def test_segmentation_with_gate_off(spark, snippets):
    from trendterms.operators.terms import select_terms
    from trendterms.plans.pipeline import gate_and_clean
    ctx = Context(spark, snippets)
    tk = ctx.tokenizer("*")
    clean = gate_and_clean(ctx.stream().where(F.col("post_id") == 8), gate=False)
    got = [r["term"] for r in select_terms(tk.tokens(clean), ("dictionary",)).collect()]
    assert sorted(got) == ["タワー", "東京"]


def test_compounds_off(spark, snippets):
    ctx = Context(spark, snippets)
    from trendterms.plans.pipeline import TermRules
    rules = TermRules(ctx.tokenizer("*", split_compounds=False), profiles=("nouns",))
    got = [r["term"] for r in rules.terms(ctx.stream().where(F.col("post_id") == 7)).collect()]
    assert sorted(got) == ["BLUE SKY RUN", "関西国際空港"]


def test_compound_split_brute(spark, sf001):
    lex = Context(spark, sf001).tables.lexicon()
    got = {r["surface"]: r["n_parts"] for r in compound_split(lex).collect()}
    surfaces = {r[0] for r in lex.select("surface").distinct().collect() if r[0]}

    def fewest(s):
        best = [0] + [None] * len(s)
        for j in range(1, len(s) + 1):
            for i in range(j):
                part = s[i:j]
                if best[i] is not None and part in surfaces and part != s:
                    cand = best[i] + 1
                    best[j] = cand if best[j] is None else min(best[j], cand)
        return best[len(s)]

    want = {}
    for s in surfaces:
        kanji = all(brute.KANJI(c) for c in s)
        if (kanji and len(s) > 2) or len(s) > 7:
            n = fewest(s)
            if n is not None:
                want[s] = n
    assert got == want


def _compare_scans(spark, root):
    ctx = Context(spark, root)
    dic = {r["surface"] for r in ctx.dictionary("*").collect() if r["surface"]}
    comp = {r["surface"] for r in compound_split(ctx.tables.lexicon()).collect()}
    lex = {r[0] for r in ctx.tables.lexicon().select("surface").distinct().collect()}
    usable = {s for s in lex if s and s not in comp and not any(brute.LATIN(c) for c in s)}
    want_hits, want_gen = collections.Counter(), collections.Counter()
    for p in ctx.stream().select("post_id", "text").collect():
        if not brute.gate(p["text"]):
            continue
        c = brute.clean(p["text"])
        hits = brute.longest_scan(c, dic)
        want_hits.update((p["post_id"], pos, s) for pos, s in hits)
        want_gen.update((p["post_id"], pos, s) for pos, s in brute.general_scan(brute.replace_hits(c, hits), usable))
    got_hits = collections.Counter(tuple(r) for r in tokens.dictionary_match(spark, root).select("post_id", "pos", "surface").collect())
    got_gen = collections.Counter(tuple(r) for r in tokens.tokenize_corpus(spark, root).select("post_id", "pos", "token").collect())
    assert got_hits == want_hits
    assert got_gen == want_gen


def test_scans_match_brute_force(spark, sf001):
    _compare_scans(spark, sf001)


def test_scans_match_brute_force_odd(spark, odd):
    _compare_scans(spark, odd)


def test_profiles_nest(spark, sf001):
    """dictionary and nouns terms are each contained in nouns_with_english, occurrence for occurrence."""
    t = tokens.term_extraction(spark, sf001)
    c = collections.Counter((r["profile"], r["post_id"], r["ts"], r["term"]) for r in t.collect())
    wide = collections.Counter({k[1:]: v for k, v in c.items() if k[0] == "nouns_with_english"})
    for p in ("dictionary", "nouns"):
        sub = collections.Counter({k[1:]: v for k, v in c.items() if k[0] == p})
        assert not (sub - wide)


def test_min_length_is_utf16(spark, folder):
    rows = [("f.txt", 1, "𠮷,𠮷,ヨシ,カスタム名詞"), ("f.txt", 2, "咲,咲,サキ,カスタム名詞")]
    root = write_tables(spark, folder, posts=post_rows(["𠮷と咲のはなし"]), dict_rows=rows)
    got = [r["token"] for r in tokens.min_length_filter(spark, root).where("source = 'dictionary'").collect()]
    assert got == ["𠮷"]


def test_empty_dictionary(spark, folder):
    root = write_tables(spark, folder, posts=post_rows(SNIPPETS), dict_rows=[])
    assert tokens.dictionary_match(spark, root).count() == 0
    assert tokens.term_extraction(spark, root).where("profile = 'dictionary'").count() == 0
    assert tokens.tokenize_corpus(spark, root).count() > 0


def test_metacharacters_are_literal(spark, folder):
    rows = [("f.txt", 1, "A/B [x] (2),A/B [x] (2),エー,カスタム名詞"), ("f.txt", 2, "\\(^o^)/,\\(^o^)/,x,カスタム名詞"),
            ("f.txt", 3, "a.c,a.c,x,カスタム名詞")]
    root = write_tables(spark, folder, posts=post_rows(["これA/B [x] (2)と\\(^o^)/とabcだよ"]), dict_rows=rows)
    got = sorted(r["surface"] for r in tokens.dictionary_match(spark, root).collect())
    assert got == sorted(["A/B [x] (2)", "\\(^o^)/"])
