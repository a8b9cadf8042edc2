"""Gates, link and laughter rules, token tests, keywords and settings."""

import pytest
from pyspark.sql import functions as F

from trendterms.functions import text as tx
from trendterms.functions.text import parse_keywords
from trendterms.sources.settings import settings_load


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, literal, intended", [
    ("すごいｗｗｗ", False, True),
    ("hello", True, False),
    ("!!! #", False, False),
    ("", False, False),
    ("見た http://t.co/abc 最高", True, True),
    ("http://t.co/x Fate/stay night", True, False),
    ("がぎ", False, True),           # decomposed kana: the combining mark is in the block
])
def test_gates(spark, text, literal, intended):
    assert one(spark, text, lambda c: tx.passes_gate(c, "literal")) is literal
    assert one(spark, text, lambda c: tx.passes_gate(c, "intended")) is intended


@pytest.mark.parametrize("text, literal, intended", [
    ("見た http://t.co/abc 最高", "見た abc 最高", "見た  最高"),
    ("http://t.co/x Fate/stay night", "stay night", " Fate/stay night"),
    ("http://example.com", "http://example.com", ""),
    ("httpss://a/b", "b", "httpss://a/b"),
    ("a http://x/y b http://z/w c", "a w c", "a  b  c"),
    ("line http://a/b\nnext/x", "line b\nnext/x", "line \nnext/x"),
    ("リンクhttps://a.b/cを見て", "リンクcを見て", "リンクを見て"),
])
def test_url_rules(spark, text, literal, intended):
    assert one(spark, text, lambda c: tx.strip_urls(c, "literal")) == literal
    assert one(spark, text, lambda c: tx.strip_urls(c, "intended")) == intended


def test_laughter_rules(spark):
    assert one(spark, "草ｗｗＷw", lambda c: tx.strip_laughter(c, "intended")) == "草Ｗw"
    assert one(spark, "草ｗｗ", lambda c: tx.strip_laughter(c, "literal")) == "草ｗｗ"
    assert one(spark, "a¥¥uff57b", lambda c: tx.strip_laughter(c, "literal")) == "ab"


@pytest.mark.parametrize("token, units, ascii_only", [
    ("咲", 1, False), ("𠮷", 2, False), ("Fate", 4, True), ("2015", 4, True),
    ("osc15hi", 7, False), ("Ｆａｔｅ", 4, False), ("für", 3, False), ("a b", 3, False),
])
def test_token_tests(spark, token, units, ascii_only):
    assert one(spark, token, tx.utf16_length) == units
    assert one(spark, token, tx.is_ascii_token) is ascii_only


def test_keywords(spark):
    phrases = parse_keywords(" 川近機,RED COMET, ,,小砂 ")
    assert [p for p, _ in phrases] == ["川近機", "RED COMET", "小砂"]
    assert phrases[1][1] == ["RED", "COMET"]
    assert parse_keywords("a　b") == [("a　b", ["a", "b"])]
    assert parse_keywords("") == [] and parse_keywords(None) == []
    rows = [("red comet run",), ("ＲＥＤ comet",), ("comet",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.where(tx.matches_keywords(F.col("t"), phrases)).collect()]
    assert got == ["red comet run"]
    full_width = parse_keywords("ｒｅｄ")
    assert df.where(tx.matches_keywords(F.col("t"), full_width)).count() == 1
    assert df.where(tx.matches_keywords(F.col("t"), [])).count() == 4


def test_settings_parse(spark):
    lines = [
        ("c", 1, "# comment"), ("c", 2, "   "), ("c", 3, "! bang"), ("c", 4, "a=1"),
        ("c", 5, " b : two words  "), ("c", 6, "a = 3"), ("c", 7, "empty="), ("c", 8, "url=http://x:80/y"),
        ("d", 1, "a=9"),
    ]
    df = spark.createDataFrame(lines, "config_name string, line_no int, line string")
    got = {(r[0], r[1]): r[2] for r in settings_load(df).collect()}
    assert got == {("c", "a"): "3", ("c", "b"): "two words  ", ("c", "empty"): "", ("c", "url"): "http://x:80/y",
                   ("d", "a"): "9"}
