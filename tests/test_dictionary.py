"""Dictionary loading, rejects, conflicts, nesting and the lexicon reduction."""

from trendterms.sources.dictionary import (dictionary_nesting, dictionary_rejects, dictionary_scan,
                                           dictionary_tag_conflicts, lexicon_scan)
from trendterms.sources.tables import DICT_LINES_SCHEMA, LEXICON_SCHEMA

# made-up dictionary lines covering the irregular cases
LINES = [
    ("a.txt", 1, "星空,星空,ホシゾラ,カスタム名詞"),
    ("a.txt", 2, ""),
    ("a.txt", 3, "Go, Go!,Go, Go!,Go, Go!,カスタム名詞"),
    ("a.txt", 4, "Run! ,Run! ,ラン,カスタム名詞"),
    ("a.txt", 5, "星空,星空,ホシゾラ,除外名詞"),
    ("a.txt", 6, "A/B [x] (2),A/B [x] (2),エー,カスタム名詞\r"),
    ("a.txt", 7, "   "),
    ("b.txt", 1, "星空,星空,ホシゾラ,固有名詞\r"),
    ("b.txt", 2, "ハル,ハル,カスタム名詞"),
    ("b.txt", 3, "星空カフェ,星空カフェ,ホシゾラカフェ,カスタム名詞"),
    ("b.txt", 4, "\\/\\/,\\/\\/,x,カスタム名詞"),
]


def test_scan(spark):
    df = spark.createDataFrame(LINES, DICT_LINES_SCHEMA)
    got = {r["surface"]: (r["tag"], r["file_name"], r["line_no"]) for r in dictionary_scan(df).collect()}
    assert got == {
        "星空": ("固有名詞", "b.txt", 1),
        "Run! ": ("カスタム名詞", "a.txt", 4),
        "A/B [x] (2)": ("カスタム名詞", "a.txt", 6),
        "星空カフェ": ("カスタム名詞", "b.txt", 3),
        "\\/\\/": ("カスタム名詞", "b.txt", 4),
    }
    only_a = {r["surface"] for r in dictionary_scan(df, ["a.txt"]).collect()}
    assert only_a == {"星空", "Run! ", "A/B [x] (2)"}
    assert dictionary_scan(df, ["missing.txt"]).count() == 0


def test_rejects(spark):
    df = spark.createDataFrame(LINES, DICT_LINES_SCHEMA)
    got = sorted((r["file_name"], r["line_no"], r["n_fields"]) for r in dictionary_rejects(df).collect())
    assert got == [("a.txt", 3, 7), ("b.txt", 2, 3)]


def test_conflicts_and_nesting(spark):
    df = spark.createDataFrame(LINES, DICT_LINES_SCHEMA)
    c = dictionary_tag_conflicts(df).collect()
    assert len(c) == 1 and c[0]["surface"] == "星空"
    assert c[0]["tags"] == sorted(["カスタム名詞", "除外名詞", "固有名詞"]) and c[0]["n_lines"] == 3
    assert c[0]["winning_tag"] == "固有名詞"
    pairs = {(r["outer"], r["inner"]) for r in dictionary_nesting(df).collect()}
    assert pairs == {("星空カフェ", "星空")}


def test_lexicon_scan(spark):
    rows = [("x", 1, 1, 5, "名詞", "一般", "*", "*", "*", "*", "x", None),
            ("x", 1, 1, 3, "動詞", "自立", "*", "*", "*", "*", "x", None),
            ("x", 1, 1, 3, "助詞", "格助詞", "*", "*", "*", "*", "x", None),
            ("y", 1, 1, 7, "名詞", "一般", "*", "*", "*", "*", "y", None)]
    got = {r["surface"]: (r["pos1"], r["cost"]) for r in lexicon_scan(spark.createDataFrame(rows, LEXICON_SCHEMA)).collect()}
    assert got == {"x": ("助詞", 3), "y": ("名詞", 7)}
