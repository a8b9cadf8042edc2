"""Small made-up inputs for the tests: a dictionary, a lexicon and posts.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from trendterms.sources.tables import APP_PROPERTIES_SCHEMA, DICT_LINES_SCHEMA, LEXICON_SCHEMA, POSTS_SCHEMA

CUSTOM, EXCL, EXCL2, PROPER = "カスタム名詞", "除外名詞", "除外", "固有名詞"

DICT_ROWS = [
    ("星空カフェ", "星空カフェ", "ホシゾラカフェ", CUSTOM),
    ("星空カフェ劇場版", "星空カフェ劇場版", "ホシゾラカフェゲキジョウバン", EXCL),
    ("ねこの騎士", "ねこの騎士", "ネコノキシ", CUSTOM),
    ("Nova", "Nova", "Nova", CUSTOM),
    ("BLUE SKY RUN", "BLUE SKY RUN", "BLUE SKY RUN", CUSTOM),
    ("凪", "凪", "ナギ", CUSTOM),
    ("東京タワー", "東京 タワー", "トウキョウタワー", CUSTOM),
    ("アニメ", "アニメ", "アニメ", EXCL2),
    ("the", "the", "the", EXCL2),
    ("RT", "RT", "RT", EXCL),
    ("限定特典", "限定特典", "ゲンテイトクテン", PROPER),
]

LEXICON_ROWS = [
    ("関西", "名詞", "固有名詞"), ("国際", "名詞", "一般"), ("空港", "名詞", "一般"), ("映画", "名詞", "一般"),
    ("放送", "名詞", "サ変接続"), ("今日", "名詞", "副詞可能"), ("関西国際空港", "名詞", "固有名詞"),
]

SNIPPETS = [
    "きょうは星空カフェを見た",
    "星空カフェ劇場版の限定特典",
    "RT ねこの騎士のアニメが好き http://t.co/a1",
    "ねこの騎士とねこの騎士ｗｗｗ",
    "Novaは2015年の映画",
    "http://t.co/b2 星空カフェはいいぞ http://t.co/c3",
    "関西国際空港でBLUE SKY RUNの放送を見た",
    "凪 東京タワー",
]

BASE = dt.datetime(2024, 1, 1, 0, 0, 0)


def dict_lines(file_name="fixture.txt", rows=DICT_ROWS):
    return [(file_name, i + 1, ",".join(r)) for i, r in enumerate(rows)]


def lexicon_rows(rows=LEXICON_ROWS):
    return [(s, 1, 1, 100, p1, p2, "*", "*", "*", "*", s, None) for s, p1, p2 in rows]


def post_rows(texts, start=BASE, step_seconds=10):
    out = []
    for i, t in enumerate(texts):
        ts = start + dt.timedelta(seconds=step_seconds * i)
        out.append((i + 1, ts, ts, 1, "u", "ja", None, t, None, []))
    return out


def write_tables(spark, root, posts=None, dict_rows=None, lexicon=None, properties=None):
    """Write the given rows as a table folder (missing tables are written empty)."""
    tables = {
        "posts": (posts or [], POSTS_SCHEMA),
        "dict_lines": (dict_rows if dict_rows is not None else dict_lines(), DICT_LINES_SCHEMA),
        "lexicon": (lexicon if lexicon is not None else lexicon_rows(), LEXICON_SCHEMA),
        "app_properties": (properties if properties is not None else [
            ("default", 1, "tokenizer.dict_path=./dictionary/fixture.txt"),
            ("default", 2, "take_rank_num=10"),
            ("default", 3, "twitter.searchKeyword="),
        ], APP_PROPERTIES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
