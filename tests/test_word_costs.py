"""Cheapest divisions into words against trying every division."""

import collections
import random

from brute import char_class, clean, gate, longest_scan, replace_hits
from fixtures import DICT_ROWS, lexicon_rows, post_rows, write_tables
from trendterms.operators.word_costs import cheapest_words
from trendterms.plans import tokens


def divisions(text, words, start=0):
    """Every allowed division of the text from ``start`` on, as lists of (start, piece, cost)."""
    if start == len(text):
        yield []
        return
    script, options = char_class(text[start]), []
    for end in range(start + 1, len(text) + 1):
        if text[start:end] in words:
            options.append((start, text[start:end], words[text[start:end]]))
    if not (options and script in ("kanji", "hiragana")):
        for end in range(start + 1, len(text) + 1):
            if end > start + 1 and (script is None or char_class(text[end - 1]) != script):
                break
            options.append((start, text[start:end], None))
    for piece in options:
        for rest in divisions(text, words, start + len(piece[1])):
            yield [piece, *rest]


def cheapest(text, words):
    highest = max(words.values(), default=0)
    best = min(divisions(text, words), key=lambda d: (sum(highest if c is None else c for _, _, c in d), len(d),
                                                      [(-len(p), c is None) for _, p, c in d]))
    return [(at + 1, piece, cost) for at, piece, cost in best if cost is not None or char_class(piece[0])]


def test_cheapest_words_equal_trying_every_division(spark):
    for seed in range(4):
        pick = random.Random(seed)
        letters = "空港のねカタ1a・𠮷 "
        words = {"".join(pick.choices(letters[:-1], k=pick.randint(1, 3))): pick.choice([0, 5, 5, 10, 30]) for _ in range(25 * (seed > 0))}
        texts = ["".join(pick.choices(letters, k=pick.randint(0, 9))) for _ in range(150)] + [None, "", "空港空港", "空港空港"]
        got = collections.defaultdict(list)
        rows = cheapest_words(spark.createDataFrame(list(enumerate(texts)), "post_id int, text string"),
                              spark.createDataFrame([*words.items()], "surface string, cost int"), keep=("post_id",)).collect()
        for r in rows:
            got[r["post_id"]].append((r["pos"], r["token"], r["cost"]))
        for i, text in enumerate(texts):
            assert sorted(got[i], key=lambda p: p[0]) == cheapest(text or "", words), (text, words)


def test_long_text_without_a_break(spark):
    texts = spark.createDataFrame([(1, "ねこ" * 3000)], "post_id int, text string")
    words = spark.createDataFrame([("ねこ", 3), ("ね", 2), ("こね", 1)], "surface string, cost int")
    got = sorted((r["pos"], r["token"], r["cost"]) for r in cheapest_words(texts, words, keep=("post_id",)).collect())
    # ね, then こね all along, and an unlisted こ at the end: 2 + 2999 + 3 is the least
    assert got == [(1, "ね", 2), *((i, "こね", 1) for i in range(2, 6000, 2)), (6000, "こ", None)]


def test_segmentation_of_posts(spark, folder):
    texts = ["きょうは関西国際空港でねこの騎士の映画", "Novaの放送は今日 http://t.co/a ｗｗ", "関西", None, "きょうは映画放送"]
    write_tables(spark, folder, posts=post_rows(texts + texts[:1]))
    words = {r[0]: r[3] for r in lexicon_rows() if r[0] != "関西国際空港"}
    want = collections.Counter()
    for text in texts + texts[:1]:
        if text and gate(text):
            text = clean(text)
            want.update(cheapest(replace_hits(text, longest_scan(text, {r[0] for r in DICT_ROWS})), words))
    got = tokens.word_cost_segmentation(spark, folder)
    assert got.columns == ["post_id", "ts", "pos", "token", "cost"]
    assert collections.Counter((r["pos"], r["token"], r["cost"]) for r in got.collect()) == want and want
