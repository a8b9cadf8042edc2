"""Report jobs checked against plain-Python counts of the same rows."""

import collections
import datetime as dt
import json

from pyspark.sql import functions as F

import brute
from compare import diff, spark_rows
from trendterms.plans import ingest, tokens, trending
from trendterms.plans.context import Context
from trendterms.sources.posts import decode_feed, first_delivery
from trendterms.sources.tables import FEED_RECORDS_SCHEMA

MIN = dt.timedelta(minutes=1)


def minute(ts):
    return ts.replace(second=0, microsecond=0)


def noun_rows(spark, root, profile="nouns"):
    return [r for r in Context(spark, root).terms((profile,)).collect()]


def test_term_post_counts(spark, sf001):
    ticks = Context(spark, sf001).ticks()
    first = dt.datetime.fromtimestamp(ticks.first_us / 1e6, dt.timezone.utc).replace(tzinfo=None)
    last = dt.datetime.fromtimestamp(ticks.last_us / 1e6, dt.timezone.utc).replace(tzinfo=None)
    want = collections.defaultdict(set)
    for r in noun_rows(spark, sf001):
        p = minute(r["ts"])
        for k in range(1, 61):
            t = p + k * MIN
            if first <= t <= last:
                want[(t, r["term"])].add(r["post_id"])
    got = {(r[0], r[1]): r[2] for r in trending.term_post_counts(spark, sf001).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_daily_counts_and_first_seen(spark, sf001):
    rows = Context(spark, sf001).terms().collect()
    n, posts, first = collections.Counter(), collections.defaultdict(set), {}
    for r in rows:
        key = (r["profile"], r["ts"].date(), r["term"])
        n[key] += 1
        posts[key].add(r["post_id"])
        fk = (r["profile"], r["term"])
        first[fk] = min(first.get(fk, (r["ts"], r["post_id"])), (r["ts"], r["post_id"]))
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in trending.daily_term_counts(spark, sf001).collect()}
    assert got == {k: (v, len(posts[k])) for k, v in n.items()}
    fs = {(r[0], r[1]): (r[2], r[3]) for r in trending.term_first_seen(spark, sf001).collect()}
    assert fs == first


def test_cooccurrence(spark, sf001):
    per_post = collections.defaultdict(set)
    for r in noun_rows(spark, sf001, "dictionary"):
        per_post[(r["ts"].date(), r["post_id"])].add(r["term"])
    pairs = collections.defaultdict(set)
    for (day, pid), terms in per_post.items():
        s = sorted(terms)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                pairs[(day, s[i], s[j])].add(pid)
    want = {k: len(v) for k, v in pairs.items() if len(v) >= 2}
    got = {(r[0], r[1], r[2]): r[3] for r in trending.term_cooccurrence(spark, sf001).collect()}
    assert got == want


def test_approx_top_terms(spark, sf01):
    exact = collections.Counter(r["term"] for r in noun_rows(spark, sf01))
    total = sum(exact.values())
    got = {r["term"]: r["est_n"] for r in trending.approx_top_terms(spark, sf01).collect()}
    phi, eps = 0.001, 0.0001
    assert {t for t, c in exact.items() if c >= phi * total} <= set(got)
    assert all(exact[t] >= (phi - eps) * total for t in got)
    assert all(abs(exact[t] - est) <= eps * total for t, est in got.items())


def test_approx_distinct_terms(spark, sf001):
    exact = {r["window_end"]: r["n_terms"] for r in trending.distinct_terms(spark, sf001)
             .where("profile = 'nouns' and window_minutes = 60").collect()}
    got = {r[0]: r[1] for r in trending.approx_distinct_terms(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[t] - n) <= 0.05 * n for t, n in exact.items())


def test_arrival_lag_quantiles(spark, sf001):
    lags = collections.defaultdict(list)
    for r in Context(spark, sf001).posts().where("created_at is not null").collect():
        lags[r["received_at"].replace(minute=0, second=0, microsecond=0)].append(
            (r["received_at"] - r["created_at"]).total_seconds())
    for r in ingest.arrival_lag_quantiles(spark, sf001).collect():
        xs = sorted(lags[r["hour"]])
        assert r["n_rows"] == len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


def test_rank_changes_and_rising(spark, sf001):
    full = {(r["window_end"], r["term"]): r["rank"] for r in trending.rank_terms(spark, sf001)
            .where("profile = 'dictionary' and window_minutes = 60").collect()}
    for r in trending.rank_changes(spark, sf001).collect():
        assert r["rank"] <= 10
        prev = full.get((r["window_end"] - MIN, r["term"]))
        assert r["prev_rank"] == prev
        assert r["delta"] == (None if prev is None else prev - r["rank"])
    for r in trending.rising_terms(spark, sf001).collect():
        assert r["n5"] >= 3 and abs(r["score"] - (r["n5"] / 5) / (r["n60"] / 60)) < 1e-9


def test_dictionary_coverage(spark, sf001):
    ctx = Context(spark, sf001)
    texts = [brute.clean(r["text"]) for r in ctx.stream().collect() if brute.gate(r["text"])]
    lines = collections.defaultdict(dict)
    for r in ctx.tables.dict_lines().orderBy("file_name", "line_no").collect():
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if not line.strip():
            continue
        f = line.split(",")
        if len(f) == 4:
            lines[r["file_name"]][f[0]] = f[3]
    want = {}
    for name, entries in lines.items():
        custom = [s for s, tag in entries.items() if tag == "カスタム名詞" and s]
        want[name] = (len(custom), sum(1 for s in custom if any(s in t for t in texts)))
    got = {r[0]: (r[1], r[2]) for r in tokens.dictionary_coverage(spark, sf001).collect()}
    assert got == want


def test_new_term_candidates(spark, sf001):
    ctx = Context(spark, sf001)
    lex = {r[0] for r in ctx.tables.lexicon().select("surface").collect()}
    dic = {r[0] for r in ctx.dictionary("*").select("surface").collect()}
    n, posts = collections.Counter(), collections.defaultdict(set)
    for r in tokens.tokenize_corpus(spark, sf001).collect():
        t = r["token"]
        if brute.char_class(t[0]) in ("katakana", "latin") and t not in lex and t not in dic:
            key = (r["ts"].date(), t)
            n[key] += 1
            posts[key].add(r["post_id"])
    want = {k: (v, len(posts[k])) for k, v in n.items() if len(posts[k]) >= 5}
    got = {(r[0], r[1]): (r[2], r[3]) for r in tokens.new_term_candidates(spark, sf001).collect()}
    assert got == want


def test_keyword_match_counts(spark, sf001):
    ctx = Context(spark, sf001)
    texts = [r["text"].lower() for r in ctx.stream().collect()]
    want = {}
    for s in ctx.all_settings():
        for phrase, words in s.keywords:
            want[(s.name, phrase)] = sum(1 for t in texts if all(w.lower() in t for w in words))
    got = {(r[0], r[1]): r[2] for r in ingest.keyword_match_counts(spark, sf001).collect()}
    assert got == want and got


def test_trending_by_config_matches_single_configs(spark, sf001):
    by = trending.trending_by_config(spark, sf001)
    default = spark_rows(by.where("config_name = 'default'").drop("config_name"))
    single = spark_rows(trending.trending_dictionary_terms(spark, sf001))
    assert default == single, diff(default, single)


def test_feed_decode_cases(spark):
    # made-up queue records covering the malformed kinds
    vals = [
        json.dumps({"id": 1, "text": "a", "created_at": "Fri Apr 17 00:08:37 +0000 2026", "user": {"id": 7},
                    "entities": {"hashtags": [{"text": "x"}, {"text": "y"}]}, "retweeted_status": {"id": 0}}),
        json.dumps({"id": "2", "text": "b"}),
        json.dumps({"id": 3}),
        json.dumps({"id": 4, "text": None}),
        '{"id":5,"text":"\\u3042","entities":null}',
        json.dumps({"delete": {"status": {"id": 1, "user_id": 2}, "timestamp_ms": "1"}}),
        '{"id":6,"text":"tr',
        json.dumps({"id": 7, "text": "c", "created_at": "garbage"}),
    ]
    ts = dt.datetime(2026, 4, 17)
    rows = [("posts.raw", 0, i, ts, None, v) for i, v in enumerate(vals)]
    rows.append(rows[0])     # a replayed record
    good, bad = decode_feed(spark.createDataFrame(rows, FEED_RECORDS_SCHEMA))
    g = {r["post_id"]: r for r in good.collect()}
    assert set(g) == {1, 5, 7}
    assert g[1]["hashtags"] == ["x", "y"] and g[1]["retweet_of"] == 0 and g[1]["user_id"] == 7
    assert g[1]["created_at"] == dt.datetime(2026, 4, 17, 0, 8, 37)
    assert g[5]["text"] == "あ" and g[5]["hashtags"] is None and g[7]["created_at"] is None
    assert sorted(r["offset"] for r in bad.collect()) == [1, 2, 3, 5, 6]


def test_first_delivery_is_idempotent(spark, odd):
    posts = Context(spark, odd).posts()
    once = first_delivery(posts)
    assert once.count() == posts.select("post_id").distinct().count()
    assert spark_rows(first_delivery(once)) == spark_rows(once)
