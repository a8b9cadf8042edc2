"""Reports on rankings and their causes, checked against plain-Python counts."""

import collections
import datetime as dt
import json

from compare import diff, spark_rows
from fixtures import BASE, post_rows, write_tables
from trendterms.plans import changes, trending
from trendterms.plans.context import Context
from trendterms.sources.posts import decode_feed, deletion_notices, without_deleted
from trendterms.sources.tables import FEED_RECORDS_SCHEMA

MIN = dt.timedelta(minutes=1)


def top_rows(spark, root, length):
    return (trending.top_k(spark, root).where(f"profile = 'dictionary' and window_minutes = {length}")
            .select("window_end", "rank", "term", "n"))


def test_rank_changes_5m(spark, sf001):
    full = {(r["window_end"], r["term"]): r["rank"] for r in trending.rank_terms(spark, sf001)
            .where("profile = 'dictionary' and window_minutes = 5").collect()}
    got = trending.rank_changes_5m(spark, sf001).collect()
    assert {(r["window_end"], r["term"]): r["rank"] for r in got} == {k: v for k, v in full.items() if v <= 10}
    for r in got:
        prev = full.get((r["window_end"] - MIN, r["term"]))
        assert (r["prev_rank"], r["delta"]) == (prev, None if prev is None else prev - r["rank"])


def test_trend_episodes(spark, sf001):
    seen = collections.defaultdict(dict)
    for r in top_rows(spark, sf001, 60).collect():
        seen[r["term"]][r["window_end"]] = (r["rank"], r["n"])
    want = set()
    for term, ticks in seen.items():
        for first in (t for t in ticks if t - MIN not in ticks):
            run = [first]
            while run[-1] + MIN in ticks:
                run.append(run[-1] + MIN)
            peak = max(ticks[t][1] for t in run)
            want.add((term, first, run[-1], len(run), min(ticks[t][0] for t in run), peak,
                      min(t for t in run if ticks[t][1] == peak)))
    assert {tuple(r) for r in changes.trend_episodes(spark, sf001).collect()} == want


def test_dictionary_switch(spark, sf001):
    ctx = Context(spark, sf001)
    days = []
    for name in ("anime_2026_q1.txt", "anime_2026_q2.txt"):
        rules = ctx.component_rules(("dictionary",))
        rules.tokenizer = ctx.tokenizer(name)
        days.append(collections.Counter((r["ts"].date(), r["term"]) for r in rules.terms(ctx.stream()).collect()))
    want = {(*k, days[0][k], days[1][k]) for k in days[0] | days[1] if days[0][k] != days[1][k]}
    assert want and {tuple(r) for r in changes.dictionary_switch_impact(spark, sf001).collect()} == want
    same = changes.dictionary_switch_impact(spark, sf001, "anime_2026_q1.txt", "anime_2026_q1.txt")
    assert same.count() == 0


def test_term_drivers(spark, sf001):
    daily = {(r["day"], r["term"]): r["n"] for r in trending.daily_term_counts(spark, sf001)
             .where("profile = 'dictionary'").collect()}
    got = changes.term_drivers(spark, sf001).collect()
    assert {(r["day"], r["term"]): r["n"] for r in got} == daily
    assert all(r["n_reposts"] <= r["n"] and r["top_user_n"] <= r["n"] <= r["n_users"] * r["top_user_n"] for r in got)


def test_term_drivers_by_hand(spark, folder):
    # made-up posts: three of one account, two of them reposts, and one of another account
    rows = [list(r) for r in post_rows(["ねこの騎士とあ"] * 4)]
    rows[0][3], rows[1][8], rows[2][8] = 2, 99, 99
    write_tables(spark, folder, posts=[tuple(r) for r in rows])
    assert [tuple(r) for r in changes.term_drivers(spark, folder).collect()] == [(BASE.date(), "ねこの騎士", 4, 2, 2, 3)]


def test_work_titles(spark):
    day = [dt.datetime(2026, 1, d) for d in (1, 2)]
    rows = [("a", "b", day[0]), ("b", "c", day[0]), ("c", "d", day[0]), ("d", "e", day[0]), ("e", None, day[0]),
            ("x", "y", day[0]), ("y", "x", day[0]), ("w", "x", day[0]), ("s", "s", day[0]),
            ("old", "a", day[0]), ("old", None, day[1]), ("new", "q", day[0]), ("new", "d", day[1])]
    got = changes.work_titles(spark.createDataFrame(rows, "alias string, title string, added_at timestamp"))
    assert dict(map(tuple, got.collect())) == {"a": "e", "b": "e", "c": "e", "d": "e", "new": "e"}
    assert changes.work_titles(spark.createDataFrame([], "alias string, title string, added_at timestamp")).count() == 0


def test_terms_by_work(spark, folder):
    texts = ["きょうは星空カフェ", "ねこの騎士だよ", "ねこの騎士とNova"]
    write_tables(spark, folder, posts=post_rows(texts))
    aliases = "alias string, title string, added_at timestamp"
    spark.createDataFrame([], aliases).write.parquet(folder + "/title_aliases.parquet")
    plain = changes.term_aliases(spark, folder).select("window_end", "window_minutes", "rank", "title", "n")
    top = trending.top_k(spark, folder).where("profile = 'dictionary'").select("window_end", "window_minutes", "rank", "term", "n")
    assert spark_rows(plain) == spark_rows(top)
    spark.createDataFrame([("Nova", "星空カフェ", BASE), ("星空カフェ", "星空カフェ 全編", BASE)], aliases) \
        .write.mode("append").parquet(folder + "/title_aliases.parquet")
    got = changes.term_aliases(spark, folder).where("window_minutes = 5").orderBy("rank").collect()
    assert [(r["rank"], r["title"], r["n"]) for r in got] == [(1, "ねこの騎士", 2), (2, "星空カフェ 全編", 2)]


def test_keyword_trending(spark, folder):
    # made-up settings: two phrases with their own K, one phrase, and none
    path = "tokenizer.dict_path=./dictionary/fixture.txt"
    properties = [("two", 1, path), ("two", 2, "take_rank_num=1"), ("two", 3, "twitter.searchKeyword=nova,きょう,nova"),
                  ("one", 1, path), ("one", 2, "twitter.searchKeyword=騎士"), ("none", 1, path)]
    texts = ["きょうは星空カフェ", "ねこの騎士とNova", "きょうのNovaとNova"]
    write_tables(spark, folder, posts=post_rows(texts), properties=properties)
    rows = trending.keyword_trending(spark, folder)
    got = {(r["config_name"], r["phrase"]): r["value"] for r in rows.where("topic = 'ikazuchi0'").collect()}
    assert got == {("two", "nova"): "Nova:3,", ("two", "きょう"): "Nova:2,", ("one", "騎士"): "Nova:1,ねこの騎士:1,"}
    one = spark_rows(rows.where("config_name = 'one'").drop("phrase"))
    by_config = spark_rows(trending.trending_by_config(spark, folder).where("config_name = 'one'"))
    assert one == by_config, diff(one, by_config)


def test_deleted_posts(spark):
    # made-up queue records: posts, notices before and after them, and values that are no notices
    notice = lambda i: json.dumps({"delete": {"status": {"id": i}}})
    values = [notice(1), json.dumps({"id": 1, "text": "a"}), json.dumps({"id": 2, "text": "b"}), notice(2), notice(2),
              json.dumps({"id": 3, "text": "c", "retweeted_status": {"id": 1}}), notice("3"), notice(77),
              '{"delete": {"status": {"id": 3', '"delete"', '{"delete": 3}', "[3]", ""]
    rows = [("posts.raw", 0, i, dt.datetime(2026, 4, 17), None, v) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, FEED_RECORDS_SCHEMA)
    kept = without_deleted(decode_feed(records)[0], deletion_notices(records))
    assert [r["post_id"] for r in kept.collect()] == [3]


def test_episode_posts(spark, sf001):
    ctx = Context(spark, sf001)
    posts = ctx.posts().where("text is not null").selectExpr("post_id", "received_at as ts", "user_id", "text")
    seen = ctx.component_rules(("dictionary",)).terms(posts, keep=("post_id", "ts", "user_id", "text")).collect()
    want = {}
    for e in changes.trend_episodes(spark, sf001).collect():
        for r in seen:
            if r["term"] == e["term"] and e["first_window_end"] - 60 * MIN <= r["ts"] < e["last_window_end"]:
                n, first = want.get((e["term"], e["first_window_end"], r["post_id"]), (0, None))
                mine = (r["ts"], r["user_id"], r["text"])
                want[e["term"], e["first_window_end"], r["post_id"]] = (n + 1, mine if first is None else min(first, mine))
    got = changes.episode_posts(spark, sf001).collect()
    assert want and len(got) == len(want) and {tuple(r[:3]): (r["n"], tuple(r[4:])) for r in got} == want


def test_term_breakdown(spark):
    times = [BASE, BASE + dt.timedelta(days=1)]
    rows = [(t, times[d], u, lang, source) for t in "ab" for d in (0, 1) for u in (1, 2, 2) for lang in ("ja", None) for source in ("x", None, "x")]
    rows = rows[:50]
    want = collections.defaultdict(lambda: [0, set()])
    for t, ts, user, lang, source in rows:
        for keep in range(8):
            own = [v if keep >> i & 1 else None for i, v in enumerate((ts.date(), lang, source))]
            group = want[(t, *own, *(not keep >> i & 1 for i in range(3)))]
            group[0] += 1
            group[1].add(user)
    table = spark.createDataFrame(rows, "term string, ts timestamp, user_id long, lang string, source string")
    got = changes.breakdown(table).collect()
    assert {tuple(r[:7]): (r["n"], r["n_users"]) for r in got} == {k: (n, len(u)) for k, (n, u) in want.items()} and len(got) == len(want)


def test_term_breakdown_adds_up(spark, sf001):
    rows = changes.term_breakdown(spark, sf001)
    days = {(r["day"], r["term"]): r["n"] for r in rows.where("not all_days and all_langs and all_sources").collect()}
    assert days == {(r["day"], r["term"]): r["n"] for r in trending.daily_term_counts(spark, sf001).where("profile = 'dictionary'").collect()}
    sums = rows.groupBy("all_days", "all_langs", "all_sources").agg({"n": "sum"}).collect()
    assert len(sums) == 8 and len({r[3] for r in sums}) == 1


def test_new_dictionary_lines_are_used(spark, folder):
    from fixtures import dict_lines
    from trendterms.sources.tables import DICT_LINES_SCHEMA
    write_tables(spark, folder, posts=post_rows(["ねこの騎士とあたらしい作品"]))
    terms = lambda: {r["term"] for r in Context(spark, folder).terms(("dictionary",)).collect()}
    assert terms() == {"ねこの騎士"}
    spark.createDataFrame(dict_lines("new.txt", [("あたらしい作品", "あたらしい作品", "", "カスタム名詞")]), DICT_LINES_SCHEMA) \
        .write.mode("append").parquet(folder + "/dict_lines.parquet")
    assert terms() == {"ねこの騎士", "あたらしい作品"}


def test_excluded_terms_and_term_classes(spark, folder):
    from trendterms.plans import tokens
    write_tables(spark, folder, posts=post_rows(["ねこの騎士のアニメと国際", "星空カフェ劇場版の関西"]))
    assert {tuple(r) for r in tokens.exclusion_terms(spark, folder).collect()} == {("除外", "アニメ", 1), ("除外名詞", "星空カフェ劇場版", 1)}
    classes = {("カスタム名詞", 1, 1), ("一般", 1, 1), ("固有名詞", 1, 1)}
    assert {tuple(r) for r in tokens.term_class(spark, folder).collect()} == {("dictionary", "カスタム名詞", 1, 1)} | {
        (profile, *c) for profile in ("nouns", "nouns_with_english") for c in classes}
