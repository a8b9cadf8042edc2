"""Suggested titles and work histories against plain-Python versions of their definitions."""

import collections
import datetime as dt
import math
import random

from trendterms.plans import trending, works
from trendterms.plans.changes import work_titles
from trendterms.plans.context import Context

DAY = dt.datetime(2026, 4, 17)
ALIASES = "alias string, title string, added_at timestamp"


def suggestions(known):
    """Every account and title compared one by one."""
    fans = collections.defaultdict(set)
    own = collections.defaultdict(set)
    for user, title in known:
        fans[title].add(user)
        own[user].add(title)
    like = {(s, t): len(fans[s] & fans[t]) / math.sqrt(len(fans[s]) * len(fans[t])) for s in fans for t in fans}
    want = {}
    for user, titles in own.items():
        score = {t: round(sum(like[s, t] for s in titles) + 1e-12, 6) for t in fans if t not in titles}
        best = sorted((-x, t) for t, x in score.items() if x > 0)[:10]
        want |= {(user, i + 1): (t, -x) for i, (x, t) in enumerate(best)}
    return want


def test_recommendations_equal_one_by_one_comparison(spark):
    pick = random.Random(3)
    known = [(u, f"t{int(pick.paretovariate(0.7)) % 40}") for u in range(120) for _ in range(pick.randint(1, 6))]
    got = works.recommend(spark.createDataFrame(known + known[:50], "user_id long, title string")).collect()
    assert {(r["user_id"], r["rank"]): (r["title"], r["score"]) for r in got} == suggestions(known)
    assert works.recommend(spark.createDataFrame([], "user_id long, title string")).collect() == []


def test_recommendations_over_several_blocks(spark, monkeypatch):
    for name, size in (("SHELF_BLOCK", 20), ("TITLE_BLOCK", 12), ("ROWS_AT_ONCE", 7)):
        monkeypatch.setattr(works, name, size)
    pick = random.Random(4)
    known = [(u, f"t{int(pick.paretovariate(0.7)) % 40}") for u in range(90) for _ in range(pick.randint(1, 6))]
    got = works.recommend(spark.createDataFrame(known, "user_id long, title string"))
    assert {(r["user_id"], r["rank"]): (r["title"], r["score"]) for r in got.collect()} == suggestions(known)


def test_recommendations_beat_the_most_popular_titles(spark):
    # made-up accounts: each has a taste for one of four groups of titles and posts one more title later
    pick = random.Random(8)
    posted = {u: pick.sample([f"{u % 4}-{i}" for i in range(15)], 6) for u in range(400)}
    known = [(u, t) for u, titles in posted.items() for t in titles[:5]]
    popular = [t for t, _ in collections.Counter(t for _, t in known).most_common()]
    hits = {(r["user_id"], r["title"]) for r in works.recommend(spark.createDataFrame(known, "user_id long, title string")).collect()}
    found = sum((u, titles[5]) in hits for u, titles in posted.items())
    by_popularity = sum(titles[5] in [t for t in popular if t not in titles[:5]][:10] for titles in posted.values())
    assert found > 2 * by_popularity


def test_recommendations_over_tables(spark, sf001):
    ctx = Context(spark, sf001)
    titles = dict(map(tuple, work_titles(ctx.tables.title_aliases()).collect()))
    posts = ctx.posts().where("text is not null").select("user_id", "text")
    terms = ctx.component_rules(("dictionary",)).terms(posts, keep=("user_id",)).collect()
    known = {(r["user_id"], titles.get(r["term"], r["term"])) for r in terms}
    got = works.title_recommendations(spark, sf001).collect()
    assert {(r["user_id"], r["rank"]): (r["title"], r["score"]) for r in got} == suggestions(known)


def work_at(name, ts, entries):
    """Follow the entries known at ``ts`` from name to title."""
    seen, now = set(), name
    while now not in seen:
        seen.add(now)
        rows = [(added, title) for alias, title, added in entries if alias == now and added <= ts]
        title = max(rows, key=lambda r: r[0])[1] if rows else None
        if title is None or title == now:
            return now
        now = title
    return name


def test_work_history_uses_the_aliases_of_its_time(spark):
    pick = random.Random(5)
    names = [f"n{i}" for i in range(12)]
    entries = list({(a, h): (a, pick.choice(names + [None]), DAY + dt.timedelta(hours=h))
                    for a, h in ((pick.choice(names[:9]), pick.randint(-30, 60)) for _ in range(40))}.values())
    terms = [(DAY + dt.timedelta(minutes=pick.randint(0, 4000)), pick.choice(names + ["unlisted"])) for _ in range(600)]
    terms += [(added, alias) for alias, _, added in entries]
    want = collections.Counter((ts.date(), work_at(name, ts, entries)) for ts, name in terms)
    table = spark.createDataFrame(entries + entries[:5], ALIASES)
    got = works.daily_works(spark.createDataFrame(terms, "ts timestamp, term string"), table).collect()
    assert {(r["day"], r["title"]): r["n"] for r in got} == want
    # an entry added later changes no earlier day
    later = table.union(spark.createDataFrame([(n, "new", DAY + dt.timedelta(days=2)) for n in names], ALIASES))
    again = works.daily_works(spark.createDataFrame(terms, "ts timestamp, term string"), later).collect()
    early = lambda rows: {tuple(r) for r in rows if r["day"] < (DAY + dt.timedelta(days=2)).date()}
    assert early(again) == early(got)


def test_work_history_without_aliases(spark):
    terms = spark.createDataFrame([(DAY, "a"), (DAY, "a"), (DAY, "b")], "ts timestamp, term string")
    got = works.daily_works(terms, spark.createDataFrame([], ALIASES)).collect()
    assert sorted((r["title"], r["n"]) for r in got) == [("a", 2), ("b", 1)]


def test_work_history_adds_up(spark, sf001):
    days = collections.Counter()
    for r in trending.daily_term_counts(spark, sf001).where("profile = 'dictionary'").collect():
        days[r["day"]] += r["n"]
    got = collections.Counter()
    for r in works.work_history(spark, sf001).collect():
        got[r["day"]] += r["n"]
    assert got == days
