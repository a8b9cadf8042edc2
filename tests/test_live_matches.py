"""Repost matches and surge alerts from streams against direct computations over the whole table."""

import collections
import datetime as dt
import os
import random

import pytest

from fixtures import post_rows, write_tables
from trendterms.plans.context import Context
from trendterms.sources.posts import read_posts
from trendterms.sources.tables import POSTS_SCHEMA
from trendterms.streaming.corrections import read_ranking_changes, start_ranking_corrections
from trendterms.streaming.surges import Term, read_alerts, start_surge_alerts

START = dt.datetime(2026, 4, 17)


def land(spark, rows, folder, begin, end, name):
    """Write the rows of a stretch of time as one later file."""
    part = [r for r in rows if begin <= r[2] < end]
    spark.createDataFrame(part, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    for file in os.listdir(folder):
        if file.startswith("part-") and not os.path.exists(f"{folder}/.{file}.seen"):
            os.utime(f"{folder}/{file}", (1_000_000 + name, 1_000_000 + name))
            open(f"{folder}/.{file}.seen", "w").close()


def repost_rows():
    """Made-up posts over three days: reposts before, long after and without their original, and redeliveries."""
    pick, rows = random.Random(2), []
    for i in range(300):
        at = START + dt.timedelta(minutes=pick.uniform(0, 4000))
        of = pick.choice([None, pick.randint(0, 320), i])
        rows.append((i, at, at, i % 7, "u", "ja", None, None if i % 9 == 0 else "a", of, []))
    edge = [(1000, 0, None), (1001, 24 * 60, 1000), (1002, 24 * 60 + 0.5, 1000), (1003, 100, 1004), (1004, 200, None)]
    rows += [(i, START, START + dt.timedelta(minutes=m), 1, "u", "ja", None, "b", of, []) for i, m, of in edge]
    again = [(*r[:2], r[2] + dt.timedelta(minutes=pick.uniform(0, 3)), *r[3:]) for r in pick.sample(rows, 80)]
    return rows + again + rows[:20]


def matches(rows):
    first = {}
    for r in rows:
        if r[0] not in first or r[2] < first[r[0]][2]:
            first[r[0]] = r
    found = {}
    for r in first.values():
        o = first.get(r[8])
        if o and o is not r and abs(r[2] - o[2]) <= dt.timedelta(hours=24):
            found[r[0]] = (r[3], o[0], o[3], round((r[2] - o[2]).total_seconds(), 6))
    return found


def alerts(times, last):
    """Alerts of one term from its occurrence times, minute by minute up to ``last``; all in minutes."""
    hot = {}
    for tick in range(int(min(times)), int(last) + 1):
        n5, n60 = (sum(tick - w <= t < tick for t in times) for w in (5, 60))
        if n5 >= 5 and 3 * n5 >= n60:
            hot[tick] = n5
    made = []
    for tick, n in hot.items():
        if made and tick - made[-1][1] < 15:
            made[-1][1:] = [tick, max(made[-1][2], n)]
        else:
            made.append([tick, tick, n])
    return {(a, b + 15 if b + 15 <= last else None, n) for a, b, n in made}


def occurrence_times(pick):
    bursts = [(pick.uniform(0, 600), pick.randint(1, 25), pick.choice([1, 4, 20])) for _ in range(12)]
    return sorted(b + pick.uniform(0, width) for b, n, width in bursts for _ in range(n))


def test_alerts_do_not_depend_on_when_a_term_is_looked_at():
    for seed in range(60):
        pick = random.Random(seed)
        times, last = occurrence_times(pick), pick.randint(500, 640)
        times = [t for t in times if t < last] or [0.5]
        cuts = sorted({pick.randint(0, last) for _ in range(pick.choice([0, 3, 40]))} | {last})
        term, events, begin = Term(), [], -1
        for cut in cuts:
            for t in times:
                if begin <= t < cut:
                    term.panes[int(t)] = term.panes.get(int(t), 0) + 1
            term = Term(*term.state())
            events += term.advance(cut)
            begin = cut
        found = collections.defaultdict(lambda: [None, 0])
        for _, opened, closed, peak in events:
            found[opened] = [closed or found[opened][0], max(peak, found[opened][1])]
        assert {(o, *rest) for o, rest in found.items()} == {(a, b, n) for a, b, n in alerts(times, last)}


def test_surge_alerts_from_a_stream(spark, folder):
    pick = random.Random(4)
    texts = {"Nova": "きょうのNova", "ねこの騎士": "ねこの騎士だよ", None: None}
    rows, when = [], {}
    for name, text in texts.items():
        when[name] = [t for t in occurrence_times(pick) if t < 600] if name else [640.0]
        rows += [(0, None, START + dt.timedelta(minutes=t), 1, "u", "ja", None, text, None, []) for t in when[name]]
    write_tables(spark, folder, posts=post_rows(["x"]))
    rules = Context(spark, folder).component_rules(("dictionary",))
    begin = START
    for number, minutes in enumerate((90, 333, 700)):
        end = START + dt.timedelta(minutes=minutes)
        land(spark, rows, folder + "/landing", begin, end, number)
        begin = end
        start_surge_alerts(read_posts(spark, folder + "/landing", streaming=True), rules, folder + "/out",
                           folder + "/checkpoint").awaitTermination()
    minute = lambda t: None if t is None else int((t - START).total_seconds() // 60)
    got = {(r["term"], minute(r["opened_at"]), minute(r["closed_at"]), r["peak_n5"]) for r in read_alerts(spark, folder + "/out").collect()}
    assert got == {(name, *a) for name in ("Nova", "ねこの騎士") for a in alerts(when[name], 640)} and got


def changes_by_hand(rows, last):
    """Each minute's rankings compared with those of the minute before; times in minutes, rows (posted, received, term)."""
    def ranking(end, minute):
        n = collections.Counter(term for posted, received, term in rows
                                if posted is not None and end - 60 <= posted < end and received < minute)
        return {(i + 1, term, c) for i, (term, c) in enumerate(sorted(n.items(), key=lambda x: (-x[1], x[0]))[:10])}

    found = set()
    for minute in range(1, last + 1):
        for end in range(-100, minute + 1):
            old, new = ranking(end, minute - 1) if end < minute else set(), ranking(end, minute)
            found |= {(end, minute, "withdraw", *x) for x in old - new} | {(end, minute, "issue", *x) for x in new - old}
    return found


@pytest.mark.parametrize("cuts", [[130], [20, 21, 75, 130]])
def test_ranking_corrections_equal_comparing_every_minute(spark, folder, cuts):
    pick, texts = random.Random(6), {"Nova": "きょうのNova", "ねこの騎士": "ねこの騎士だよ", "BLUE SKY RUN": "きょうBLUE SKY RUN"}
    rows = []
    for _ in range(90):
        received = pick.uniform(0, 125)
        rows.append((pick.choice([received - 0.1, received - pick.uniform(0, 90), received + 1.2, None]), received, pick.choice([*texts])))
    rows = [(None if p is None else max(p, -20.0), r, t) for p, r, t in rows] + [(1.0, 0.5, "Nova"), (None, 127.5, None)]
    at = lambda m: None if m is None else START + dt.timedelta(minutes=m)
    posts = [(i, at(p), at(r), 1, "u", "ja", None, texts.get(t), None, []) for i, (p, r, t) in enumerate(rows)]
    write_tables(spark, folder, posts=post_rows(["x"]))
    rules = Context(spark, folder).component_rules(("dictionary",))
    begin = START
    for number, minutes in enumerate(cuts):
        land(spark, posts, folder + "/landing", begin, at(minutes), number)
        begin = at(minutes)
        start_ranking_corrections(read_posts(spark, folder + "/landing", streaming=True), rules, folder + "/out",
                                  folder + "/checkpoint").awaitTermination()
    minute = lambda t: int((t - START).total_seconds() // 60)
    got = [(minute(r[0]), minute(r[1]), *r[2:]) for r in read_ranking_changes(spark, folder + "/out").collect()]
    assert len(got) == len(set(got)) and set(got) == changes_by_hand(rows, 127)
