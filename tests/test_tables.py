"""Updates of the durable tables: what they rewrite, repeat and survive."""

import datetime as dt
import os

import pytest

from trendterms.sinks import tables
from trendterms.sinks.tables import merge_by_key, read_stored, replace_windows

SCHEMA = "post_id long, received_at timestamp, text string"
DAY = dt.datetime(2026, 4, 17, 12)


def at(day, minute=0):
    return DAY + dt.timedelta(days=day, minutes=minute)


def stored(spark, folder):
    return sorted((r[0], r[1], r[2]) for r in read_stored(spark, folder, SCHEMA).collect())


def merge(spark, folder, rows, removed=None):
    if removed is not None:
        removed = spark.createDataFrame([(i,) for i in removed], "post_id long")
    merge_by_key(spark, folder, spark.createDataFrame(rows, SCHEMA), removed=removed)


def day_folders(spark, folder):
    return dict(tables._day_folders(spark, folder))


def test_first_delivery_wins_and_other_days_stay(spark, folder):
    merge(spark, folder, [(1, at(0), "a"), (2, at(1), "b"), (2, at(1, 5), "later"), (3, at(2), "c")])
    before = day_folders(spark, folder)
    merge(spark, folder, [(2, at(0, 5), "earlier"), (3, at(2), "tie"), (4, at(3), "new")])
    want = [(1, at(0), "a"), (2, at(0, 5), "earlier"), (3, at(2), "c"), (4, at(3), "new")]
    assert stored(spark, folder) == want
    assert day_folders(spark, folder)["2026-04-19"] == before["2026-04-19"]
    merge(spark, folder, [(2, at(0, 5), "earlier"), (3, at(2), "tie"), (4, at(3), "new")])
    assert stored(spark, folder) == want


def test_removed_posts_leave_and_stay_out(spark, folder):
    merge(spark, folder, [(1, at(0), "a"), (2, at(0), "b")])
    merge(spark, folder, [(3, at(1), "c")], removed=[1, 3, 9])
    assert stored(spark, folder) == [(2, at(0), "b")]


def test_rows_without_a_time_or_key(spark, folder):
    for _ in range(2):
        merge(spark, folder, [(None, at(0), "no key"), (1, None, "no time")])
    assert read_stored(spark, folder, SCHEMA).count() == 2


def test_a_crash_before_the_new_version_changes_nothing(spark, folder, monkeypatch):
    merge(spark, folder, [(1, at(0, 9), "a"), (2, at(0), "b")])
    day_names = tables._names
    monkeypatch.setattr(tables, "_names", lambda spark, path: 1 / 0 if "/rows/" in path else day_names(spark, path))
    with pytest.raises(ZeroDivisionError):
        merge(spark, folder, [(1, at(0), "earlier")])
    monkeypatch.undo()
    os.makedirs(f"{folder}/versions/0000000002")       # a version that was begun and never finished
    assert stored(spark, folder) == [(1, at(0, 9), "a"), (2, at(0), "b")]
    merge(spark, folder, [(1, at(0), "earlier")])
    assert stored(spark, folder) == [(1, at(0), "earlier"), (2, at(0), "b")]


def test_windows_of_a_run_without_rows_are_emptied(spark, folder):
    schema = "window_end timestamp, term string"
    us = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    first = [(at(0), "a"), (at(1), "b"), (at(1, 9), "c"), (at(2), "d")]
    replace_windows(spark, folder, spark.createDataFrame(first, schema), us(at(0)), us(at(2)))
    replace_windows(spark, folder, spark.createDataFrame([], schema), us(at(0)), us(at(1, 5)))
    assert sorted(map(tuple, read_stored(spark, folder, schema).collect())) == [(at(1, 9), "c"), (at(2), "d")]
