"""Alerts on terms that jump, on the live stream.

Spark keeps a small state for every term that is in use: its counts of the
last hour by minute, and its open alert.  A timer wakes the term at the next
minute, so that an alert closes on time even if the term never occurs again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from trendterms.plans.pipeline import TermRules
from trendterms.streaming.engine import _trigger

#: Windows in minutes; occurrences in the short one that make a term hot; how much of the long one they must be.
SHORT, LONG, LEAST, SHARE = 5, 60, 5, 3
#: Minutes without a hot one after which an alert closes.
QUIET = 15
MINUTE_MS = 60_000

STATE = "minutes array<long>, counts array<long>, done long, opened long, hot long, peak long, timer long"
EVENTS = "term string, event string, opened_at timestamp, closed_at timestamp, peak_n5 long"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class Term:
    """The counts of a term by minute, and its alert.  All times are minutes since 1970."""

    def __init__(self, minutes=(), counts=(), done=None, opened=None, hot=None, peak=0, timer=None) -> None:
        self.panes = dict(zip(minutes, counts))
        self.done, self.opened, self.hot, self.peak, self.timer = done, opened, hot, peak, timer

    def state(self) -> tuple:
        return [*self.panes], [*self.panes.values()], self.done, self.opened, self.hot, self.peak, self.timer

    def advance(self, until: int) -> Iterator[tuple[str, int, int | None, int]]:
        """Events (name, opened, closed, peak) of the minutes up to ``until``, which no later row can change."""
        if self.panes:
            first = min(self.panes) + 1
            start = first if self.done is None else max(first, self.done + 1)
            reported = self.peak
            for tick in range(start, min(until, max(self.panes) + SHORT) + 1):
                short = sum(self.panes.get(m, 0) for m in range(tick - SHORT, tick))
                if short < LEAST or SHARE * short < sum(self.panes.get(m, 0) for m in range(tick - LONG, tick)):
                    continue
                if self.opened is not None and tick - self.hot >= QUIET:
                    yield "close", self.opened, self.hot + QUIET, self.peak
                    self.opened = None
                if self.opened is None:
                    self.opened, self.peak, reported = tick, short, short
                    yield "open", tick, None, short
                self.hot, self.peak = tick, max(self.peak, short)
            if self.opened is not None and self.peak > reported:
                yield "rise", self.opened, None, self.peak
        if self.opened is not None and self.hot + QUIET <= until:
            yield "close", self.opened, self.hot + QUIET, self.peak
            self.opened = None
        self.done = until if self.done is None else max(self.done, until)
        self.panes = {m: n for m, n in self.panes.items() if m + LONG > until}


class SurgeAlerts(StatefulProcessor):
    """One state a term; it is forgotten after an hour without occurrences."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.term = handle.getValueState("term", STATE)

    def _step(self, name: str, rows: Iterator[Row], now_ms: int, fired: bool) -> Iterator[Row]:
        term = Term(*self.term.get()) if self.term.exists() else Term()
        for event, opened, closed, peak in term.advance(now_ms // MINUTE_MS):
            yield Row(term=name, event=event, opened_at=_time(opened), closed_at=_time(closed), peak_n5=peak)
        for row in rows:
            term.panes[row["minute"]] = term.panes.get(row["minute"], 0) + 1
        if fired:
            term.timer = None
        if not term.panes and term.opened is None:
            self.term.clear()
            return
        if term.timer is None:
            # just before the minute, as a timer at the very end of the stream's time might not go off
            term.timer = (now_ms // MINUTE_MS + 1) * MINUTE_MS - 1
            self.handle.registerTimer(term.timer)
        self.term.update(term.state())

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        return self._step(key[0], rows, timerValues.getCurrentWatermarkInMs(), False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self._step(key[0], iter(()), timerValues.getCurrentWatermarkInMs(), True)

    def close(self) -> None:
        pass


def _time(minute: int | None) -> dt.datetime | None:
    return None if minute is None else dt.datetime.fromtimestamp(60 * minute, dt.timezone.utc)


def start_surge_alerts(posts: DataFrame, rules: TermRules, out_dir: str, checkpoint: str, delay: str = "0 seconds",
                       trigger: dict | None = None) -> StreamingQuery:
    """Append an event to ``<out_dir>/events`` when an alert opens, rises and closes.

    A term is hot at a minute when it occurred at least five times in the last
    five minutes, and these are a third of the last hour or more.  Posts must
    arrive in order, or at most ``delay`` late.
    """
    one = TermRules(rules.tokenizer, rules.keywords, rules.text_rules, rules.gate_pattern, ("dictionary",), rules.min_length)
    stream = posts.select("post_id", F.col("received_at").alias("ts"), "text").withWatermark("ts", delay)
    # posts without terms go only after the text work: an earlier filter would hide them from the watermark
    terms = one.stream_terms(stream).where("term is not null").select("term", "ts", F.expr("unix_millis(ts) div 60000").alias("minute"))
    events = terms.groupBy("term").transformWithState(SurgeAlerts(), EVENTS, "Append", "EventTime")
    spark = posts.sparkSession
    before = spark.conf.get(PROVIDER)
    # keyed state with timers needs this store; the setting is read when a query starts
    spark.conf.set(PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = (events.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/events")
                  .option("checkpointLocation", checkpoint))
        return _trigger(writer, trigger).start()
    finally:
        spark.conf.set(PROVIDER, before)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row (term, opened_at, closed_at, peak_n5) an alert as it stands; ``closed_at`` is null while it is open."""
    return (spark.read.schema(EVENTS).parquet(f"{out_dir}/events").groupBy("term", "opened_at")
            .agg(F.max("closed_at").alias("closed_at"), F.max("peak_n5").alias("peak_n5"))
            .select("term", "opened_at", "closed_at", "peak_n5"))
