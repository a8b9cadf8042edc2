"""What the trending job delivers besides its messages."""

import datetime as dt

from compare import spark_rows
from fixtures import BASE, SNIPPETS, dict_lines, post_rows, write_tables
from trendterms.plans import trending
from trendterms.plans.context import Context
from trendterms.plans.delivery import deliver_trending
from trendterms.sinks.kafka import PRODUCER_OPTIONS, ordered_messages


def test_messages_report_quarantines_and_sending(spark, folder, capsys):
    lines = dict_lines() + [("fixture.txt", 99, "made up,line"), ("other.txt", 1, "not,in,use")]
    write_tables(spark, folder, posts=post_rows(SNIPPETS + [None], step_seconds=45), dict_rows=lines)
    ctx, sent = Context(spark, folder), []
    spark.conf.set("spark.trendterms.report", "print")
    try:
        messages = deliver_trending(ctx, "dictionary", folder + "/out", publish=lambda m: sent.extend(ordered_messages(m).collect()))
    finally:
        spark.conf.unset("spark.trendterms.report")
    assert messages.count() == 2 * ctx.ticks().count == len(sent)
    assert spark_rows(messages) == spark_rows(trending.topic_routing(spark, folder))
    for topic in ("ikazuchi0", "ikazuchi0.view"):
        ends = [m["window_end"] for m in sent if m["topic"] == topic]
        assert ends == sorted(ends) and ends[0] == BASE + dt.timedelta(minutes=1)
    assert PRODUCER_OPTIONS["kafka.acks"] == "1"
    assert [r["post_id"] for r in spark.read.parquet(folder + "/out/quarantine/posts").collect()] == [len(SNIPPETS) + 1]
    rejects = spark.read.parquet(folder + "/out/quarantine/dictionary").collect()
    assert [(r["file_name"], r["line_no"]) for r in rejects] == [("fixture.txt", 99)]
    report = spark.read.parquet(folder + "/out/report")
    assert spark_rows(report) == spark_rows(trending.console_report(spark, folder).select(*report.columns))
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == report.count()
    assert printed[0].startswith("Popular topics in last 60*60 seconds (")
    second = printed.index(next(line for line in printed if line.startswith("Popular topics in last short")))
    assert all(line.endswith(" tweets)") for line in printed[1:second])


def test_no_posts_and_no_dictionary(spark, folder):
    write_tables(spark, folder, dict_rows=[])
    assert deliver_trending(Context(spark, folder), "nouns", folder + "/out").count() == 0
