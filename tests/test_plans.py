"""Plan shape: no Python in the hot path, no nested loops, pruned scans, no extra shuffles."""

from trendterms.plans import ingest, tokens, trending
from trendterms.plans.context import Context


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trending_plan_stays_in_jvm(spark, sf001):
    for job in (trending.topic_routing, trending.tick_emission, trending.sliding_counts_60m,
                trending.term_post_counts, tokens.dictionary_match, tokens.token_tag_lookup):
        text = plan_text(job(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                    "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in text, (job.__name__, bad)


def test_long_word_pattern_is_compiled_once(spark, sf001):
    """SQL functions compare their pattern in each row, which takes longer than the search if it lists all words."""
    text = plan_text(trending.term_counts(spark, sf001))
    assert "UDF(" in text and Context(spark, sf001).tokenizer("*").general_pattern[:200] not in text


def test_posts_are_not_copied_into_their_windows(spark, sf001):
    """Window ends are listed after all counting, not for each post before it."""
    steps = [line for line in plan_text(trending.term_post_counts(spark, sf001)).splitlines() if "Generate explode" in line or "HashAggregate" in line]
    assert "Generate explode(sequence(" in steps[0], steps[0]


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(ingest.script_gate(spark, sf001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<post_id:bigint,received_at:timestamp,text:string>" in scan
    assert "IsNotNull(text)" in scan


def test_sliding_counts_shuffles(spark, sf001):
    """Terms are shuffled once for panes and panes once by term; nothing else moves.

    The small lookup tables (dictionary, lexicon) are reduced per surface
    before they are broadcast; those shuffles are not on the post path.
    """
    text = plan_text(trending.sliding_counts_60m(spark, sf001))
    exchanges = [line for line in text.splitlines()
                 if "Exchange hashpartitioning" in line and "hashpartitioning(surface" not in line]
    assert len(exchanges) == 2, exchanges
