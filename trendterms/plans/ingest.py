"""Jobs over the raw inputs: post stream, queue decoding, settings, dictionaries, text rules.

Every job takes ``(spark, root)``, where ``root`` is a table folder, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendterms.functions import text as tx
from trendterms.operators.tokenize import compound_split as _compound_split
from trendterms.plans.context import Context
from trendterms.plans.delivery import set_aside_rejects
from trendterms.session import run_folder
from trendterms.sources import dictionary as dct
from trendterms.sources import posts as ps
from trendterms.sources.settings import settings_load as _settings_load

KEYWORD_CONFIG = "season_watch"     # the settings file whose keywords the keyword job applies


def post_source(spark: SparkSession, root: str) -> DataFrame:
    """Landed posts as the post stream; those without text go to a new folder, with post_id and received_at."""
    good, bad = ps.post_source(Context(spark, root).posts())
    bad.write.parquet(run_folder(spark, "posts") + "/quarantine")
    return good


def post_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ps.post_source(Context(spark, root).posts())[1]


def feed_decode(spark: SparkSession, root: str) -> DataFrame:
    """Queue records decoded into posts, one per post_id; others go to a new folder, with partition, offset and value."""
    good, bad = ps.decode_feed(Context(spark, root).tables.feed_records())
    bad.write.parquet(run_folder(spark, "feed") + "/quarantine")
    return good


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ps.decode_feed(Context(spark, root).tables.feed_records())[1]


def deleted_post_removal(spark: SparkSession, root: str) -> DataFrame:
    """The queue's posts without those that a deletion notice names, whichever came first."""
    records = Context(spark, root).tables.feed_records()
    return ps.without_deleted(ps.decode_feed(records)[0], ps.deletion_notices(records))


def post_redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each post once: its first delivery."""
    return ps.first_delivery(Context(spark, root).posts())


def settings_load(spark: SparkSession, root: str) -> DataFrame:
    return _settings_load(Context(spark, root).tables.app_properties())


def dictionary_scan(spark: SparkSession, root: str) -> DataFrame:
    """One entry per surface of all dictionary files; malformed lines go to a new folder, by file."""
    ctx = Context(spark, root)
    set_aside_rejects(ctx, run_folder(spark, "dictionary") + "/quarantine")
    return ctx.dictionary()


def dictionary_rejects(spark: SparkSession, root: str) -> DataFrame:
    return dct.dictionary_rejects(Context(spark, root).tables.dict_lines())


def lexicon_scan(spark: SparkSession, root: str) -> DataFrame:
    return dct.lexicon_scan(Context(spark, root).tables.lexicon())


def compound_split(spark: SparkSession, root: str) -> DataFrame:
    return _compound_split(Context(spark, root).tables.lexicon())


def dictionary_tag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return dct.dictionary_tag_conflicts(Context(spark, root).tables.dict_lines())


def dictionary_nesting(spark: SparkSession, root: str) -> DataFrame:
    return dct.dictionary_nesting(Context(spark, root).tables.dict_lines())


def text_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every landed post as (id, ts, body)."""
    return ps.as_posts(Context(spark, root).posts(), "post_id", "received_at", "text", ("id", "ts", "body"))


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    phrases = ctx.settings(KEYWORD_CONFIG).keywords
    return ps.keyword_filter(ctx.stream(), phrases).select("post_id", "ts", "text")


def _gated(spark, root, rules) -> DataFrame:
    s = Context(spark, root).stream()
    return s.where(tx.passes_gate(F.col("text"), rules)).select("post_id", "ts", "text")


def script_gate(spark: SparkSession, root: str) -> DataFrame:
    return _gated(spark, root, "intended")


def script_gate_literal(spark: SparkSession, root: str) -> DataFrame:
    return _gated(spark, root, "literal")


def strip_urls(spark: SparkSession, root: str) -> DataFrame:
    s = Context(spark, root).stream()
    return s.select("post_id", "ts", tx.strip_urls(F.col("text")).alias("text_clean"))


def strip_laughter(spark: SparkSession, root: str) -> DataFrame:
    s = Context(spark, root).stream()
    return s.select("post_id", "ts", tx.strip_laughter(F.col("text")).alias("text_clean"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    from trendterms.plans.pipeline import gate_and_clean
    return gate_and_clean(Context(spark, root).stream(), "intended")


def clean_text_literal(spark: SparkSession, root: str) -> DataFrame:
    from trendterms.plans.pipeline import gate_and_clean
    return gate_and_clean(Context(spark, root).stream(), "literal")


def late_post_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival minute: rows, missing, late and future posting times, largest lag."""
    p = Context(spark, root).posts()
    minute = F.date_trunc("minute", "received_at")
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / 1e6
    return (p.groupBy(minute.alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("created_at").isNull()).alias("n_null_created"),
                 F.count_if(F.col("created_at") < minute).alias("n_late"),
                 F.count_if(F.col("created_at") > F.col("received_at")).alias("n_future"),
                 F.max(lag).cast("double").alias("max_lag_seconds")))


def gate_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival minute: rows, null texts, and rows passing each gate."""
    p = Context(spark, root).posts()
    t = F.col("text")
    return (p.groupBy(F.date_trunc("minute", "received_at").alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(t.isNull()).alias("n_null_text"),
                 F.count_if(F.coalesce(tx.passes_gate(t, "intended"), F.lit(False))).alias("n_gated"),
                 F.count_if(F.coalesce(tx.passes_gate(t, "literal"), F.lit(False))).alias("n_gated_literal")))


def arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival hour: exact row count and approximate 50th, 90th and 99th lag percentiles.

    ``percentile_approx`` keeps a bounded sketch per group; accuracy 10000
    bounds the rank error by 0.01% of the group's rows.
    """
    p = Context(spark, root).posts().where(F.col("created_at").isNotNull())
    lag = ((F.unix_micros("received_at") - F.unix_micros("created_at")) / 1e6).cast("double")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], 10000)
    return (p.groupBy(F.date_trunc("hour", "received_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("hour", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def window_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Posts a zero-delay event-time watermark drops, batches being arrival minutes.

    See :func:`trendterms.streaming.watermark.late_rows`.
    """
    from trendterms.streaming.watermark import late_rows
    p = Context(spark, root).posts().where(F.col("text").isNotNull())
    return late_rows(p, delay_minutes=0).select("post_id", "created_at", "received_at", "watermark")


def keyword_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows matching each keyword phrase of each settings file, in one pass over the posts."""
    ctx = Context(spark, root)
    pairs = [(s.name, phrase, words) for s in ctx.all_settings() for phrase, words in s.keywords]
    schema = "config_name string, phrase string, n_rows bigint"
    if not pairs:
        return spark.createDataFrame([], schema)
    s = ctx.stream()
    aggs = [F.count_if(tx.matches_keywords(F.col("text"), [words])).alias(f"c{i}") for i, (_, _, words) in enumerate(pairs)]
    counts = s.agg(*aggs)
    stack = F.array(*[F.struct(F.lit(c).alias("config_name"), F.lit(p).alias("phrase"), F.col(f"c{i}").alias("n_rows"))
                      for i, (c, p, _) in enumerate(pairs)])
    return counts.select(F.explode(stack).alias("r")).select("r.config_name", "r.phrase", "r.n_rows")


# -- reference SQL (DuckDB, tables registered as views under their names) ----

POST_STREAM_SQL = """
SELECT post_id, received_at AS ts, text, created_at, user_id, lang
FROM posts WHERE text IS NOT NULL
"""

POST_PROJECTION_SQL = """
SELECT post_id AS id, received_at AS ts, text AS body FROM posts
"""

FIRST_DELIVERY_SQL = """
SELECT post_id, created_at, received_at, user_id, screen_name, lang, source, text, retweet_of, hashtags
FROM posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
"""

SETTINGS_VALUES_SQL = """
WITH l AS (
  SELECT config_name, line_no, line FROM app_properties
  WHERE NOT regexp_matches(line, '^\\s*$') AND NOT regexp_matches(line, '^\\s*[#!]')
), p AS (
  SELECT config_name, line_no,
    CASE WHEN regexp_matches(line, '[=:]') THEN regexp_extract(line, '^([^=:]*)[=:]', 1) ELSE line END AS k,
    CASE WHEN regexp_matches(line, '[=:]') THEN regexp_extract(line, '^[^=:]*[=:]((?s:.*))$', 1) ELSE '' END AS v
  FROM l
)
SELECT config_name, regexp_replace(k, '^\\s+|\\s+$', '', 'g') AS key,
       arg_max(regexp_replace(v, '^\\s+', ''), line_no) AS value
FROM p GROUP BY 1, 2
"""

_ACCEPTED_SQL = """
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS c FROM dict_lines
), s AS (
  SELECT file_name, line_no, line, string_split(c, ',') AS f FROM l WHERE NOT regexp_matches(c, '^\\s*$')
)
"""

DICTIONARY_ENTRIES_SQL = _ACCEPTED_SQL + """
SELECT f[1] AS surface, f[2] AS segmentation, f[3] AS reading, f[4] AS tag, file_name, line_no
FROM s WHERE len(f) = 4
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1
"""

DICTIONARY_REJECTED_LINES_SQL = _ACCEPTED_SQL + """
SELECT file_name, line_no, line, CAST(len(f) AS INTEGER) AS n_fields FROM s WHERE len(f) <> 4
"""

DICTIONARY_TAG_CONFLICTS_SQL = _ACCEPTED_SQL + """
, a AS (SELECT f[1] AS surface, f[4] AS tag, file_name, line_no FROM s WHERE len(f) = 4)
, w AS (SELECT surface, tag AS winning_tag FROM a
        QUALIFY row_number() OVER (PARTITION BY surface ORDER BY file_name DESC, line_no DESC) = 1)
SELECT a.surface, list_sort(list_distinct(list(a.tag))) AS tags, count(*) AS n_lines, any_value(w.winning_tag) AS winning_tag
FROM a JOIN w USING (surface)
GROUP BY a.surface HAVING count(DISTINCT a.tag) > 1
"""

DICTIONARY_NESTING_SQL = _ACCEPTED_SQL + """
, d AS (SELECT f[1] AS surface, f[4] AS tag FROM s WHERE len(f) = 4
        QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1)
SELECT o.surface AS "outer", i.surface AS "inner", o.tag AS outer_tag, i.tag AS inner_tag
FROM d o JOIN d i ON o.surface <> i.surface AND length(i.surface) > 0 AND contains(o.surface, i.surface)
"""

LEXICON_POS_SQL = """
SELECT surface, pos1, pos2, pos3, cost FROM lexicon
QUALIFY row_number() OVER (PARTITION BY surface ORDER BY cost, pos1, pos2, pos3) = 1
"""

HIRAGANA_GATE_SQL = """
SELECT post_id, received_at AS ts, text FROM posts
WHERE text IS NOT NULL AND regexp_matches(text, '[\\x{3040}-\\x{309F}]')
"""

LITERAL_GATE_SQL = """
SELECT post_id, received_at AS ts, text FROM posts
WHERE text IS NOT NULL AND regexp_matches(text, '[\\x{30}-\\x{A5}]')
"""

URL_STRIPPED_SQL = """
SELECT post_id, received_at AS ts, regexp_replace(text, 'https?://[\\x{21}-\\x{7E}]+', '', 'g') AS text_clean
FROM posts WHERE text IS NOT NULL
"""

LAUGHTER_STRIPPED_SQL = """
SELECT post_id, received_at AS ts, replace(text, chr(65367), '') AS text_clean
FROM posts WHERE text IS NOT NULL
"""

CLEANED_TEXT_SQL = """
SELECT post_id, received_at AS ts,
       replace(regexp_replace(text, 'https?://[\\x{21}-\\x{7E}]+', '', 'g'), chr(65367), '') AS text_clean
FROM posts WHERE text IS NOT NULL AND regexp_matches(text, '[\\x{3040}-\\x{309F}]')
"""

LITERAL_CLEANED_TEXT_SQL = """
SELECT post_id, received_at AS ts,
       replace(regexp_replace(text, 'https*://[^\\n\\r\\x{85}\\x{2028}\\x{2029}]*/', '', 'g'), '¥¥uff57', '') AS text_clean
FROM posts WHERE text IS NOT NULL AND regexp_matches(text, '[\\x{30}-\\x{A5}]')
"""

LATE_POSTS_BY_MINUTE_SQL = """
SELECT date_trunc('minute', received_at) AS minute, count(*) AS n_rows,
       count(*) FILTER (WHERE created_at IS NULL) AS n_null_created,
       count(*) FILTER (WHERE created_at < date_trunc('minute', received_at)) AS n_late,
       count(*) FILTER (WHERE created_at > received_at) AS n_future,
       max(epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS max_lag_seconds
FROM posts GROUP BY 1
"""

GATE_COUNTS_BY_MINUTE_SQL = """
SELECT date_trunc('minute', received_at) AS minute, count(*) AS n_rows,
       count(*) FILTER (WHERE text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE regexp_matches(text, '[\\x{3040}-\\x{309F}]')) AS n_gated,
       count(*) FILTER (WHERE regexp_matches(text, '[\\x{30}-\\x{A5}]')) AS n_gated_literal
FROM posts GROUP BY 1
"""

ZERO_DELAY_LATE_ROWS_SQL = """
WITH p AS (SELECT post_id, created_at, received_at, date_trunc('minute', received_at) AS b
           FROM posts WHERE text IS NOT NULL),
m AS (SELECT b, max(created_at) AS mx FROM p GROUP BY b),
w AS (SELECT b, max(mx) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM m)
SELECT post_id, created_at, received_at, watermark FROM p JOIN w USING (b)
WHERE created_at IS NULL OR created_at < watermark
"""
