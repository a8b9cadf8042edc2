"""Reference SQL of the jobs whose result plain SQL can state, by job name."""

from trendterms.plans import ingest

ORACLE_SQL = {
    "post_source": ingest.POST_STREAM_SQL,
    "text_projection": ingest.POST_PROJECTION_SQL,
    "post_redelivery_dedup": ingest.FIRST_DELIVERY_SQL,
    "settings_load": ingest.SETTINGS_VALUES_SQL,
    "dictionary_scan": ingest.DICTIONARY_ENTRIES_SQL,
    "dictionary_rejects": ingest.DICTIONARY_REJECTED_LINES_SQL,
    "dictionary_tag_conflicts": ingest.DICTIONARY_TAG_CONFLICTS_SQL,
    "dictionary_nesting": ingest.DICTIONARY_NESTING_SQL,
    "lexicon_scan": ingest.LEXICON_POS_SQL,
    "script_gate": ingest.HIRAGANA_GATE_SQL,
    "script_gate_literal": ingest.LITERAL_GATE_SQL,
    "strip_urls": ingest.URL_STRIPPED_SQL,
    "strip_laughter": ingest.LAUGHTER_STRIPPED_SQL,
    "clean_text": ingest.CLEANED_TEXT_SQL,
    "clean_text_literal": ingest.LITERAL_CLEANED_TEXT_SQL,
    "late_post_report": ingest.LATE_POSTS_BY_MINUTE_SQL,
    "gate_reject_counts": ingest.GATE_COUNTS_BY_MINUTE_SQL,
    "window_expiry": ingest.ZERO_DELAY_LATE_ROWS_SQL,
}
