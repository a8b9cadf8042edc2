"""trendterms: trending-term counting for short text posts on Spark.

Posts are filtered by keyword and script, cleaned, tokenized against a user
dictionary and a base lexicon, counted in one-minute panes, summed over
sliding 60- and 5-minute windows and ranked every minute.  The same
DataFrame operators serve batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
