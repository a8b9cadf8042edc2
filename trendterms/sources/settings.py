"""Settings files: parse ``key=value`` / ``key : value`` lines into one value per key.

The rules follow the usual properties-file reading: blank lines and lines
whose first non-space character is ``#`` or ``!`` are comments; the key ends
at the first ``=`` or ``:``; the value keeps its trailing white space; when
a key repeats, the last line wins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendterms.functions.text import parse_keywords

KEY_DICT_PATH = "tokenizer.dict_path"
KEY_RANK = "take_rank_num"
KEY_KEYWORDS = "twitter.searchKeyword"

_BLANK = r"\A\s*\z"
_COMMENT = r"\A\s*[#!]"
_PAIR = r"(?s)\A([^=:]*)[=:](.*)\z"


def settings_load(app_properties: DataFrame) -> DataFrame:
    """One row per (config_name, key) with the winning value."""
    lines = app_properties.where(~F.col("line").rlike(_BLANK) & ~F.col("line").rlike(_COMMENT))
    has_sep = F.col("line").rlike("[=:]")
    key = F.when(has_sep, F.regexp_extract("line", _PAIR, 1)).otherwise(F.col("line"))
    value = F.when(has_sep, F.regexp_extract("line", _PAIR, 2)).otherwise(F.lit(""))
    parsed = lines.select(
        "config_name", "line_no",
        F.regexp_replace(F.regexp_replace(key, r"\A\s+", ""), r"\s+\z", "").alias("key"),
        F.regexp_replace(value, r"\A\s+", "").alias("value"),
    )
    return (parsed.groupBy("config_name", "key")
            .agg(F.max_by("value", "line_no").alias("value")))


@dataclass
class Settings:
    """The settings of one configuration, as the trending jobs use them."""

    name: str
    dict_path: str | None = None
    k: int = 10
    keywords: list = field(default_factory=list)
    values: dict = field(default_factory=dict)

    @property
    def dictionary_file(self) -> str | None:
        """The last path component of the dictionary path, or None."""
        if not self.dict_path:
            return None
        return self.dict_path.replace("\\", "/").rstrip().split("/")[-1] or None


def to_settings(name: str, values: dict, dict_path_override: str | None = None) -> Settings:
    dict_path = dict_path_override if dict_path_override is not None else values.get(KEY_DICT_PATH)
    rank = values.get(KEY_RANK, "10").strip()
    return Settings(name=name, dict_path=dict_path, k=int(rank) if rank else 10,
                    keywords=parse_keywords(values.get(KEY_KEYWORDS)), values=dict(values))


def load_settings(app_properties: DataFrame, config_name: str = "default",
                  dict_path_override: str | None = None) -> Settings:
    """Collect the few settings of one configuration.

    ``dict_path_override`` replaces the dictionary path, as the single
    command-line argument of the service does.
    """
    rows = (settings_load(app_properties.where(F.col("config_name") == config_name))
            .select("key", "value").collect())
    return to_settings(config_name, {r["key"]: r["value"] for r in rows}, dict_path_override)


def load_all_settings(app_properties: DataFrame) -> list[Settings]:
    rows = settings_load(app_properties).select("config_name", "key", "value").collect()
    grouped: dict[str, dict] = {}
    for r in rows:
        grouped.setdefault(r["config_name"], {})[r["key"]] = r["value"]
    return [to_settings(name, values) for name, values in sorted(grouped.items())]
