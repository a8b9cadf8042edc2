"""Shared, memoized pieces of the jobs over one table folder.

Building a tokenizer compiles patterns from the dictionary and lexicon, which
every job of the same session and folder reuses while the files of these
tables stay the same.  The range of minutes is found anew for each job, because
posts keep arriving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendterms.operators.scan import Scanner
from trendterms.operators.terms import PROFILES
from trendterms.operators.tokenize import TokenizerModel
from trendterms.operators.windows import TickRange
from trendterms.plans.pipeline import TermRules
from trendterms.sources.dictionary import dictionary_for_file, dictionary_scan
from trendterms.sources.posts import post_source
from trendterms.sources.settings import Settings, load_all_settings, load_settings
from trendterms.sources.tables import Tables, read_table

_MEMO: dict = {}


def _memo(key, build):
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


class Context:
    """Tables of one folder plus the derived pieces most jobs share."""

    def __init__(self, spark: SparkSession, root: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self._files: dict[str, tuple] = {}
        self._ticks: TickRange | None = None

    def _key(self, *names: str) -> tuple:
        """What memoized pieces of the named tables are kept under: the session and the tables' files."""
        for name in set(names).difference(self._files):
            self._files[name] = tuple(sorted(read_table(self.spark, self.root, name).inputFiles()))
        return (self.spark.sparkContext.applicationId, self.root, *map(self._files.get, names))

    # -- inputs -------------------------------------------------------------

    def posts(self) -> DataFrame:
        return self.tables.posts()

    def stream(self) -> DataFrame:
        """The post stream: non-null text, ts = arrival time."""
        return post_source(self.posts())[0]

    def settings(self, config: str = "default") -> Settings:
        return _memo(self._key("app_properties") + ("settings", config),
                     lambda: load_settings(self.tables.app_properties(), config))

    def all_settings(self) -> list[Settings]:
        return _memo(self._key("app_properties") + ("all_settings",), lambda: load_all_settings(self.tables.app_properties()))

    def dictionary(self, file_name: str | None = "*") -> DataFrame:
        """All files (``"*"``), one named file, or an empty dictionary (None)."""
        if file_name == "*":
            return dictionary_scan(self.tables.dict_lines())
        return dictionary_for_file(self.tables.dict_lines(), file_name)

    def general_pass(self, split_compounds: bool = True) -> tuple[str, int, Scanner]:
        return _memo(self._key("lexicon") + ("general", split_compounds),
                     lambda: TokenizerModel.general_pass(self.tables.lexicon(), split_compounds))

    def tokenizer(self, file_name: str | None = "*", split_compounds: bool = True) -> TokenizerModel:
        return _memo(self._key("dict_lines", "lexicon") + ("tokenizer", file_name, split_compounds),
                     lambda: TokenizerModel.build(self.dictionary(file_name), self.tables.lexicon(), split_compounds,
                                                  lambda: self.general_pass(split_compounds)))

    def ticks(self) -> TickRange:
        """The minutes that the posts cover now; a later job may find more."""
        if self._ticks is None:
            self._ticks = TickRange.of(self.stream())
        return self._ticks

    # -- rules --------------------------------------------------------------

    def component_rules(self, profiles=PROFILES, text_rules: str = "intended") -> TermRules:
        """All dictionary files, no keyword filter: the rules of the component jobs."""
        return TermRules(self.tokenizer("*"), [], text_rules, None, tuple(profiles))

    def config_rules(self, settings: Settings, profiles=PROFILES) -> TermRules:
        return TermRules(self.tokenizer(settings.dictionary_file), settings.keywords, "intended", None,
                         tuple(profiles))

    def terms(self, profiles=PROFILES) -> DataFrame:
        return self.component_rules(profiles).terms(self.stream())


def default_k(ctx: Context) -> int:
    return ctx.settings("default").k
