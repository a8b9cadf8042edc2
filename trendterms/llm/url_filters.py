"""Allowing or blocking pages by their URLs.

A short list of rules decides what it covers.  Its verdicts also label the
pages that a tree of path templates learns from: for each host, segments that
vary (numbers, codes) become wildcards, sibling branches with like labels are
merged, and a template is rejected when the smoothed share of blocked pages
among its labelled ones is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendterms.llm.frames import read_table

#: Verdicts by host and beginning of the path; the longest rule that fits wins.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
#: Path segments that the tree looks at.
DEPTH = 3
#: Labelled pages that the expectation counts as, when purity is smoothed.
PRIOR_PAGES = 2.0
#: Sibling branches whose purities fall into the same step of this size are one branch.
LIKENESS = 0.2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the page's path, or null."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, begin = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + begin)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _template(path: Column) -> Column:
    """The first segments of the path; those with a digit or of great length are wildcards."""
    segments = F.slice(F.filter(F.split(path, "/"), lambda s: s != ""), 1, DEPTH)
    return F.transform(segments, lambda s: F.when(s.rlike(r"\d|^.{25}"), F.lit("*")).otherwise(s))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None, reject_from: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, purity`` for each row of ``pages`` (``page_id, url``).

    ``purity`` is the smoothed share of blocked pages of the page's template,
    which decides where no rule fits.  A template with few or no labelled pages
    leans on the nearest branch above it that has some, up to its host, and a
    host without any on the share of all labelled pages.
    A null URL or one without ``://`` has an empty host and path.
    """
    rules = rules or RULES
    blocked = [rule for verdict, rule in rules if verdict == "block"]
    judged = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
              .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
              .withColumn("template", _template(F.col("path")))
              .withColumn("bad", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocked).cast("int"))))
    leaves = judged.groupBy("host", "template").agg(F.count("bad").alias("known"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    share = leaves.agg((F.sum("bad") + 1) / (F.sum("known") + 2)).first()[0] or 0.5
    on_way = leaves.select("host", "template", "known", "bad", F.explode(F.sequence(F.lit(0), F.size("template"))).alias("depth"))
    on_way = on_way.withColumn("node", F.slice("template", F.lit(1), F.col("depth")))
    nodes = (on_way.groupBy("host", "node").agg(F.sum("known").alias("known"), F.sum("bad").alias("bad")).where("known > 0")
             .withColumn("parent", F.when(F.size("node") > 0, F.slice("node", F.lit(1), F.greatest(F.size("node") - 1, F.lit(0)))))
             .withColumn("kind", F.floor((F.col("bad") + PRIOR_PAGES * share) / (F.col("known") + PRIOR_PAGES) / LIKENESS)))
    # sibling branches that are alike make one branch
    merged = nodes.groupBy("host", "parent", "kind").agg(F.sum("known").alias("branch_known"), F.sum("bad").alias("branch_bad"))
    labelled = (nodes.alias("n").join(merged.alias("m"), (F.col("n.host") == F.col("m.host")) & F.col("n.parent").eqNullSafe(F.col("m.parent"))
                                      & (F.col("n.kind") == F.col("m.kind")))
                .select(F.col("n.host").alias("node_host"), F.col("n.node").alias("node_path"), "branch_known", "branch_bad"))
    # from the host down, each node expects what holds above it until its own labels say otherwise
    way = F.array_sort(F.collect_list(F.struct("depth", "branch_known", "branch_bad")))
    purity = F.aggregate(way, F.lit(float(share)), lambda above, n: (n["branch_bad"] + PRIOR_PAGES * above) / (n["branch_known"] + PRIOR_PAGES))
    templates = (on_way.join(labelled, (F.col("host") == F.col("node_host")) & (F.col("node") == F.col("node_path")))
                 .groupBy(F.col("host").alias("leaf_host"), F.col("template").alias("leaf_template")).agg(purity.alias("purity")))
    verdict = F.when(F.coalesce(F.col("bad") == 1, F.col("purity") >= reject_from), "block").otherwise("allow")
    return (judged.join(templates, (F.col("host") == F.col("leaf_host")) & (F.col("template") == F.col("leaf_template")), "left")
            .withColumn("purity", F.coalesce("purity", F.lit(float(share))))
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "purity"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the whole ``pages`` table."""
    return judge_urls(read_table(spark, folder, "pages"))
