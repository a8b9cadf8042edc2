"""The ranking report on the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT = "spark.trendterms.report"


def print_lines(lines: DataFrame) -> None:
    """Print report lines minute by minute, the longer window first."""
    for row in lines.orderBy("window_end", F.desc("window_minutes"), "line_no").toLocalIterator():
        print(row["line"])


def prints_report(spark: SparkSession) -> bool:
    """Whether the session asks for reports on the console (``spark.trendterms.report=print``)."""
    return spark.conf.get(REPORT, "table") == "print"
