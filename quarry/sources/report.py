"""Rendering results as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The three header lines of the cluster report.
CLUSTER_REPORT_HEADER = (
    "Resulting clusters:",
    "  Score  Dominant language (%percent)  Questions",
    "=" * 48,
)


def cluster_report_lines(summary: DataFrame) -> DataFrame:
    """(line_no, line): the header, then one fixed-width line per cluster in report order.

    Columns of a line: median score right-aligned in 7, the label left-aligned in 17,
    the percent with one decimal left-aligned in 5, and the size right-aligned in 7.
    """
    spark = summary.sparkSession
    header = spark.createDataFrame([(i + 1, s) for i, s in enumerate(CLUSTER_REPORT_HEADER)], "line_no int, line string")
    order = Window.orderBy(F.desc("median_score"), F.asc("cluster_id"))
    body = summary.select(
        (F.row_number().over(order) + F.lit(len(CLUSTER_REPORT_HEADER))).cast("int").alias("line_no"),
        F.format_string("%7d  %-17s (%-5.1f%%)      %7d", "median_score", F.coalesce("label", F.lit("")),
                        "percent", "size").alias("line"),
    )
    return header.unionByName(body)
