"""Article dump lines: ``<page><title>TITLE</title><text>TEXT</text></page>``.

A line is cut at the first ``</title><text>``.  The title starts after a fixed-width
opening (14 characters by default) and the text drops a fixed-width closing (16
characters by default).  Nothing is unescaped, trimmed or case-folded.  A line
without the separator is bad: it becomes no article and is kept for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = "</title><text>"


def parse_articles(
    lines: DataFrame,
    value: str = "value",
    head: int = 14,
    tail: int = 16,
    keep: tuple[str, ...] = ("line_id",),
) -> DataFrame:
    """Every line with ``ok``, ``title`` and ``text``; bad lines have null title and text."""
    v = F.col(value)
    pos = F.instr(v, SEPARATOR)
    ok = pos > 0
    title = v.substr(F.lit(head + 1), pos - F.lit(head + 1))
    start = pos + F.lit(len(SEPARATOR))
    rest = F.length(v) - start + F.lit(1)
    text = v.substr(start, F.greatest(rest - F.lit(tail), F.lit(0)))
    return lines.select(
        *keep,
        ok.alias("ok"),
        F.when(ok, title).alias("title"),
        F.when(ok, text).alias("text"),
    )


def good_articles(lines: DataFrame, **kwargs) -> DataFrame:
    """Articles (``line_id, title, text``) of the lines that hold the separator."""
    return parse_articles(lines, **kwargs).where("ok").drop("ok")


def bad_article_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines without the title/text separator, with a reason, for quarantine."""
    return lines.where(F.instr(F.col(value), SEPARATOR) == 0).withColumn(
        "reason", F.lit("no title/text separator")
    )
