"""Plain text and CSV sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the UTF-8 text files at ``path``."""
    return spark.read.text(path)


def scan_csv_inferred(spark: SparkSession, path: str, schema: T.StructType | str | None = None
                      ) -> tuple[list[str], DataFrame]:
    """A header CSV with inferred types (or ``schema`` when given), and its column names."""
    reader = spark.read.option("header", True)
    df = reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)
    return df.columns, df
