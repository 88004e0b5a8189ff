"""Vocabularies: terms given as a table of (index, name).

They are always joined, whatever their size; Spark broadcasts a small one by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def distinct_vocabulary(vocab: DataFrame, name: str = "name", index: str = "lang_index") -> DataFrame:
    """Each name once, at its lowest index; rows with a null name are dropped."""
    return (
        vocab.where(F.col(name).isNotNull())
        .groupBy(F.col(name).alias("name"))
        .agg(F.min(index).alias("term_index"))
    )
