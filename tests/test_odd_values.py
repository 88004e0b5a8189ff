"""Jobs on rare but valid values: huge numbers, zero weights."""

from __future__ import annotations

import datetime as dt

from quarry.operators import survey
from quarry.plans import trends


def test_history_keeps_posting_types_beyond_32_bits(spark, tmp_path):
    rows = [(i, "f", dt.datetime(2024, 1, i), f"{kind},7,,,5") for i, kind in enumerate((3000000000, 4000000000, 4000000000), 1)]
    spark.createDataFrame(rows, "line_id bigint, file_name string, landed_at timestamp, value string").write.parquet(f"{tmp_path}/posting_lines.parquet")
    found = trends.posting_history(spark, str(tmp_path)).orderBy("version").collect()
    assert [(r["version"], r["posting_type"]) for r in found] == [(1, 3000000000), (2, 4000000000)]


def test_long_numbers_are_numbers(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a,b,c,d\n12345678.0,123456789012345678901,1,x\n23456789.0,5,2,1\n")
    copy = spark.read.option("header", True).option("inferSchema", True).csv(str(tmp_path))
    assert [r["inferred_type"] for r in survey.inferred_type_names(copy).orderBy("position").collect()] == ["double", "double", "int", "string"]


def test_weights_that_add_up_to_zero_give_no_mean(spark):
    columns = ", ".join(f"{c} string" for c in survey.COHORT) + ", " + ", ".join(f"{c} double" for c in survey.HOUR_COLUMNS) + ", tufnwgtp double"
    cohort, hours = ["x"] * len(survey.COHORT), [2.0] * len(survey.HOUR_COLUMNS)
    rows = spark.createDataFrame([(*cohort, *hours, 0.0), (*cohort, *hours, 0.0)], columns)
    found = survey.weighted_cohort_averages(rows).first()
    assert found["total_weight"] == 0 and all(found[c] is None for c in survey.HOUR_COLUMNS)
