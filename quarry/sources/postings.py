"""Posting lines: headerless ``posting_type,id,accepted_answer,parent_id,score[,tag]``.

Trailing empty fields are dropped before counting, so five-field lines are valid.
``posting_type``, ``id`` and ``score`` must be 64-bit decimal integers; the two
links are null when empty; the tag is the sixth field exactly as written, or null
when absent or empty; later fields are ignored.  Any other line is bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import strict_long

POSTING_SCHEMA = T.StructType(
    [
        T.StructField("posting_type", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("accepted_answer", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)

POSTING_COLUMNS = [f.name for f in POSTING_SCHEMA.fields]

QUESTION, ANSWER = 1, 2


# A line whose first five fields have the shape of a good posting; anything may follow.
LINE_PATTERN = r"(?s)\A-?[0-9]+,-?[0-9]+,(-?[0-9]+)?,(-?[0-9]+)?,-?[0-9]+(,.*)?\z"


def parse_postings(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",),
                   type_as: str = "int") -> DataFrame:
    """Every line with ``ok`` and the six typed fields (all null on a bad line).

    One regex checks the shape of the whole line; the numeric fields are then cast
    with ``try_cast`` only on lines of the right shape, so the only remaining way to
    fail is a value beyond 64 bits.  Dropping trailing empty fields never changes
    the outcome: a good line needs a non-empty score in field 5, and an empty sixth
    field is no tag either way, so the line is split at most 7 ways.  A posting type that
    ``type_as`` can't hold is null.

    The fields come out of an ``explode`` of one element: otherwise Spark copies the regex and
    the split into every later filter and column that uses them, and runs them dozens of times a line.
    Empty fields are never cast: a ``try_cast`` that fails takes as long as the rest of the line.
    """
    v = F.col(value)
    fields = lines.select(*keep, F.explode(F.array(F.when(v.rlike(LINE_PATTERN), F.split(v, ",", 7)))).alias("_f"))
    shaped = fields.select("*", F.col("_f").isNotNull().alias("_shape"))
    typed = shaped.select(
        *keep,
        "_shape",
        *[F.when(F.get(F.col("_f"), i) != "", F.get(F.col("_f"), i).try_cast("bigint")).alias(f"_v{i}") for i in range(5)],
        F.when(F.col("_shape"), F.nullif(F.get(F.col("_f"), 5), F.lit(""))).alias("_tag"),
        F.when(F.col("_shape"), F.get(F.col("_f"), 2) == "").alias("_e2"),
        F.when(F.col("_shape"), F.get(F.col("_f"), 3) == "").alias("_e3"),
    )
    ok = F.coalesce(
        F.col("_shape")
        & F.col("_v0").isNotNull()
        & F.col("_v1").isNotNull()
        & F.col("_v4").isNotNull()
        & (F.col("_e2") | F.col("_v2").isNotNull())
        & (F.col("_e3") | F.col("_v3").isNotNull()),
        F.lit(False),
    )
    flagged = typed.select("*", ok.alias("ok"))
    parsed = [F.col("_v0").try_cast(type_as), F.col("_v1"), F.col("_v2"), F.col("_v3"), F.col("_v4"), F.col("_tag")]
    return flagged.select(
        *keep,
        "ok",
        *[F.when(F.col("ok"), c).alias(name) for c, name in zip(parsed, POSTING_COLUMNS)],
    )


def good_postings(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "landed_at"), type_as: str = "int") -> DataFrame:
    return parse_postings(lines, keep=keep, type_as=type_as).where("ok").drop("ok")


def bad_posting_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name", "value")) -> DataFrame:
    parsed = parse_postings(lines, keep=keep)
    return parsed.where(~F.col("ok")).select(*keep, F.lit("unparseable posting line").alias("reason"))


def latest_per_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the payload of the row with the greatest ``order`` tuple.

    A first-row filter over a window keyed by ``key`` plans as a window group
    limit: each task keeps one row per key before the shuffle, and the rest is a
    generated sort.  (Keys here are nearly unique ids, so this beats ``max_by``,
    whose struct buffers force an interpreted sort aggregate.)
    """
    w = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order])
    ranked = df.withColumn("_latest", F.row_number().over(w))
    return ranked.where(F.col("_latest") == 1).select(key, *[c for c in payload if c != key])


def current_postings(lines: DataFrame) -> DataFrame:
    """One row per posting id from its latest landed good line (ties: larger line_id).

    Columns: the six posting fields and ``last_line_id``.
    """
    good = good_postings(lines).withColumnRenamed("line_id", "last_line_id")
    payload = [c for c in POSTING_COLUMNS if c != "id"] + ["last_line_id"]
    latest = latest_per_key(good, "id", ["landed_at", "last_line_id"], payload)
    return latest.select(*POSTING_COLUMNS, "last_line_id")


def rows_from_fields(fields: Column, schema: T.StructType) -> list[Column]:
    """Typed columns from an array of raw string fields, field ``i`` filling column ``i``.

    Missing and empty fields give null, and so does a field that is not a decimal
    integer in range for an integral column.  String columns keep the field as
    written.
    """
    out = []
    for i, field in enumerate(schema.fields):
        raw = F.get(fields, i)
        if isinstance(field.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            col = strict_long(raw).try_cast(field.dataType)
        elif isinstance(field.dataType, T.StringType):
            col = F.nullif(raw, F.lit(""))
        else:
            col = F.nullif(raw, F.lit("")).try_cast(field.dataType)
        out.append(col.alias(field.name))
    return out
