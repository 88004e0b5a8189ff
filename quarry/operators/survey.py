"""Time-use survey: activity classes, demographic buckets and cohort averages.

The survey is a very wide table: id and demographic columns followed by one
integer column of minutes per activity code ``tNNNNNN``.  Activity classes are
chosen by column-name prefix while the plan is built, so the query adapts to
whatever columns the table has.  Sums over hundreds of columns are balanced
trees of additions (see ``balanced_sum``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import balanced_sum

# Column-name prefixes of each activity class, tested in this order: primary needs
# (personal care, household, eating, and their travel), work (and its travel),
# then the documented "other" activities.
PRIMARY_PREFIXES = ("t01", "t03", "t11", "t1801", "t1803")
WORK_PREFIXES = ("t05", "t1805")
OTHER_PREFIXES = ("t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14", "t15", "t16", "t18")

RESPONDENTS_PER_TASK = 50_000
CLASSES = ("primary", "work", "other")
HOUR_COLUMNS = ("primary_needs", "work", "other")
COHORT = ("working", "sex", "age")

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("working", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("primary_needs", T.DoubleType()),
        T.StructField("work", T.DoubleType()),
        T.StructField("other", T.DoubleType()),
    ]
)


def column_class(name: str) -> str | None:
    """The class of one column name, or None for id, demographic and unlisted columns."""
    if name.startswith(PRIMARY_PREFIXES):
        return "primary"
    if name.startswith(WORK_PREFIXES):
        return "work"
    if name.startswith(OTHER_PREFIXES):
        return "other"
    return None


def is_activity(name: str) -> bool:
    return len(name) == 7 and name[0] == "t" and name[1:].isdigit()


def classify_columns(names: Sequence[str], other: str = "documented") -> dict[str, list[str]]:
    """Column names per class.

    With ``other="complement"`` the other class takes every column that is neither
    primary nor work, id and demographic columns included.
    """
    if other not in ("documented", "complement"):
        raise ValueError("other must be 'documented' or 'complement'")
    classes: dict[str, list[str]] = {c: [] for c in CLASSES}
    for name in names:
        cls = column_class(name)
        if other == "complement" and cls not in ("primary", "work"):
            cls = "other"
        if cls is not None:
            classes[cls].append(name)
    return classes


def class_of(name: Column) -> Column:
    """``column_class`` as a Column expression over a column-name string."""
    def starts(prefixes: Sequence[str]) -> Column:
        cond = F.lit(False)
        for p in prefixes:
            cond = cond | name.startswith(p)
        return cond

    return (
        F.when(starts(PRIMARY_PREFIXES), "primary")
        .when(starts(WORK_PREFIXES), "work")
        .when(starts(OTHER_PREFIXES), "other")
    )


def column_classes(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(position, column_name, class) for every column name, in order."""
    rows = [(i + 1, n, column_class(n)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, column_name string, class string")


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def balanced_sum_sql(terms: Sequence[str], empty: str = "0") -> str:
    """SQL text adding ``terms`` as a balanced tree of ``+`` (shallow, so wide sums analyse quickly)."""
    parts = list(terms)
    if not parts:
        return empty
    while len(parts) > 1:
        paired = [f"({parts[i]} + {parts[i + 1]})" for i in range(0, len(parts) - 1, 2)]
        if len(parts) % 2:
            paired.append(parts[-1])
        parts = paired
    return parts[0]


def _exact_sql(df: DataFrame, name: str) -> str:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return f"CAST({quote(name)} AS BIGINT)"
    return quote(name)


def hours_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """SQL text of a class's hours: the sum of its columns / 60.0 (null if any cell is null)."""
    return f"({balanced_sum_sql([_exact_sql(df, c) for c in columns])}) / 60.0D"


WORKING_SQL = "CASE WHEN telfs IS NULL THEN NULL WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END"
SEX_SQL = "CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END"
AGE_SQL = "CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END"
DEMOGRAPHICS_SQL = [f"{WORKING_SQL} AS working", f"{SEX_SQL} AS sex", f"{AGE_SQL} AS age"]


def summarize_respondents(df: DataFrame, classes: dict[str, list[str]], keep: tuple[str, ...] = ()) -> DataFrame:
    """Buckets and class hours for each row in the labour-force scope (``telfs <= 4``).

    The wide sums are handed to Spark as SQL text in one call, which keeps building
    the plan cheap however many columns a class has.
    """
    return df.where(F.col("telfs") <= 4).selectExpr(
        *[quote(k) for k in keep],
        *DEMOGRAPHICS_SQL,
        f"{hours_sql(df, classes['primary'])} AS primary_needs",
        f"{hours_sql(df, classes['work'])} AS work",
        f"{hours_sql(df, classes['other'])} AS other",
    )


def cohort_averages(summary: DataFrame) -> DataFrame:
    """Mean hours per (working, sex, age), rounded half up to one decimal, sorted by the keys."""
    return (
        summary.groupBy(*COHORT)
        .agg(*[F.round(F.avg(c), 1).alias(c) for c in HOUR_COLUMNS])
        .orderBy(*COHORT)
    )


def cohort_averages_sql_text(view_name: str) -> str:
    """The SQL of ``cohort_averages`` over the view ``view_name``, quoted safely."""
    view = quote(view_name)
    return f"""
        SELECT working, sex, age,
               ROUND(AVG(primary_needs), 1) AS primary_needs,
               ROUND(AVG(work), 1) AS work,
               ROUND(AVG(other), 1) AS other
        FROM {view}
        GROUP BY working, sex, age
        ORDER BY working, sex, age
    """


def cohort_averages_sql(summary: DataFrame, view_name: str = "summed") -> DataFrame:
    """``cohort_averages`` written as SQL over a temporary view of the summary."""
    summary.createOrReplaceTempView(quote(view_name))
    return summary.sparkSession.sql(cohort_averages_sql_text(view_name))


def typed_summary(df: DataFrame) -> DataFrame:
    """The six-field summary record: reorders, widens safely and rejects anything else."""
    return df.to(SUMMARY_SCHEMA)


def cohort_averages_typed(summary: DataFrame) -> DataFrame:
    return typed_summary(cohort_averages(typed_summary(summary)))


def activity_columns(names: Sequence[str]) -> list[str]:
    return [n for n in names if is_activity(n)]


def one_per_respondent(df: DataFrame, key: str = "tucaseid") -> DataFrame:
    """One row per respondent; repeated rows of a respondent are identical copies."""
    return df.dropDuplicates([key])


def _packed(df: DataFrame, key: str, acts: list[str], *columns: Column) -> DataFrame:
    """One row per respondent with ``cells``, one array in place of the hundreds of activity columns.

    The rows are dealt by respondent first, ``RESPONDENTS_PER_TASK`` to a task: a small file can
    hold millions of wide rows, too many to be folded where they are read.
    """
    parts = -(-df.count() // RESPONDENTS_PER_TASK) or 1
    return one_per_respondent(df.select(key, *columns, F.array(*acts).alias("cells")).repartition(parts, key), key)


def _activity_name(acts: list[str], position: Column) -> Column:
    return F.get(F.array(*[F.lit(a) for a in acts]), position)


def activity_long(df: DataFrame, key: str = "tucaseid") -> DataFrame:
    """(key, activity, class, minutes) for every non-null, positive activity cell of each respondent."""
    acts = activity_columns(df.columns)
    cells = _packed(df, key, acts).select(key, F.posexplode("cells").alias("i", "minutes"))
    named = cells.where("minutes > 0").select(key, _activity_name(acts, F.col("i")).alias("activity"), "minutes")
    return named.select(key, "activity", class_of(F.col("activity")).alias("class"), "minutes")


def activity_participation(df: DataFrame, key: str = "tucaseid", weight: str = "tufnwgtp") -> DataFrame:
    """Per activity and sex (and for all): who took part on the diary day and for how long, weighted.

    A respondent counts where the activity's cell is not null.  Each task folds its rows to one
    per activity and sex before the shuffle.
    """
    acts = activity_columns(df.columns)
    people = _packed(df, key, acts, F.expr(SEX_SQL).alias("sex"), F.col(weight).cast("double").alias("w"))
    long = people.select("sex", "w", F.posexplode("cells").alias("i", "minutes"))
    engaged, hours = F.col("minutes") > 0, F.col("w") * F.col("minutes") / 60
    sums = long.where("minutes is not null").groupBy("i", "sex").agg(
        F.count("*").alias("n"), F.count_if(engaged).alias("n_engaged"), F.sum("w").alias("w"),
        F.sum(F.when(engaged, F.col("w"))).alias("w_engaged"), F.sum(hours).alias("h"), F.sum(F.when(engaged, hours)).alias("h_engaged"))
    groups = sums.withColumn("grp", F.explode(F.array("sex", F.lit("all")))).groupBy(_activity_name(acts, F.col("i")).alias("activity"), "grp").agg(
        *[F.sum(c).alias(c) for c in sums.columns[2:]])
    return groups.selectExpr(
        "activity", "grp", "n AS n_respondents", "n_engaged",
        "100 * coalesce(w_engaged, 0) / nullif(w, 0) AS pct_engaged",
        "h / nullif(w, 0) AS avg_hours",
        "h_engaged / nullif(w_engaged, 0) AS avg_hours_engaged")


def major_groups(names: Sequence[str]) -> dict[str, list[str]]:
    """Activity columns per major group (first three characters of the code), in column order."""
    groups: dict[str, list[str]] = {}
    for n in activity_columns(names):
        groups.setdefault(n[:3], []).append(n)
    return groups


def cohort_activity_profile(df: DataFrame, key: str = "tucaseid") -> DataFrame:
    """Mean minutes per respondent of each major group, per cohort.

    Sums are formed per respondent in the wide row, repeated respondents are
    dropped on that narrow projection, the cohort means come from one aggregation,
    and only the small cohort-by-group result is turned into rows.
    """
    groups = major_groups(df.columns)
    sums = [
        f"{balanced_sum_sql([f'coalesce({_exact_sql(df, c)}, 0)' for c in cols])} AS {quote('m_' + m)}"
        for m, cols in groups.items()
    ]
    narrow = df.where(F.col("telfs") <= 4).selectExpr(quote(key), *DEMOGRAPHICS_SQL, *sums)
    once = one_per_respondent(narrow, key)
    per_cohort = once.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("n_respondents"), *[F.avg(f"m_{m}").alias(f"m_{m}") for m in groups]
    )
    stacked = per_cohort.unpivot([*COHORT, "n_respondents"], [f"m_{m}" for m in groups], "major", "avg_minutes")
    return stacked.select(*COHORT, F.substring("major", 3, 3).alias("major"),
                          F.col("avg_minutes").cast("double").alias("avg_minutes"), "n_respondents")


def weighted_cohort_averages(summary: DataFrame, weight: str = "tufnwgtp") -> DataFrame:
    """Weighted mean hours per cohort over non-null values, null if their weights add up to 0, and the cohort's total weight."""
    w = F.col(weight)
    aggs = []
    for c in HOUR_COLUMNS:
        aggs.append((F.sum(F.when(F.col(c).isNotNull(), w * F.col(c))) / F.nullif(F.sum(F.when(F.col(c).isNotNull(), w)), F.lit(0))).alias(c))
    return summary.groupBy(*COHORT).agg(*aggs, F.sum(w).alias("total_weight"))


# Valid value ranges checked by the quality report; activity columns hold minutes of a day.
VALID_RANGES = {"telfs": (1, 5), "tesex": (1, 2), "teage": (15, 85)}
MINUTES_RANGE = (0, 1440)


def quality_report(df: DataFrame, key: str = "tucaseid") -> DataFrame:
    """Null cells and out-of-range values per column, plus the number of repeated keys.

    All per-column counts come from one global aggregation (a single scan), written
    as SQL text; the one wide result row is then stacked into one row per column.
    """
    aggs, stacked = [], []
    for i, name in enumerate(df.columns):
        rng = VALID_RANGES.get(name) or (MINUTES_RANGE if is_activity(name) else None)
        invalid = f"count_if(NOT ({quote(name)} BETWEEN {rng[0]} AND {rng[1]}))" if rng else "CAST(0 AS BIGINT)"
        aggs += [f"count_if({quote(name)} IS NULL) AS n_{i}", f"{invalid} AS i_{i}"]
        literal = "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"
        stacked.append(f"{literal}, n_{i}, i_{i}")
    wide = df.selectExpr(*aggs)
    per_column = wide.selectExpr(f"stack({len(df.columns)}, {', '.join(stacked)}) AS (column_name, n_null, n_invalid)")
    repeated = df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("n_invalid")).select(
        F.lit("_repeated_tucaseid").alias("column_name"), F.lit(0).cast("bigint").alias("n_null"), "n_invalid"
    )
    return per_column.unionByName(repeated)


def inferred_type_names(df: DataFrame) -> DataFrame:
    """(position, column_name, inferred_type) with int, bigint, double or string per column.

    Spark infers a decimal for long numbers without a fraction; they are doubles here.
    """
    names = {T.IntegerType: "int", T.LongType: "bigint", T.DoubleType: "double", T.DecimalType: "double"}
    rows = [(i + 1, f.name, names.get(type(f.dataType), "string")) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, inferred_type string")
