"""K-means over integer points with integer centres, and cluster profiles.

Points are (x, y) with x a language index times a spread and y a best answer
score.  Clustering runs on the distinct points weighted by multiplicity ``w``, so
repeated scores cost one row.  Distances are squared Euclidean distances, exact for all
64-bit scores; the earliest centre wins a tie.  A centre moves to the mean of its points
truncated toward zero; a centre with no points stays; centres at the same position share one
cluster and move together.

There are few different x, one per language, and along one x the nearest centre changes at
a few values of y only.  These borders are worked out in Python integers, and each point
finds its centre by comparing y with them: no distance is computed per point.

Each iteration is one Spark job: assign every point within the scan, sum per cluster with a
partial aggregation, and bring back k rows.  Several clusterings can share the scan.
Nothing larger than their k rows each ever reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import hash_key

EXACT = "decimal(38,0)"
MEDIAN_RANGES = 100


@dataclass(frozen=True)
class Centre:
    cluster_id: int
    x: int
    y: int


@dataclass
class KMeansRun:
    """A clustering and how far it has come.

    ``scale`` stretches the x of the points for this run, and only points whose own x is in
    ``xs`` take part.  ``before`` holds the centres ahead of the last iteration.
    """

    centres: list[Centre]
    iterations: int = 0
    trace: list[tuple] = field(default_factory=list)
    xs: list[int] = field(default_factory=list)
    scale: int = 1
    eta: int = 20
    max_iterations: int = 120
    done: bool = False
    before: list[Centre] = field(default_factory=list)

    TRACE_SCHEMA = (
        "iteration int, cluster_id int, old_x bigint, old_y bigint, new_x bigint, new_y bigint, "
        "n bigint, shift bigint, total_shift bigint"
    )


def _fits_long(v: int) -> int | None:
    return v if -(2**63) <= v < 2**63 else None


def seed_stratified(points: DataFrame, per_group: int, seed: int = 42) -> DataFrame:
    """The ``per_group`` points of each x with the smallest seeded hash (ties by y), numbered by (x, y)."""
    if per_group <= 0:
        raise ValueError("per_group must be positive")
    order = Window.partitionBy("x").orderBy(hash_key(seed, F.col("x"), F.col("y")), F.col("y"))
    chosen = points.select("x", "y").withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= per_group)
    return _numbered(chosen)


def seed_uniform(points: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """The ``k`` points with the smallest seeded hash (ties by x, y), numbered by (x, y)."""
    chosen = points.select("x", "y").orderBy(hash_key(seed, F.col("x"), F.col("y")), "x", "y").limit(k)
    return _numbered(chosen)


def _numbered(chosen: DataFrame) -> DataFrame:
    numbered = chosen.withColumn("cluster_id", (F.row_number().over(Window.orderBy("x", "y")) - 1).cast("int"))
    return numbered.select("cluster_id", "x", "y")


def collect_centres(centres: DataFrame) -> list[Centre]:
    return [Centre(int(r["cluster_id"]), int(r["x"]), int(r["y"])) for r in centres.orderBy("cluster_id").collect()]


def distinct_xs(points: DataFrame) -> list[int]:
    """The different x of the points, one per language."""
    return sorted(x for x, in points.select("x").distinct().collect() if x is not None)


def nearest_ranges(x: int, centres: list[Centre]) -> list[tuple[int, int]]:
    """Which centre is nearest to (x, y) for all 64-bit y: ascending (first y, cluster_id).

    The difference of two squared distances is linear in y, so a centre can lose its
    place only to one with a larger y, from one value on.
    """
    offset = {c: c.y ** 2 + (x - c.x) ** 2 for c in centres}
    y, found = -2**63, []
    while y < 2**63:
        best = min(centres, key=lambda c: (offset[c] - 2 * c.y * y, c.cluster_id))
        found.append((y, best.cluster_id))
        y = 2**63
        for c in centres:
            if c.y > best.y:
                gap, slope = offset[c] - offset[best], 2 * (c.y - best.y)
                y = min(y, -(-gap // slope) if c.cluster_id < best.cluster_id else gap // slope + 1)
    return found


def _nearest_sql(centres: list[Centre], xs: list[int], scale: int = 1, x: str = "x", y: str = "y") -> str:
    """The cluster_id of the nearest centre: a binary search of y among the borders of each x."""
    def search(ranges: list[tuple[int, int]]) -> str:
        if len(ranges) == 1:
            return str(ranges[0][1])
        half = len(ranges) // 2
        return f"if(`{y}` < {ranges[half][0]}L, {search(ranges[:half])}, {search(ranges[half:])})"

    if not centres or not xs:
        return "cast(null as int)"
    return f"case `{x}` {' '.join(f'when {v}L then {search(nearest_ranges(v * scale, centres))}' for v in xs)} end"


def _exact_distance(centres: list[Centre]) -> str:
    """The squared distance to the centre ``cluster_id``, null beyond 64 bits."""
    position = "case cluster_id {} end"
    dx, dy = (f"(cast(`{axis}` as decimal(20,0)) - {position.format(' '.join(f'when {c.cluster_id} then {getattr(c, axis)}BD' for c in centres))})" for axis in ("x", "y"))
    largest = 3037000499  # its square is the last that fits
    return f"try_cast(if(abs({dx}) <= {largest} and abs({dy}) <= {largest}, {dx} * {dx} + {dy} * {dy}, null) as bigint)"


def assign_nearest(df: DataFrame, centres: list[Centre], keep: tuple[str, ...] | None = None, xs: list[int] | None = None) -> DataFrame:
    """Adds ``cluster_id`` (int) and ``dist`` (bigint; null when beyond 64 bits); no rows without centres.

    ``xs`` are the different x that rows may have; they are looked up if not given.
    """
    cols = list(keep) if keep is not None else df.columns
    if not centres:
        none = {"cluster_id": F.lit(None).cast("int"), "dist": F.lit(None).cast("bigint")}
        return df.select(*cols).withColumns(none).where(F.lit(False))
    found = df.withColumn("cluster_id", F.expr(_nearest_sql(centres, distinct_xs(df) if xs is None else xs)).cast("int"))
    return found.select(*cols, "cluster_id", F.expr(_exact_distance(centres)).alias("dist"))


def _cluster_sums(points: DataFrame, runs: list[KMeansRun]) -> list[dict[int, tuple[int, int, int]]]:
    """For each run, cluster_id -> (sum of w*x, sum of w*y, sum of w), all from one scan of the points."""
    places = ", ".join(f"named_struct('run', {i}, 'cid', {_nearest_sql(run.centres, run.xs, run.scale)})" for i, run in enumerate(runs))
    w = F.col("w").cast(EXACT)
    rows = points.select((F.col("x").cast(EXACT) * w).alias("wx"), (F.col("y").cast(EXACT) * w).alias("wy"), "w", F.explode(F.expr(f"array({places})")).alias("at"))
    sums: list[dict[int, tuple[int, int, int]]] = [{} for _ in runs]
    for r in rows.where("at.cid is not null").groupBy("at.run", "at.cid").agg(F.sum("wx").alias("sx"), F.sum("wy").alias("sy"), F.sum("w").alias("n")).collect():
        sums[r["run"]][r["cid"]] = (int(r["sx"]) * runs[r["run"]].scale, int(r["sy"]), int(r["n"]))
    return sums


def _trunc_div(a: int, b: int) -> int:
    q = abs(a) // b
    return q if a >= 0 else -q


def lloyd_step(centres: list[Centre], sums: dict[int, tuple[int, int, int]]) -> list[Centre]:
    """New centre positions from per-cluster sums; empty clusters stay, equal centres move together."""
    first_at: dict[tuple[int, int], int] = {}
    for c in centres:
        first_at.setdefault((c.x, c.y), c.cluster_id)
    moved = []
    for c in centres:
        rep = first_at[(c.x, c.y)]
        if rep in sums and sums[rep][2] > 0:
            sx, sy, n = sums[rep]
            moved.append(Centre(c.cluster_id, _trunc_div(sx, n), _trunc_div(sy, n)))
        else:
            moved.append(c)
    return moved


def advance(run: KMeansRun, sums: dict[int, tuple[int, int, int]]) -> None:
    """One iteration of a run, from the sums of its clusters."""
    run.iterations += 1
    run.before, run.centres = run.centres, lloyd_step(run.centres, sums)
    shifts = [(m.x - c.x) ** 2 + (m.y - c.y) ** 2 for c, m in zip(run.before, run.centres)]
    total = sum(shifts)
    for c, m, s in zip(run.before, run.centres, shifts):
        n = sums.get(c.cluster_id, (0, 0, 0))[2]
        run.trace.append((run.iterations, c.cluster_id, c.x, c.y, m.x, m.y, n, _fits_long(s), _fits_long(total)))
    run.done = total < run.eta or run.iterations >= run.max_iterations


def kmeans_runs(points: DataFrame, runs: list[KMeansRun]) -> list[KMeansRun]:
    """Iterate all runs until each is done; every scan of the points serves all that are left.

    ``points`` are weighted distinct points (x, y, w); write or checkpoint them first.
    """
    if any(run.max_iterations < 1 for run in runs):
        raise ValueError("max_iterations must be at least 1")
    while live := [run for run in runs if not run.done]:
        for run, sums in zip(live, _cluster_sums(points, live)):
            advance(run, sums)
    return runs


def compare_runs(points: DataFrame, runs: list[KMeansRun]) -> DataFrame:
    """How well each run fits its points: one row per run, numbered by ``run`` from 0.

    Clusters with points, points with multiplicity, those in the most common x of their cluster, and the
    sum and median of the squared distances to the nearest centre.
    """
    there = [(i, run) for i, run in enumerate(runs) if run.centres]
    if not there:
        return points.sparkSession.createDataFrame([], "run int, n_clusters bigint, n_vectors bigint, n_dominant bigint, total_dist double, median_dist double")
    cells = [f"named_struct('run', {i}, 'cid', {_nearest_sql(run.centres, run.xs, run.scale)})" for i, run in there]
    placed = points.select("x", "y", "w", F.explode(F.expr(f"array({', '.join(cells)})")).alias("at")).where("at.cid is not null").select("x", "y", "w", "at.*")
    rows = [(i, c.cluster_id, run.scale, c.x, c.y) for i, run in there for c in run.centres]
    centres = F.broadcast(points.sparkSession.createDataFrame(rows, "run int, cid int, scale bigint, cx bigint, cy bigint"))  # k rows for each run
    dx, dy = F.expr("double(x * scale - cx)"), F.expr("double(cast(y as decimal(20,0)) - cy)")
    far = placed.join(centres, ["run", "cid"]).withColumn("dist", dx * dx + dy * dy)
    sizes = placed.groupBy("run", "cid", "x").agg(F.sum("w").alias("n")).groupBy("run", "cid").agg(F.sum("n").alias("n"), F.max("n").alias("top"))
    clusters = sizes.groupBy("run").agg(F.count("*").alias("n_clusters"), F.sum("n").cast("bigint").alias("n_vectors"), F.sum("top").cast("bigint").alias("n_dominant"))
    medians = weighted_middle(far, "run", "dist").select("run", ((F.col("lo") + F.col("hi")) / 2).alias("median_dist"))
    return clusters.join(far.groupBy("run").agg(F.sum(F.col("dist") * F.col("w")).alias("total_dist")), "run").join(medians, "run")


def kmeans(points: DataFrame, centres: list[Centre], eta: int = 20, max_iterations: int = 120) -> KMeansRun:
    """Lloyd iterations until the summed squared centre shift is below ``eta``."""
    run = KMeansRun(list(centres), xs=distinct_xs(points), eta=eta, max_iterations=max_iterations)
    return kmeans_runs(points, [run])[0]


def centres_frame(spark: SparkSession, run: KMeansRun) -> DataFrame:
    rows = [(c.cluster_id, c.x, c.y, run.iterations) for c in run.centres]
    return spark.createDataFrame(rows, "cluster_id int, x bigint, y bigint, iterations int")


def trace_frame(spark: SparkSession, run: KMeansRun) -> DataFrame:
    return spark.createDataFrame(run.trace, KMeansRun.TRACE_SCHEMA)


def centroid_step(spark: SparkSession, points: DataFrame, centres: list[Centre]) -> DataFrame:
    """One update from ``centres``: new position, points assigned and squared shift per centre."""
    sums = _cluster_sums(points, [KMeansRun(centres, xs=distinct_xs(points))])[0]
    moved = lloyd_step(centres, sums)
    rows = [
        (c.cluster_id, m.x, m.y, sums.get(c.cluster_id, (0, 0, 0))[2], _fits_long((m.x - c.x) ** 2 + (m.y - c.y) ** 2))
        for c, m in zip(centres, moved)
    ]
    return spark.createDataFrame(rows, "cluster_id int, x bigint, y bigint, n bigint, shift bigint")


def cluster_sizes_and_labels(assigned: DataFrame, spread: int) -> DataFrame:
    """Per non-empty cluster: size, dominant x (most points, ties smallest x) and its count.

    ``assigned`` holds weighted points (x, y, w, cluster_id).
    """
    per_x = assigned.groupBy("cluster_id", "x").agg(F.sum("w").alias("nx"))
    return per_x.groupBy("cluster_id").agg(
        F.sum("nx").alias("size"),
        F.max_by(F.struct(F.col("x"), F.col("nx")), F.struct(F.col("nx"), -F.col("x"))).alias("_top"),
    ).select(
        "cluster_id",
        F.col("size").cast("bigint").alias("size"),
        (F.col("_top.x") / F.lit(spread)).cast("bigint").alias("lang_index"),
        F.col("_top.nx").cast("bigint").alias("n_label"),
    )


def weighted_middle(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The one or two middle values of each key's rows, counted ``w`` times: key, size, lo and hi.

    Approximate quantiles cut the values of a key into ``MEDIAN_RANGES`` ranges.  Counts per range tell
    which one holds a middle rank, and only that range is sorted, so no task sorts all
    values of a key.  The quantiles only choose the cuts: the result is exact.
    """
    distinct = rows.groupBy(key, value).agg(F.sum("w").alias("w"))
    steps = F.array(*[F.lit(i / MEDIAN_RANGES) for i in range(1, MEDIAN_RANGES)])
    cuts = distinct.groupBy(key).agg(F.percentile_approx(value, steps, 10 * MEDIAN_RANGES).alias("_cuts"), F.sum("w").alias("size"))
    ranged = distinct.join(cuts, key).withColumn("_range", F.size(F.filter("_cuts", lambda cut: cut < F.col(value))))
    order = Window.partitionBy(key).orderBy("_range")
    counts = ranged.groupBy(key, "size", "_range").agg(F.sum("w").alias("_n")).withColumn("_upto", F.sum("_n").over(order))
    middles = counts.withColumn("_rank", F.explode(F.expr("array_distinct(array((size + 1) div 2, size div 2 + 1))"))).where(
        "_rank <= _upto and _rank > _upto - _n").select(key, "_range", "_rank", (F.col("_upto") - F.col("_n")).alias("_before"))
    inside = Window.partitionBy(key, "_rank").orderBy(value)
    placed = ranged.join(middles, [key, "_range"]).withColumn("_at", F.col("_before") + F.sum("w").over(inside))
    found = placed.where("_at >= _rank").groupBy(key, "size", "_rank").agg(F.min(value).alias("_value"))
    return found.groupBy(key, "size").agg(F.min("_value").alias("lo"), F.max("_value").alias("hi"))


def cluster_medians(assigned: DataFrame) -> DataFrame:
    """Exact median of y per cluster, with multiplicity; an even size averages the middle two, truncated."""
    median = F.expr(f"cast((cast(lo as {EXACT}) + cast(hi as {EXACT})) div 2 as bigint)")
    return weighted_middle(assigned, "cluster_id", "y").select("cluster_id", F.col("size").cast("bigint").alias("size"), median.alias("median_score"))


def cluster_summary(assigned: DataFrame, vocab: DataFrame, spread: int,
                    name: str = "name", index: str = "lang_index") -> DataFrame:
    """(cluster_id, label, percent, size, median_score) per non-empty cluster, by median descending."""
    labels = cluster_sizes_and_labels(assigned, spread)
    medians = cluster_medians(assigned).drop("size")
    names = vocab.groupBy(F.col(index).cast("bigint").alias("lang_index")).agg(F.min(name).alias("label"))
    joined = labels.join(medians, "cluster_id").join(names, "lang_index", "left")
    return joined.select(
        "cluster_id",
        "label",
        F.expr("(n_label * 100) div size").cast("double").alias("percent"),
        "size",
        "median_score",
    ).orderBy(F.desc("median_score"), "cluster_id")
