"""Streams over landing folders: late lines, stops and restarts."""

from __future__ import annotations

import datetime as dt
import time
from pathlib import Path

from quarry.operators import clustering as K
from quarry.operators import posts
from quarry.plans.clusters import Settings
from quarry.sources.postings import current_postings
from quarry.sources.storage import reliable_checkpoint, run_folder
from quarry.streaming import clusters

LINES = "line_id bigint, file_name string, landed_at timestamp, value string"
START = dt.datetime(2024, 3, 1)


def land(spark, folder: str, rows: list[tuple[int, float, str]]) -> None:
    """Add one file of (line_id, hours after the start, line)."""
    made = [(i, "f", START + dt.timedelta(hours=h), line) for i, h, line in rows]
    spark.createDataFrame(made, LINES).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.01)


def test_cluster_report_goes_on_from_its_last_centres(spark):
    languages = spark.createDataFrame([(0, "Java"), (1, "PHP")], "lang_index int, name string")
    folder, out, settings = run_folder(spark, "landing"), run_folder(spark, "report"), Settings(k=4)

    def feed(first: int, count: int) -> list[tuple[int, float, str]]:
        return [row for i in range(first, first + count) for row in (
            (2 * i, i, f"1,{2 * i},,,0,{'Java' if i % 3 else 'PHP'}"), (2 * i + 1, i, f"2,{2 * i + 1},,{2 * i},{i * i * 37 % 1000}"))]

    land(spark, folder, feed(1, 40))
    first = clusters.stream_cluster_report(spark, folder, languages, out, settings).collect()
    land(spark, folder, feed(41, 30))
    land(spark, folder, feed(71, 5))
    last = clusters.stream_cluster_report(spark, folder, languages, out, settings, bytes_per_trigger=1).collect()
    assert len(first) == len(last) == 4

    lines = spark.createDataFrame([(i, "f", START + dt.timedelta(hours=h), line) for i, h, line in feed(1, 75)], LINES)
    vectors = posts.encode_vectors(posts.question_high_scores(current_postings(lines)), languages)
    points = reliable_checkpoint(posts.distinct_points(vectors))
    # Batch by batch from the first report's centres.
    centres = [K.Centre(r["cluster_id"], r["x"], r["y"]) for r in first]
    before = posts.question_high_scores(current_postings(lines.where("line_id < 142")))
    middle = K.kmeans(reliable_checkpoint(posts.distinct_points(posts.encode_vectors(before, languages))), centres)
    run = K.kmeans(points, middle.centres)
    assert [(r["x"], r["y"], r["old_x"], r["old_y"], r["iterations"]) for r in last] == [
        (c.x, c.y, b.x, b.y, run.iterations) for b, c in zip(run.before, run.centres)]
    assert sum(r["size"] for r in last) == vectors.count() == 75
    again = clusters.stream_cluster_report(spark, folder, languages, out, settings).collect()
    assert again == last


def files_of(folder: str) -> dict[str, float]:
    root = Path(folder.removeprefix("file:")) / "versions"
    return {str(p): p.stat().st_mtime_ns for p in root.rglob("*.parquet")}
