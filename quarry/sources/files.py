"""Text files under a folder tree, found by a file-name glob.

Spark lists the files, in tasks where there are many folders.  It leaves out folders whose
names start with ``_`` or ``.``, so these are looked up first and searched as well; only
files whose own name starts with ``_`` or ``.`` are skipped.  Each file is
read whole by one task and split into numbered lines, which keeps (path, line_no)
exact however the cluster splits the work.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def glob_regex(glob: str) -> str:
    """A Java regex matching a whole file name against a glob (``*``, ``?``, ``[...]``)."""
    out, i = [], 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = glob.find("]", i + 1)
            if j == -1:
                out.append(r"\[")
            else:
                body = glob[i + 1 : j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c.isalnum() or c == "_":
            out.append(c)
        else:
            out.append("\\" + c)
        i += 1
    return r"(?s)\A" + "".join(out) + r"\z"


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def name_matches(path: Column, glob: str) -> Column:
    """True when the last path segment matches ``glob`` and does not start with '_' or '.'."""
    name = file_name(path)
    return name.rlike(glob_regex(glob)) & ~name.startswith("_") & ~name.startswith(".")


def matching_lines(lines: DataFrame, glob: str, path: str = "path") -> DataFrame:
    """Rows of a (path, line_no, value) table whose file name matches ``glob``."""
    return lines.where(name_matches(F.col(path), glob))


def hidden_folders(spark: SparkSession, root: str) -> tuple[str, list[str]]:
    """(qualified root, folders under it that Spark's own search leaves out)."""
    jvm = spark.sparkContext._jvm
    root_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(root_path).toString().rstrip("/")

    def any_match(pattern: str) -> bool:
        return len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)) or []) > 0

    patterns, level = [], qualified
    while any_match(f"{level}/*"):
        if any_match(f"{level}/{{_*,.*}}/*"):
            patterns.append(f"{level}/{{_*,.*}}")
        level += "/*"
    if not patterns:
        return qualified, []
    # Only the paths of the files are read here, not the files.
    inside = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(patterns)
    folder = F.regexp_extract("path", "^(.*)/", 1)
    found = [f for f, in inside.select(folder).distinct().collect()]
    above = {f[:end] for f in found for end in [i for i in range(len(qualified) + 1, len(f)) if f[i] == "/"] + [len(f)]}
    # Spark does search folders such as _day=1.
    return qualified, sorted(f for f in above if f != qualified and re.search(r"/(_[^/=]*|\.[^/]*)\Z", f))


def scan_text_glob(spark: SparkSession, root: str, glob: str = "*.txt") -> DataFrame:
    """(path relative to root, line_no, value) for every line of every matching file."""
    qualified, hidden = hidden_folders(spark, root)
    found = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", re.sub(r"([{}\\])", r"\\\1", glob)).text(
        [qualified, *hidden], wholetext=True)
    whole = found.select(F.col("_metadata.file_path").alias("file"), "value").where(name_matches(F.col("file"), glob))
    # A final newline ends the last line rather than starting an empty one.
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(F.col("value"))
    pieces = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n"))
    lines = whole.select("file", F.posexplode(pieces).alias("i", "value"))
    rel = F.expr(f"substring(file, {len(qualified) + 2})")
    return lines.select(rel.alias("path"), (F.col("i") + 1).cast("int").alias("line_no"), "value")
