"""Reusable Column expressions.

All of these are built-in Spark expressions, so they run in the JVM, take part in
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional minus sign, ASCII digits, nothing else.
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def space_tokens(text: Column) -> Column:
    """Split on single U+0020 spaces only; empty pieces are kept."""
    return F.split(text, " ")


def nonempty_space_tokens(text: Column) -> Column:
    """Space-split tokens with the empty pieces (double, leading, trailing spaces) removed."""
    return F.array_remove(F.split(text, " "), "")


def strict_long(field: Column) -> Column:
    """A field read as a 64-bit decimal integer, or null when it is anything else.

    Unlike a plain cast this rejects spaces, '+' signs and other characters, and
    ``try_cast`` turns values beyond 64 bits into null instead of failing.
    """
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def letters_only(text: Column) -> Column:
    """Lower-case, then delete every character outside a-z."""
    return F.regexp_replace(F.lower(text), "[^a-z]", "")


def char_ngrams(text: Column, n: int) -> Column:
    """Every overlapping window of ``n`` characters, as an array.

    A zero-width look-ahead lets one regex scan emit all windows; shorter strings
    give an empty array.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return F.regexp_extract_all(text, F.lit(f"(?=(.{{{n}}}))"), 1)


def code_points(text: Column) -> Column:
    """Every Unicode code point of a string, including spaces, tabs and newlines."""
    return F.regexp_extract_all(text, F.lit("(?s)(.)"), 1)


def hash_key(seed: int | str, *parts: Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<part1>:<part2>...'``.

    Ordering by this key gives a seeded pseudo-random order that depends only on
    the values, never on partitioning, so reruns pick the same rows.
    """
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts]))


def balanced_sum(columns: Sequence[Column], empty: float | int = 0.0) -> Column:
    """Sum columns as a balanced tree of ``+``.

    A left-deep chain of several hundred additions overflows the JVM stack during
    analysis; a balanced tree has logarithmic depth.  A null operand makes the
    sum null, as ``+`` does.  An empty list gives ``empty``.
    """
    terms = list(columns)
    if not terms:
        return F.lit(empty)
    while len(terms) > 1:
        paired = [terms[i] + terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]
