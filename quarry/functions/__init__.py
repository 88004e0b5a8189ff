"""Column-expression building blocks shared by the operators."""

from quarry.functions.exprs import (
    balanced_sum,
    char_ngrams,
    code_points,
    hash_key,
    letters_only,
    nonempty_space_tokens,
    space_tokens,
    strict_long,
)

__all__ = [
    "balanced_sum",
    "char_ngrams",
    "code_points",
    "hash_key",
    "letters_only",
    "nonempty_space_tokens",
    "space_tokens",
    "strict_long",
]
