"""Validation of 18-character national id numbers (GB 11643 check character)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the first 17 digits, and the check character for each value of
# the weighted sum modulo 11.
ID_WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2)
CHECK_CHARACTERS = "10X98765432"
ID_FORMAT = r"^[0-9]{17}[0-9X]\z"

INVALID_REASONS = ("null", "empty", "format", "placeholder", "check")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expected_check_character(key: Column | str) -> Column:
    """Check character the first 17 digits call for (meaningful when they are digits)."""
    k = _col(key)
    weights = F.array(*[F.lit(w) for w in ID_WEIGHTS])
    total = F.aggregate(
        F.sequence(F.lit(1), F.lit(17)),
        F.lit(0),
        lambda acc, i: acc
        + k.substr(i, F.lit(1)).cast("int") * F.element_at(weights, i),
    )
    return F.lit(CHECK_CHARACTERS).substr(F.pmod(total, F.lit(11)) + 1, F.lit(1))


def id_key_problem(key: Column | str) -> Column:
    """First reason a key cannot identify a person, or NULL for a valid key.

    In order: ``null``; ``empty`` for ''; ``format`` unless it is 17 ASCII
    digits and a digit or upper-case ``X`` (so blanks, lower-case ``x`` and
    full-width digits fail here); ``placeholder`` when all 17 digits are equal;
    ``check`` when the last character is not the one the digits call for.
    """
    k = _col(key)
    well_formed = (F.length(k) == 18) & k.rlike(ID_FORMAT)
    placeholder = F.substring(k, 1, 17) == F.repeat(F.substring(k, 1, 1), 17)
    return (
        F.when(k.isNull(), F.lit("null"))
        .when(k == "", F.lit("empty"))
        .when(~well_formed, F.lit("format"))
        .when(placeholder, F.lit("placeholder"))
        .when(F.substring(k, 18, 1) != expected_check_character(k), F.lit("check"))
    )
