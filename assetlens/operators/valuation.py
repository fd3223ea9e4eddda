"""Asset values by the entropy weight method.

For criterion ``j`` over the ``n`` rows of a group (a project on a day),
``p_ij = x_ij / S_j`` and ``e_j = -sum_i p_ij ln p_ij / ln n``. Because
``sum p ln p = (sum x ln x) / S - ln S``, every entropy follows from three
sums per group (``n``, ``S_j`` and ``sum x ln x``), so the weights are fitted
with one grouped aggregate: partial sums are combined inside each task, and a
project holding a third of all tables never lands in one task. The few
per-group weight rows are then joined back to the scored rows; adaptive
execution broadcasts that side once it has measured it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Criteria of the value model, in the order the weights are reported.
CRITERIA = ("null_score", "stab_score", "uniq_score")
# Factors of the basic value on the weighted criteria (null, stab, uniq).
BASIC_FACTORS = (0.2, 0.4, 0.4)
# Below this distance of sum(e) from m the weights are taken as equal.
EQUAL_WEIGHT_TOLERANCE = 1e-12
TOP_ASSETS = 10

VALUE_COLUMNS = ["project_name", "table_name", "bvi_score", "ivi_score", "cvi_score", "statis_date"]


def _x(c: str) -> Column:
    """Criterion value; NULL and NaN count as 0."""
    v = F.col(c).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def _x_ln_x(c: str) -> Column:
    x = _x(c)
    return F.when(x > 0, x * F.log(x)).otherwise(F.lit(0.0))


def criterion_sums(df: DataFrame, group: Sequence[str], criteria: Sequence[str] = CRITERIA) -> DataFrame:
    """Per group: ``n`` and, per criterion, ``S_<c>`` and ``L_<c>`` (sum of x ln x)."""
    aggs = [F.count(F.lit(1)).cast("long").alias("n")]
    for c in criteria:
        aggs.append(F.sum(_x(c)).alias(f"S_{c}"))
        aggs.append(F.sum(_x_ln_x(c)).alias(f"L_{c}"))
    return df.groupBy(*group).agg(*aggs)


def _entropy(c: str, denominator: str, first: str) -> Column:
    n = F.col("n").cast("double")
    if denominator == "own":
        s = F.col(f"S_{c}")
        plogp = F.col(f"L_{c}") / s - F.log(s)
        defined = s > 0
    elif denominator == "first":
        s0 = F.col(f"S_{first}")
        plogp = F.col(f"L_{c}") / s0 - F.log(s0) * F.col(f"S_{c}") / s0
        defined = s0 > 0
    else:
        raise ValueError("denominator must be 'own' or 'first'")
    entropy = -plogp / F.log(n)
    if denominator == "own":
        # shares of one total: rounding alone can lead out of [0, 1]
        entropy = F.greatest(F.lit(0.0), F.least(F.lit(1.0), entropy))
    return F.when(defined & (n > 1), entropy).otherwise(F.lit(1.0))


def entropies(
    sums: DataFrame, criteria: Sequence[str] = CRITERIA, denominator: str = "own"
) -> DataFrame:
    """Add ``e_<c>``: normalised entropy, 1 for a zero sum or a single row.

    ``denominator="own"`` divides each criterion by its own sum;
    ``"first"`` divides all of them by the first criterion's sum, the
    historical mode, where entropies can be negative.
    """
    out = sums
    for c in criteria:
        out = out.withColumn(f"e_{c}", _entropy(c, denominator, criteria[0]))
    return out


def weights(
    sums: DataFrame, criteria: Sequence[str] = CRITERIA, denominator: str = "own"
) -> DataFrame:
    """Add ``w_<c> = (1 - e_c) / (m - sum e)``; equal weights for one row or a degenerate sum."""
    ent = entropies(sums, criteria, denominator)
    m = float(len(criteria))
    gap = F.lit(m) - sum((F.col(f"e_{c}") for c in criteria), F.lit(0.0))
    equal = (F.col("n") <= 1) | (F.abs(gap) < F.lit(EQUAL_WEIGHT_TOLERANCE))
    out = ent
    for c in criteria:
        out = out.withColumn(
            f"w_{c}", F.when(equal, F.lit(1.0 / m)).otherwise((F.lit(1.0) - F.col(f"e_{c}")) / gap)
        )
    return out


def asset_values(
    quality: DataFrame,
    group: Sequence[str] = ("project_name", "statis_date"),
    denominator: str = "own",
    keep: Sequence[str] = (),
    criteria: Sequence[str] = CRITERIA,
    basic_factors: Sequence[float] = BASIC_FACTORS,
) -> DataFrame:
    """Value scores of every quality row, weights fitted per ``group``.

    ``ivi_score = sum w x``; ``bvi_score`` weighs the weighted criteria by
    ``basic_factors`` (0.2, 0.4 and 0.4) without renormalising;
    ``cvi_score`` equals ``ivi_score``. ``keep`` names extra quality columns
    to carry along. ``criteria`` may name other non-negative columns, for
    example a completeness column ``1 - null_score`` added by the caller.
    """
    if len(basic_factors) != len(criteria):
        raise ValueError("one basic factor per criterion")
    fitted = weights(criterion_sums(quality, group, criteria), criteria, denominator).select(
        *group, *[f"w_{c}" for c in criteria]
    )
    rows = quality.join(fitted, list(group))
    ivi = sum((F.col(f"w_{c}") * _x(c) for c in criteria), F.lit(0.0))
    bvi = sum(
        (F.lit(f) * F.col(f"w_{c}") * _x(c) for f, c in zip(basic_factors, criteria)), F.lit(0.0)
    )
    return rows.select(
        "project_name",
        "table_name",
        bvi.alias("bvi_score"),
        ivi.alias("ivi_score"),
        ivi.alias("cvi_score"),
        "statis_date",
        *keep,
    )


def _share_name(c: str) -> str:
    """``null_score`` -> ``p_null``: the share column of a criterion."""
    return "p_" + (c[: -len("_score")] if c.endswith("_score") else c)


def criterion_shares(
    quality: DataFrame,
    group: Sequence[str] = ("project_name",),
    criteria: Sequence[str] = CRITERIA,
    denominator: str = "own",
) -> DataFrame:
    """Each row's share of its group's total per criterion; NULL when the total is 0.

    ``denominator="first"`` divides every criterion by the first one's total,
    the historical mode.
    """
    if denominator not in ("own", "first"):
        raise ValueError("denominator must be 'own' or 'first'")
    sums = criterion_sums(quality, group, criteria).select(*group, *[f"S_{c}" for c in criteria])
    rows = quality.join(sums, list(group))

    def total(c: str) -> Column:
        return F.col(f"S_{c}") if denominator == "own" else F.col(f"S_{criteria[0]}")

    return rows.select(
        "project_name",
        "table_name",
        *[F.try_divide(_x(c), total(c)).alias(_share_name(c)) for c in criteria],
    )


def _long(fitted: DataFrame, group: Sequence[str], criteria: Sequence[str], prefix: str, name: str) -> DataFrame:
    cells = F.array(
        *[F.struct(F.lit(c).alias("criterion"), F.col(f"{prefix}_{c}").alias(name)) for c in criteria]
    )
    return fitted.select(*group, F.inline(cells))


def criterion_entropy(
    quality: DataFrame,
    group: Sequence[str] = ("project_name",),
    denominator: str = "own",
    criteria: Sequence[str] = CRITERIA,
) -> DataFrame:
    """One row per group and criterion with its normalised entropy."""
    fitted = entropies(criterion_sums(quality, group, criteria), criteria, denominator)
    return _long(fitted, group, criteria, "e", "entropy")


def entropy_weights(
    quality: DataFrame,
    group: Sequence[str] = ("project_name",),
    denominator: str = "own",
    criteria: Sequence[str] = CRITERIA,
) -> DataFrame:
    """One row per group and criterion with its entropy weight."""
    fitted = weights(criterion_sums(quality, group, criteria), criteria, denominator)
    return _long(fitted, group, criteria, "w", "weight")


def top_value_assets(values: DataFrame, k: int = TOP_ASSETS) -> DataFrame:
    """The ``k`` highest ``ivi_score`` tables per project, ties by table name.

    A row-number filter over a window lets Spark keep only the leading ``k``
    rows of each project inside every task before the shuffle.
    """
    order = Window.partitionBy("project_name").orderBy(F.col("ivi_score").desc(), F.col("table_name").asc())
    return (
        values.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("project_name", F.col("rank").cast("int").alias("rank"), "table_name", "ivi_score", "bvi_score")
    )


def project_quality_summary(scored: DataFrame) -> DataFrame:
    """Per project and day: scored tables and the mean of each score.

    ``scored`` holds value rows carrying the four quality scores.
    """
    return scored.groupBy("project_name", "statis_date").agg(
        F.count(F.lit(1)).cast("long").alias("tables"),
        F.avg("null_score").alias("avg_null_score"),
        F.avg("uniq_score").alias("avg_uniq_score"),
        F.avg("stab_score").alias("avg_stab_score"),
        F.avg("time_score").alias("avg_time_score"),
        F.avg("ivi_score").alias("avg_ivi_score"),
    )
