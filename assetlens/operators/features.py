"""Feature operators: binning, bin-mean smoothing, min-max scaling and entropy.

All are column expressions plus, where a statistic of the whole column is
needed, one aggregate: the bin means are a table of at most
``len(splits) + 1`` rows (broadcast by construction), and the min-max bounds
are fitted like Spark ML's ``MinMaxScaler.fit``, as one aggregate row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.operators.profile import quoted


def bin_index(value: Column, splits: Sequence[float]) -> Column:
    """0-based bin of ``value`` among ``splits`` padded with -inf and +inf, as a DOUBLE.

    Bins are ``[s_k, s_k+1)``; +inf falls in the last bin. NULL stays NULL
    and NaN fails the job, as Spark ML's ``Bucketizer`` does.
    """
    bounds = sorted(float(s) for s in splits)
    if len(set(bounds)) != len(bounds):
        raise ValueError("splits must be strictly increasing")
    v = value.cast("double")
    index = sum((F.when(v >= F.lit(s), F.lit(1)).otherwise(F.lit(0)) for s in bounds), F.lit(0))
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(v), F.raise_error(F.lit("NaN value cannot be put in a bin")).cast("double"))
        .otherwise(index.cast("double"))
    )


def bucketize(df: DataFrame, col: str, splits: Sequence[float], out: str | None = None) -> DataFrame:
    """Replace ``col`` (or add ``out``) with its bin index."""
    return df.withColumn(out or col, bin_index(quoted(col), splits))


def smooth_by_bin_mean(df: DataFrame, col: str, splits: Sequence[float], out: str | None = None) -> DataFrame:
    """Replace each value of ``col`` by the mean of the non-NULL values in its bin.

    The per-bin means are one small aggregate (one row per bin) joined back
    by broadcast; NULL stays NULL. The column's sum is unchanged up to
    rounding.
    """
    binned = df.withColumn("_bin", bin_index(quoted(col), splits))
    means = binned.where(F.col("_bin").isNotNull()).groupBy("_bin").agg(
        F.avg(quoted(col).cast("double")).alias("_bin_mean")
    )
    joined = binned.join(F.broadcast(means), "_bin", "left")
    return joined.withColumn(out or col, F.col("_bin_mean")).drop("_bin", "_bin_mean")


def min_max_scale(df: DataFrame, cols: Sequence[str], out: str = "norm_features") -> DataFrame:
    """Keep the input columns and add ``out``: each column scaled to [0, 1], as an array of doubles.

    Bounds are the min and max over non-NULL, non-NaN values; a constant
    column scales to 0.5. A NULL input gives a NULL element and NaN stays NaN.
    The bounds are fitted with one aggregate whose single row is read back,
    as a fitted scaler model would be.
    """
    def finite(c: str) -> Column:
        v = quoted(c).cast("double")
        return F.when(~F.isnan(v), v)

    bounds = df.agg(
        *[F.min(finite(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(finite(c)).alias(f"hi{i}") for i, c in enumerate(cols)],
    ).first()
    elements = []
    for i, c in enumerate(cols):
        lo, hi = bounds[f"lo{i}"], bounds[f"hi{i}"]
        v = quoted(c).cast("double")
        if lo is None:
            scaled = v  # every value is NULL or NaN, and stays so
        elif hi == lo:
            scaled = F.when(F.isnan(v), v).when(v.isNotNull(), F.lit(0.5))
        else:
            scaled = (v - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
        elements.append(scaled.cast("double"))
    return df.withColumn(out, F.array(*elements))


def _entropy_bits(counts: Column, total: Column) -> Column:
    """-sum (c/N) log2 (c/N) = log2 N - sum(c log2 c) / N, clamped at 0 against rounding."""
    return F.greatest(F.lit(0.0), F.log2(total.cast("double")) - counts / total.cast("double"))


def class_entropy(
    df: DataFrame, label: str, by: Sequence[str] = (), count_col: str | None = None
) -> DataFrame:
    """Per group: rows ``n``, distinct classes and the Shannon entropy of the classes in bits.

    NULL is a class (and a group) of its own. Class counts are aggregated
    first (combined inside each task), then each group's counts are summed.
    With ``count_col`` the input is already counted: each row adds that many
    members to its class; a class whose count is 0 is not counted, and a
    group whose total is 0 has entropy 0.
    """
    members = F.count(F.lit(1)) if count_col is None else F.sum(quoted(count_col))
    counts = df.groupBy(*by, label).agg(members.cast("long").alias("_c"))
    c = F.col("_c").cast("double")
    per_group = counts.groupBy(*by).agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n"),
        F.count(F.when(F.col("_c") > 0, F.lit(1))).cast("long").alias("classes"),
        F.sum(F.when(c > 0, c * F.log2(c))).alias("_clogc"),
    )
    return per_group.select(
        *by,
        "n",
        "classes",
        F.when(F.col("classes") <= 1, F.lit(0.0))
        .otherwise(_entropy_bits(F.col("_clogc"), F.col("n")))
        .alias("entropy"),
    )


def column_value_entropy(df: DataFrame) -> DataFrame:
    """Per column: distinct non-NULL values, NULL cells and value entropy in bits (NULL a value).

    Cells are unpivoted to ``(column, value)`` and counted per value, so the
    work is one aggregate whatever the number of columns; values are compared
    as text.
    """
    cells = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), quoted(f.name).cast("string").alias("value"))
            for f in df.schema.fields
        ]
    )
    counts = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c").cast("double")
    per_column = counts.groupBy("column_name").agg(
        F.count("value").cast("long").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_c"))), F.lit(0)).cast("long").alias("null_rows"),
        F.sum("_c").alias("_n"),
        F.count(F.lit(1)).alias("_groups"),
        F.sum(c * F.log2(c)).alias("_clogc"),
    )
    return per_column.select(
        "column_name",
        "distinct_values",
        "null_rows",
        F.when(F.col("_groups") <= 1, F.lit(0.0))
        .otherwise(_entropy_bits(F.col("_clogc"), F.col("_n")))
        .alias("entropy_bits"),
    )
