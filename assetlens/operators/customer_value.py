"""An index of customer value from order frequency, spend and recency.

The entropy method weighs the criteria, as it does for data assets: a criterion
in which customers differ more says more about them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.session import materialize

CRITERIA = ("order_cnt", "spend", "recency")


def customer_criteria(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer the number of orders, their total price and the recency of the last one.

    ``recency`` counts days from the first order in the table to the customer's
    last. Missing prices count as 0, and customers without orders have zeros.
    """
    first = orders.agg(F.min(F.to_date("o_orderdate"))).first()[0]
    price = F.nanvl(F.coalesce(F.col("o_totalprice").cast("double"), F.lit(0.0)), F.lit(0.0))
    totals = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.sum(price).alias("spend"),
        F.datediff(F.max(F.to_date("o_orderdate")), F.lit(first).cast("date")).alias("recency"),
    )
    return customers.select("c_custkey").join(totals, "c_custkey", "left").fillna(0, list(CRITERIA))


def entropy_weights(plogp: Mapping[str, float | None], n: int) -> dict[str, float]:
    """The weight of each criterion from its sum of p ln p over ``n`` items.

    None marks a criterion in which all items are alike; it has no weight,
    unless that holds for all, which then weigh the same.
    """
    spread = {c: 0.0 if s is None else 1 + s / math.log(n) for c, s in plogp.items()}
    total = sum(spread.values())
    return {c: v / total if total else 1 / len(spread) for c, v in spread.items()}


def customer_value_index(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``c_custkey``, the three criteria and ``score``, their weighted sum on a scale from 0 to 1.

    Each criterion is scaled between its least and greatest value, and to 0.5
    if all customers are alike. Two aggregates of one row fit scale and weights.
    """
    found = materialize(customer_criteria(customers, orders))
    ends = found.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.struct(F.min(c).cast("double").alias("low"), F.max(c).cast("double").alias("high")).alias(c) for c in CRITERIA],
    ).first()
    scaled = {}
    for c in CRITERIA:
        low, high = ends[c]
        scaled[c] = F.lit(0.5) if low == high else (F.col(c) - F.lit(low)) / F.lit(high - low)
    # with p = s / S, the sum of p ln p is (sum of s ln s) / S - ln S
    log = lambda s: F.sum(F.when(s > 0, s * F.ln(s)).otherwise(0.0))
    fitted = found.agg(*[(log(s) / F.sum(s) - F.ln(F.sum(s))).alias(c) for c, s in scaled.items()]).first() if ends["n"] else {}
    alike = {c for c in CRITERIA if ends[c]["low"] == ends[c]["high"]}
    weights = entropy_weights({c: None if c in alike else fitted[c] for c in CRITERIA}, ends["n"])
    score = sum((scaled[c] * F.lit(weights[c]) for c in CRITERIA), F.lit(0.0))
    return found.withColumn("score", score)
