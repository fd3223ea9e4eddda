"""Settling contradictory attributes by how reliable the delivering sources prove to be.

A source is as trustworthy as its claims are supported, and a claim is as well
supported as its sources are trustworthy; a fixed number of rounds settles
both. How much support a value gets depends only on which sources claim it and
its rivals, never on the value. People whose sources agree and differ in the
same way are therefore counted together once, and the rounds run over these few
patterns instead of over all claims.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.operators.identity import ATTRIBUTES, KEY
from assetlens.session import materialize

ROUNDS = 20
#: Supports closer than this to the best one tie with it.
TIE = 1e-9


def claim_groups(staging: DataFrame, key: str = KEY, attrs: Sequence[str] = ATTRIBUTES, source: str = "src_system") -> DataFrame:
    """A row per person and attribute with ``rivals``: the sets of sources that claim a value of it.

    Each set has the number of values that exactly these sources claim and the
    greatest of them, so the array stays short even for a key with millions of
    values. NULL and '' claim nothing; keys without two different characters
    and rows without a source are left out.
    """
    usable = F.col(key).rlike(r"(?s)\A(.).*(?!\1).") & F.col(source).isNotNull()
    claims = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attrs])
    values = (
        staging.where(usable).select(key, F.col(source).alias("source"), F.inline(claims)).where("value != ''")
        .groupBy(key, "attribute", "value").agg(F.sort_array(F.collect_set("source")).alias("sources"))
    )
    sets = values.groupBy(key, "attribute", "sources").agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("value"))
    return sets.groupBy(key, "attribute").agg(F.sort_array(F.collect_list(F.struct("sources", "n", "value"))).alias("rivals"))


def _supports(trust: dict[str, float]) -> Column:
    """``rivals`` with the support that each of their values has under ``trust``."""
    of = F.map_from_arrays(F.lit(list(trust)), F.lit(list(trust.values())))
    weight = lambda r: F.aggregate(r["sources"], F.lit(0.0), lambda total, s: total + of[s])
    total = F.aggregate("rivals", F.lit(0.0), lambda total, r: total + r["n"] * weight(r))
    return F.transform("rivals", lambda r: r.withField("support", weight(r) / total))


def source_trust(groups: DataFrame, rounds: int = ROUNDS) -> dict[str, float]:
    """The trust of each source after ``rounds`` rounds that begin with 1 for all.

    One number for each delivering source comes to the driver in a round.
    """
    patterns = materialize(
        groups.groupBy(F.transform("rivals", lambda r: F.struct(r["sources"].alias("sources"), r["n"].alias("n"))).alias("rivals"))
        .agg(F.count(F.lit(1)).alias("times"))
    )
    trust = {r[0]: 1.0 for r in patterns.select(F.explode(F.flatten("rivals.sources"))).distinct().collect()}
    for _ in range(rounds if trust else 0):
        shares = patterns.select("times", F.inline(_supports(trust))).select(
            F.explode("sources").alias("source"), (F.col("times") * F.col("n")).alias("claims"), "support"
        )
        means = shares.groupBy("source").agg(F.sum(F.col("claims") * F.col("support")) / F.sum("claims"))
        trust = {r[0]: r[1] for r in means.collect()}
    return trust


def trusted_attributes(groups: DataFrame, trust: dict[str, float], key: str = KEY) -> DataFrame:
    """The best supported value of each person's attribute; the greatest one of those that tie."""
    if not trust:
        return groups.selectExpr(key, "attribute", "'' as value", "0D as support", "0L as sources").limit(0)
    rated = groups.select(key, "attribute", _supports(trust).alias("rated"))
    most = F.array_max(F.transform("rated", lambda r: r["support"]))
    tied = F.filter("rated", lambda r: r["support"] > most - TIE)
    best = F.array_max(F.transform(tied, lambda r: F.struct(r["value"].alias("value"), r["support"].alias("support"), F.size(r["sources"]).cast("long").alias("sources"))))
    return rated.select(key, "attribute", best.alias("best")).select(key, "attribute", "best.*")
