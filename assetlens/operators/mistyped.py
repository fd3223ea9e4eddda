"""Finding ids that are a typing slip away from a known person's id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.operators.identity import ATTRIBUTES, ID, KEY
from assetlens.session import materialize

ID_LENGTH = 18
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_SMALL, _CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def clean_id(key: Column) -> Column:
    """Full-width characters as ASCII, no blanks, tabs or line ends around it, ASCII letters as capitals."""
    narrow = F.trim(F.translate(key, _FULL_WIDTH, _ASCII), F.lit(" \t\n\r"))
    return F.translate(narrow, _SMALL, _CAPITAL)


def _cleaned(keys: DataFrame, key: str) -> DataFrame:
    """``stored`` and ``clean`` of the keys that can be compared: of full length and not one character repeated."""
    clean = keys.select(F.col(key).alias("stored"), clean_id(F.col(key)).alias("clean"))
    return clean.where((F.length("clean") == ID_LENGTH) & (F.col("clean") != F.repeat(F.substring("clean", 1, 1), ID_LENGTH)))


def _entries(text: str, swaps: bool = False) -> Column:
    """Hashes of the id, of the id without each of its characters and, if asked, with each two neighbours swapped.

    Every hash belongs to a place, so that ids meet only if they agree around the same one.
    """
    gaps = f"transform(sequence(1, {ID_LENGTH}), i -> xxhash64(i, overlay({text} PLACING '' FROM i FOR 1)))"
    swapped = f"transform(sequence(1, {ID_LENGTH - 1}), i -> xxhash64(0, overlay({text} PLACING reverse(substr({text}, i, 2)) FROM i)))"
    return F.expr(f"explode(array_distinct(concat(array(xxhash64(0, {text})), {gaps}{f', {swapped}' if swaps else ''})))")


def _slip(a: str, b: str) -> Column:
    """What tells two ids apart: ``form`` if nothing does, one ``character``, a ``swap`` of neighbours, or NULL."""
    differ = f"filter(sequence(1, {ID_LENGTH}), i -> substr({a}, i, 1) != substr({b}, i, 1))"
    return F.expr(
        f"CASE WHEN {a} = {b} THEN 'form' WHEN size({differ}) = 1 THEN 'character'"
        f" WHEN {b} = overlay({a} PLACING reverse(substr({a}, get({differ}, 0), 2)) FROM get({differ}, 0)) THEN 'swap' END"
    )


def similar_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of ``clean`` and ``meant`` ids that a ``slip`` tells apart.

    They are found by equality alone: ids that differ in one place are equal
    without it. Such a key is shared by as many ids as there are characters for
    the place, so no join key is common.

    The planner takes the many entries for as small as the ids that they come
    from and would send them to every task, so a sorted join is asked for.
    """
    entries = left.select("clean", _entries("clean", swaps=True).alias("entry"))
    pairs = entries.join(right.select("meant", _entries("meant").alias("entry")).hint("merge"), "entry")
    return pairs.withColumn("slip", _slip("clean", "meant")).where("slip is not null").select("clean", "meant", "slip").distinct()


def _values(rows: DataFrame, key: str, attrs: Sequence[str], name: str) -> DataFrame:
    """The different attribute values of each key, neither NULL nor ''."""
    cells = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attrs])
    return rows.select(F.col(key).alias(name), F.inline(cells)).where("value != ''").distinct()


def mistyped_ids(
    staging: DataFrame, master: DataFrame, key: str = KEY, attrs: Sequence[str] = ATTRIBUTES, id_col: str = ID
) -> DataFrame:
    """Staged keys unknown to the master beside the known keys that they were probably meant to be.

    Two keys match if they are equal once cleaned (``form``), differ in one
    character (``character``) or by two neighbours in the wrong order
    (``swap``), and their rows share a value in at least one attribute;
    ``agreeing`` is the number of attributes that do.
    """
    known = master.where(F.col(key).isNotNull())
    known_keys = known.select(key).distinct()
    unknown = staging.select(key).distinct().join(known_keys.hint("merge"), key, "left_anti")
    ours, theirs = materialize(_cleaned(unknown, key)), materialize(_cleaned(known_keys, key))
    pairs = materialize(similar_ids(ours.select("clean").distinct(), theirs.select(F.col("clean").alias("meant")).distinct()))
    pairs = pairs.join(ours.withColumnRenamed("stored", "staged_key").hint("merge"), "clean").join(
        theirs.select(F.col("stored").alias("master_key"), F.col("clean").alias("meant")).hint("merge"), "meant"
    )
    pairs = materialize(pairs.select("staged_key", "master_key", "slip"))
    # only rows of matched keys take part from here on
    mine = _values(staging.join(pairs.select(F.col("staged_key").alias(key)).distinct(), key, "left_semi"), key, attrs, "staged_key")
    matched = known.join(pairs.select(F.col("master_key").alias(key)).distinct(), key, "left_semi")
    shared = (
        pairs.join(mine, "staged_key").join(_values(matched, key, attrs, "master_key"), ["master_key", "attribute", "value"])
        .groupBy("staged_key", "master_key", "slip").agg(F.count_distinct("attribute").cast("int").alias("agreeing"))
    )
    ids = matched.groupBy(F.col(key).alias("master_key")).agg(F.min(F.col(id_col).cast("decimal(38,0)")).cast("string").alias(id_col))
    return shared.join(ids, "master_key").select(
        F.col("staged_key").alias(key), F.col("master_key").alias(f"master_{key}"), "slip", "agreeing", id_col
    )
