"""Person master upkeep: one surrogate id per national id number.

Keys match by exact string equality (case, blanks and full-width digits
matter; '' is an ordinary key). A staging extract is first reduced to one
row per non-NULL key, each attribute taking its greatest non-NULL value.
Known people are updated in place and keep their ids; new keys, then every
NULL-key row, get ids after the master's largest.

Ids are assigned without a global ``row_number`` (which runs in one task):
the new rows are range-partitioned on the id order and checkpointed, each
partition's size is counted, and each row's rank is its partition's offset
plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetlens.functions.idcard import id_key_problem
from assetlens.session import materialize

KEY = "jmsfzh"
ID = "oneid"
# Mobile number, former mobile number, name, former name, passport number,
# health card number, health record number.
ATTRIBUTES = ("sjhm", "cysjhm", "xm", "cyxm", "hzhm", "jkkh", "jkdabh")
MASTER_COLUMNS = (KEY, *ATTRIBUTES, ID)


def stage_entities(staging: DataFrame, key: str = KEY, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per non-NULL key; each attribute its greatest non-NULL value.

    Repeated deliveries of a person collapse inside each task before the
    shuffle, so a key delivered very often (such as a placeholder) stays cheap.
    """
    return (
        staging.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.max(a).alias(a) for a in attrs])
    )


def merge_known_entities(
    staged: DataFrame,
    master: DataFrame,
    key: str = KEY,
    attrs: Sequence[str] = ATTRIBUTES,
    id_col: str = ID,
) -> DataFrame:
    """Master rows whose key is staged, updated: the staged value unless it is NULL.

    '' overwrites. The id is kept. A key with two master rows gives two rows.
    """
    s = staged.select(key, *[F.col(a).alias(f"_new_{a}") for a in attrs])
    joined = master.where(F.col(key).isNotNull()).join(s, key)
    return joined.select(
        key, *[F.coalesce(F.col(f"_new_{a}"), F.col(a)).alias(a) for a in attrs], id_col
    )


def new_entities(
    staged: DataFrame,
    staging: DataFrame,
    master: DataFrame,
    key: str = KEY,
    attrs: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Staged keys the master lacks, then every staging row with a NULL key (not deduplicated).

    The master's keys are deduplicated (inside each task first) before the
    anti-join, so a key repeated many times in the master adds no skew.
    """
    known = master.where(F.col(key).isNotNull()).select(key).distinct()
    fresh = staged.join(known, key, "left_anti").select(key, *attrs)
    nameless = staging.where(F.col(key).isNull()).select(key, *attrs)
    return fresh.unionByName(nameless)


def largest_id(master: DataFrame, id_col: str = ID) -> int:
    """The master's largest id compared as a number, 0 for an empty master."""
    value = master.agg(F.max(F.col(id_col).try_cast("decimal(38,0)")).alias("m")).first()["m"]
    return int(value) if value is not None else 0


def id_order(key: str = KEY, attrs: Sequence[str] = ATTRIBUTES) -> list[Column]:
    """Non-NULL keys ascending by code point, then NULL-key rows by their attributes, NULL last."""
    return [F.col(key).isNull().asc(), F.col(key).asc(), *[F.col(a).asc_nulls_last() for a in attrs]]


def _numbered(
    df: DataFrame, order: Sequence[Column], start_after: int, id_col: str, flag: Column
) -> tuple[DataFrame, int, int]:
    """Rows numbered in ``order`` after ``start_after``, with how many rows and how many flagged."""
    # Identical rows may take their consecutive ids in any order, so a unique
    # tie-breaker lets range partitioning split a large group of identical
    # rows across tasks; the checkpoint then fixes the order once. No range
    # count is given, so adaptive execution may merge neighbouring small
    # ranges, which keeps them in order.
    full_order = [*order, F.col("_tie").asc()]
    ranged = materialize(
        df.withColumn("_flag", flag)
        .withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*full_order)
        .sortWithinPartitions(*full_order)
    )
    placed = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    # One short row per partition comes back to the driver: its size and how
    # many of its rows are flagged.
    sizes = {
        r["_part"]: (r["_size"], r["_flagged"])
        for r in placed.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_size"), F.count(F.when(F.col("_flag"), F.lit(1))).alias("_flagged"))
        .collect()
    }
    width = max(sizes, default=-1) + 1
    offsets, running = [], 0
    for part in range(width):
        offsets.append(running)
        running += sizes.get(part, (0, 0))[0]
    flagged = sum(f for _, f in sizes.values())
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part") + 1) if offsets else F.lit(0)
    rank = offset + F.col("_pos") + F.lit(1)
    numbered = placed.withColumn(
        id_col, (F.lit(str(start_after)).cast("decimal(38,0)") + rank).cast("decimal(38,0)").cast("string")
    ).drop("_part", "_pos", "_flag", "_tie")
    return numbered, running, flagged


def number_rows(df: DataFrame, order: Sequence[Column], start_after: int, id_col: str = ID) -> DataFrame:
    """Add ``id_col`` = ``start_after`` + 1-based rank in ``order``, as a decimal string.

    The rows are range-partitioned on ``order`` and checkpointed once, so
    the partition bounds (which come from sampling) and the order inside each
    partition are fixed before positions are read; a retried task then
    recomputes the same ids. Each partition's offset is the size of the
    partitions before it, looked up from a literal array of one entry per
    partition.
    """
    return _numbered(df, order, start_after, id_col, F.lit(False))[0]


def assign_ids(
    new_rows: DataFrame,
    start_after: int,
    key: str = KEY,
    attrs: Sequence[str] = ATTRIBUTES,
    id_col: str = ID,
) -> DataFrame:
    """Give new rows ids ``start_after + 1, ...`` in :func:`id_order`."""
    return number_rows(new_rows, id_order(key, attrs), start_after, id_col).select(key, *attrs, id_col)


def assign_ids_counted(
    new_rows: DataFrame,
    start_after: int,
    key: str = KEY,
    attrs: Sequence[str] = ATTRIBUTES,
    id_col: str = ID,
) -> tuple[DataFrame, int, int]:
    """:func:`assign_ids`, also returning how many ids were given and how many to non-NULL keys."""
    numbered, total, keyed = _numbered(new_rows, id_order(key, attrs), start_after, id_col, F.col(key).isNotNull())
    return numbered.select(key, *attrs, id_col), total, keyed


def id_bounds(master: DataFrame, key: str = KEY, id_col: str = ID) -> tuple[int, int]:
    """Largest id of all rows and of rows with a key, compared as numbers (0 when none)."""
    number = F.col(id_col).try_cast("decimal(38,0)")
    row = master.agg(
        F.max(number).alias("all"), F.max(F.when(F.col(key).isNotNull(), number)).alias("keyed")
    ).first()
    return int(row["all"] or 0), int(row["keyed"] or 0)


def _joined_people(
    staging: DataFrame, master: DataFrame, keep_absent: bool, key: str, attrs: Sequence[str], id_col: str
) -> tuple[DataFrame, DataFrame]:
    """People in need of an id, and master rows with their new values and old ids.

    Staging is aggregated once and the master joined once; the stored result
    is then split, since the ids of new people depend on how many there are.
    """
    staged = stage_entities(staging, key, attrs)
    staged = staged.select(F.col(key).alias("_staged"), *[F.col(a).alias(f"_new_{a}") for a in attrs])
    keyed = master.where(F.col(key).isNotNull())
    joined = keyed.join(staged, keyed[key] == staged["_staged"], "full" if keep_absent else "right")
    people = materialize(
        joined.select(
            F.coalesce(keyed[key], "_staged").alias(key),
            *[F.coalesce(F.col(f"_new_{a}"), keyed[a]).alias(a) for a in attrs],
            keyed[id_col],
            keyed[key].isNull().alias("_unknown"),
        )
    )
    nameless = staging.where(F.col(key).isNull()).select(key, *attrs)
    fresh = people.where("_unknown").select(key, *attrs).unionByName(nameless)
    return fresh, people.where("not _unknown").select(key, *attrs, id_col)


def refresh_step(
    staging: DataFrame,
    master: DataFrame,
    bounds: tuple[int, int],
    key: str = KEY,
    attrs: Sequence[str] = ATTRIBUTES,
    id_col: str = ID,
) -> tuple[DataFrame, tuple[int, int]]:
    """One partial refresh (absent people kept) given the master's id bounds; returns the next bounds.

    ``bounds`` are the master's largest id over all rows and over rows with
    a key. New ids run up from the first bound, those of new keys first, and
    the next master holds the new rows plus every keyed row of this one, so
    its bounds follow from the two counts without scanning it: over all rows,
    the last id given, or the keyed bound when none was given; over keyed
    rows, the last id given to a new key, or the keyed bound.
    """
    top, keyed_top = bounds
    fresh, known = _joined_people(staging, master, True, key, attrs, id_col)
    fresh, given, keyed = assign_ids_counted(fresh, top, key, attrs, id_col)
    next_bounds = (top + given if given else keyed_top, top + keyed if keyed else keyed_top)
    return fresh.unionByName(known), next_bounds


def refresh_identities(
    staging: DataFrame,
    master: DataFrame,
    keep_absent: bool = False,
    key: str = KEY,
    attrs: Sequence[str] = ATTRIBUTES,
    id_col: str = ID,
    start_after: int | None = None,
) -> DataFrame:
    """The next master: new people with new ids, then known people updated.

    Master rows whose key is NULL are dropped. Master rows whose key is not
    staged are dropped for a full extract and carried over unchanged with
    ``keep_absent=True`` (a partial extract). ``start_after`` overrides the
    largest id (to keep retired ids from returning).
    """
    fresh, known = _joined_people(staging, master, keep_absent, key, attrs, id_col)
    first = largest_id(master, id_col) if start_after is None else start_after
    return assign_ids(fresh, first, key, attrs, id_col).unionByName(known)


def _unpivot(df: DataFrame, keep: Sequence[str], attrs: Sequence[str], value: str = "value") -> DataFrame:
    cells = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias(value)) for a in attrs])
    return df.select(*keep, F.inline(cells))


def identity_change_audit(
    staging: DataFrame, master: DataFrame, key: str = KEY, attrs: Sequence[str] = ATTRIBUTES, id_col: str = ID
) -> DataFrame:
    """Per known master row and changed attribute: old (master) and new (merged) values.

    NULL differs from every value.
    """
    staged = stage_entities(staging, key, attrs).select(key, *[F.col(a).alias(f"_new_{a}") for a in attrs])
    joined = master.where(F.col(key).isNotNull()).join(staged, key)
    cells = F.array(
        *[
            F.struct(
                F.lit(a).alias("attribute"),
                F.col(a).alias("old_value"),
                F.coalesce(F.col(f"_new_{a}"), F.col(a)).alias("new_value"),
            )
            for a in attrs
        ]
    )
    return (
        joined.select(key, id_col, F.inline(cells))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(key, id_col, "attribute", "old_value", "new_value")
    )


def identity_attribute_conflicts(staging: DataFrame, key: str = KEY, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Per key and attribute with two or more distinct non-NULL staged values: the count and the kept value."""
    cells = _unpivot(staging.where(F.col(key).isNotNull()), [key], attrs).where(F.col("value").isNotNull())
    return (
        cells.groupBy(key, "attribute")
        .agg(
            F.count_distinct("value").cast("long").alias("value_count"),
            F.max("value").alias("kept_value"),
        )
        .where(F.col("value_count") >= 2)
    )


def duplicate_staging_keys(
    staging: DataFrame, key: str = KEY, attrs: Sequence[str] = ATTRIBUTES, source: str = "src_system"
) -> DataFrame:
    """Keys delivered more than once: rows, distinct attribute versions and sources.

    Rows are first reduced to one per (key, version, source) with a count,
    inside each task, before the per-key distinct counts.
    """
    version = F.struct(*[F.col(a) for a in attrs])
    reduced = (
        staging.where(F.col(key).isNotNull())
        .groupBy(key, version.alias("_version"), F.col(source).alias("_source"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        reduced.groupBy(key)
        .agg(
            F.sum("_rows").cast("long").alias("row_count"),
            F.count_distinct("_version").cast("long").alias("version_count"),
            F.count_distinct("_source").cast("long").alias("source_count"),
        )
        .where(F.col("row_count") >= 2)
    )


def staging_key_problems(staging: DataFrame, key: str = KEY) -> DataFrame:
    """Every staging row with ``reason``: why its key cannot identify a person, or NULL."""
    return staging.withColumn("reason", id_key_problem(key))


def quarantined_staging(staging: DataFrame, key: str = KEY) -> DataFrame:
    """Staging rows whose key is invalid, with all their columns and the reason."""
    return staging_key_problems(staging, key).where(F.col("reason").isNotNull())


def accepted_staging(staging: DataFrame, key: str = KEY) -> DataFrame:
    """Staging rows whose key is a valid id, unchanged."""
    return staging_key_problems(staging, key).where(F.col("reason").isNull()).drop("reason")
