"""Telling rows that a join may need from the others before any text moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the map that tells which rows may be needed; 2 MB at any size of the corpus.
MAP_BITS = 1 << 24


def rows_among(docs: DataFrame, others: DataFrame, key: str, wanted: bool = True) -> DataFrame:
    """The rows of ``docs`` whose ``key``, a hash, may be among those of ``others``, or the rest.

    A bitmap of fixed size tells them apart, so no row of ``docs`` is shuffled.
    Some rows are taken for wanted though they are not; the join that follows
    decides.
    """
    place = F.pmod(key, F.lit(MAP_BITS))
    maps = others.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1, F.lit(False))
    joined = docs.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "bucket", "left")
    return joined.filter(is_set if wanted else ~is_set).select(docs.columns)
