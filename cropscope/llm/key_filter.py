"""A filter of fixed size that spares most rows a shuffle when they meet a smaller set of keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 2**23


def possible_members(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` with ``__possible``: false only where ``key`` is surely not in the one column of ``keys``.

    Key hashes set bits in bitmaps of one megabyte together, whatever the number of keys, which
    every task gets. With very many keys more rows pass, and a join must settle those anyway.
    """
    slot = F.pmod(F.xxhash64(F.col(keys.columns[0])), F.lit(_BITS)) + 1
    marks = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("__bits")
    )
    own = rows.withColumn("__slot", F.pmod(F.xxhash64(key), F.lit(_BITS)) + 1)
    joined = own.join(F.broadcast(marks), F.bitmap_bucket_number("__slot") == F.col("__bucket"), "left")
    at = F.bitmap_bit_position("__slot")
    byte = F.conv(F.hex(F.expr("substring(__bits, cast(bitmap_bit_position(__slot) div 8 + 1 as int), 1)")), 16, 10).cast("int")
    is_set = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0, F.lit(False))
    return joined.withColumn("__possible", is_set).drop("__slot", "__bucket", "__bits")
