"""Blocked Bloom filters made of DataFrame operations, with a fixed bound on what is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one block; all bits of a key lie in one block.
BLOCK_BITS = 32768
BITS_PER_ROW = 32
MAX_FILTER_BITS = 1 << 29
PROBES = 3


def _bits(key: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(BLOCK_BITS)).cast("int") for i in range(PROBES)]


def _is_set(bitmap: str, bit: Column) -> Column:
    byte = F.substring(bitmap, F.shiftright(bit, 3) + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1


def look_up(rows: DataFrame, key: str, keys: DataFrame, name: str, least: int = 1,
            max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """``rows`` with the boolean ``name``: false only where fewer than ``least`` rows of ``keys`` have their ``key``.

    ``keys`` is read twice, so it should be a table or a checkpoint. The filter
    has 32 bits for each of its rows and at most ``max_filter_bits``; beyond that
    more rows are true than need be.
    """
    blocks = max(1, min(max_filter_bits, keys.count() * BITS_PER_ROW) // BLOCK_BITS)
    block = F.pmod(F.xxhash64(key), F.lit(blocks))
    bitmaps = (
        keys.select(block.alias("_block"), F.explode(F.array(*_bits(F.col(key)))).alias("_bit"))
        .groupBy("_block", "_bit").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least)
        .groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    )
    found = F.lit(True)
    for bit in _bits(F.col(key)):
        found = found & _is_set("_bitmap", bit)
    # A bitmap has 4 KB, so at most max_filter_bits / 8 bytes are broadcast.
    looked_up = rows.withColumn("_block", block).join(F.broadcast(bitmaps), "_block", "left")
    return looked_up.withColumn(name, F.coalesce(found, F.lit(False))).drop("_block", "_bitmap")
