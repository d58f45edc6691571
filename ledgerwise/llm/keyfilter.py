"""Keep rows whose key may be among some keys, before a join shuffles their texts.

The keys set bits of a bitmap of fixed size (half a megabyte), which is
broadcast. A row whose bit is unset has no partner and need not move. With more
keys than bits the filter saves less, and the join that follows stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 22


def _position(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS)) + 1


def flag_possible(df: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: false only if ``df[key]`` is null or not among ``keys`` (one column)."""
    at = _position(F.col(keys.columns[0]))
    bitmaps = (keys.where(F.col(keys.columns[0]).isNotNull())
               .groupBy(F.bitmap_bucket_number(at).alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_bits")))
    here = _position(F.col(key))
    # A name longer than all others clashes with none.
    own = max([*df.columns, flag], key=len)
    bucket, bits, number, place = (f"{own}{end}" for end in ("_bucket", "_bits", "_byte", "_bit"))
    bit = F.bitmap_bit_position(here)
    byte = F.conv(F.hex(F.substring(F.col(f"`{bits}`"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.col(key).isNotNull() & (F.expr(f"shiftright(`{number}`, `{place}`)").bitwiseAND(F.lit(1)) == 1)
    return (df.withColumn(bucket, F.bitmap_bucket_number(here))
            .join(F.broadcast(bitmaps.toDF(bucket, bits)), bucket, "left")
            .withColumns({number: byte, place: (bit % 8).cast("int")})
            .withColumn(flag, F.coalesce(is_set, F.lit(False)))
            .drop(bucket, bits, number, place))
