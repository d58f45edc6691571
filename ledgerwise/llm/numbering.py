"""Running totals over groups of any size, without a single-task window.

The order is cut into slots (for example, the leading bits of a hash). Totals
run inside each slot in parallel; the small table of slot totals gives every
slot its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096


def hash_slot(hashed: Column, slots: int = SLOTS) -> Column:
    """The slot of a 64-bit hash: equal ranges of its values, in their order."""
    return F.shiftright(hashed, 64 - (slots.bit_length() - 1)).cast("int")


def running_total(df: DataFrame, group: list[str], slot: str, order: list[str], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` over the rows before this one in its group.

    Rows are ordered by ``slot``, then ``order``. Group and slot columns hold no
    nulls. ``df`` is read twice, so it should be a table or a staged result.
    """
    keys = [*group, slot]
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_slots = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0)))
    earlier_slots = earlier_slots.orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(*keys).agg(F.sum(value).alias("_slot_total"))
              .select(*keys, F.coalesce(F.sum("_slot_total").over(earlier_slots), F.lit(0)).alias("_slot_start")))
    return (df.withColumn("_in_slot", F.coalesce(F.sum(value).over(before), F.lit(0)))
            .join(starts, keys)
            .withColumn(name, F.col("_slot_start") + F.col("_in_slot"))
            .drop("_slot_start", "_in_slot"))
