"""A coarse filter that spares large tables a shuffle before a selective join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits that tell which keys are wanted, in words of 64. The words are broadcast; at most they take some 16 MB.
SLOTS = 1 << 26


def _bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int"))


def sift(rows: DataFrame, *wanted: DataFrame) -> DataFrame:
    """The ``rows`` that may match a row of any of the ``wanted`` tables in the columns that these have.

    Every matching row stays, and few others do, so an exact join afterwards has little left to shuffle. Rows that
    agree in those columns stay or go together.
    """
    columns, stays = rows.columns, F.lit(False)
    for i, keys in enumerate(wanted):
        slot = F.pmod(F.xxhash64(*[F.col(c).cast(rows.schema[c].dataType) for c in keys.columns]), F.lit(SLOTS))
        words = keys.groupBy(F.shiftright(slot, 6).alias(f"_word{i}")).agg(F.bit_or(_bit(slot)).alias(f"_bits{i}"))
        rows = rows.withColumn(f"_word{i}", F.shiftright(slot, 6)).join(F.broadcast(words), f"_word{i}", "left")
        stays = stays | F.coalesce(F.col(f"_bits{i}").bitwiseAND(_bit(slot)) != 0, F.lit(False))
    return rows.filter(stays).select(*columns)
