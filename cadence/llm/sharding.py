"""Shuffling rows into shards by a permutation of their row numbers.

Rows are numbered from 0 in the order of given columns. A Feistel network permutes the
numbers: a number is written as two digits, and each of its rounds shifts one digit by
a hash of the other. The digits' range is the smallest rectangle that holds all numbers;
a number that leaves the rows is permuted again until it is back (cycle walking). The
permuted number gives the shard (its remainder) and the slot in it (its quotient).

So a seed gives the same shuffle on any cluster, shards differ by at most one row, and
slots have no gaps. :func:`row_at` computes which row lies at a shard's slot without
reading any data.

Rows are numbered in parallel: they are range-partitioned, numbered within partitions and
written to the shared folder, and each partition adds the number of rows before it. Rows
that are equal in all given columns are interchangeable: which of them comes first isn't
fixed. Nulls come first. Rows with the same key are separate rows, however many there are.
An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import scratch_path
from cadence.sources.tables import read_table

ROUNDS = 6
#: Bits of Spark's increasing ids that number the rows of a partition.
WITHIN = 33


def _sides(rows: int) -> tuple[int, int]:
    """The sides of the smallest near-square rectangle of at least ``rows`` fields."""
    high = math.isqrt(rows - 1) + 1
    return high, -(-rows // high)


def _permuted(number: Column, rows: int, seed: int, backwards: bool) -> Column:
    """``number`` permuted once within the rectangle."""
    high, low = _sides(rows)

    def shift(digit: Column, turn: Column, side: int) -> Column:
        return F.pmod(F.xxhash64(digit, turn, F.lit(seed)), F.lit(side).cast("long"))

    def both(at: Column, turn: Column) -> Column:
        if backwards:
            first = F.pmod(at["high"] - shift(at["low"], turn, high), F.lit(high).cast("long"))
            second = F.pmod(at["low"] - shift(first, turn, low), F.lit(low).cast("long"))
        else:
            second = F.pmod(at["low"] + shift(at["high"], turn, low), F.lit(low).cast("long"))
            first = F.pmod(at["high"] + shift(second, turn, high), F.lit(high).cast("long"))
        return F.struct(first.alias("high"), second.alias("low"))

    turns = range(ROUNDS // 2)
    digits = F.struct(F.call_function("div", number, F.lit(low).cast("long")).alias("high"), (number % low).alias("low"))
    return F.aggregate(F.array(*map(F.lit, reversed(turns) if backwards else turns)), digits, both,
                       lambda at: at["high"] * low + at["low"])


def _longest_walk(spark: SparkSession, rows: int, seed: int, backwards: bool) -> int:
    """How often a number has to be permuted at most until it is among the rows. Only
    numbers outside continue a walk, and they are fewer than the square root of all."""
    high, low = _sides(rows)
    outside = spark.range(rows, high * low)
    steps = 1
    while not outside.isEmpty():
        outside = outside.select(_permuted(F.col("id"), rows, seed, backwards).alias("id")).where(F.col("id") >= rows)
        steps += 1
    return steps


def permute(numbers: DataFrame, number_col: str, rows: int, seed: int = 0, backwards: bool = False) -> DataFrame:
    """``numbers`` with the numbers 0 to ``rows - 1`` in ``number_col`` permuted;
    ``backwards`` undoes it."""
    again = _longest_walk(numbers.sparkSession, rows, seed, backwards) - 1
    found = _permuted(F.col(number_col), rows, seed, backwards)
    if again:
        found = F.aggregate(F.sequence(F.lit(1), F.lit(again)), found, lambda number, _: F.when(number < rows, number)
                            .otherwise(_permuted(number, rows, seed, backwards)))
    return numbers.withColumn(number_col, found)


def number_rows(rows: DataFrame, order: list[str], number_col: str = "row_number") -> DataFrame:
    """``rows`` numbered from 0 by the columns ``order``."""
    spark = rows.sparkSession
    path = scratch_path(spark, "numbered-rows")
    # The position among the rows read tells equal keys apart, so that a range can end within them.
    keyed = rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row"), F.monotonically_increasing_id().alias("at"))
    keys = [f"row.{c}" for c in order] + ["at"]
    (keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .select("row", F.monotonically_increasing_id().alias("place")).write.parquet(path))
    numbered = spark.read.parquet(path).withColumn("part", F.shiftright("place", WITHIN))
    # One row for each partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (numbered.groupBy("part").count()
              .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    number = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << WITHIN) - 1))
    return (numbered.join(F.broadcast(starts), "part")
            .select("row.*", number.cast("long").alias(number_col)))


def shard_rows(rows: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 in each shard). Columns of
    these names are replaced. ``order`` names columns that tell rows apart."""
    numbered = number_rows(rows.drop("shard", "slot"), order, "slot")
    return (permute(numbered, "slot", max(1, numbered.count()), seed)
            .withColumn("shard", (F.col("slot") % shards).cast("int"))
            .withColumn("slot", F.call_function("div", "slot", F.lit(shards).cast("long"))))


def row_at(spark: SparkSession, rows: int, shards: int, shard: int, slot: int, seed: int = 0) -> int:
    """The number, in the order of the rows, of the row at a place in the shards."""
    place = spark.createDataFrame([(slot * shards + shard,)], "number bigint")
    return permute(place, "number", rows, seed, backwards=True).first().number


def write_shards(placed: DataFrame, path: str) -> None:
    """Writes rows with ``shard`` and ``slot`` as one folder for each shard. Its files
    hold the rows by slot."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def documents_sharded(spark: SparkSession, tables_root: str) -> DataFrame:
    """The place of every document in 40 shuffled shards, equal in number of rows."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, tables_root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs, 40, docs.columns).select(
        *docs.columns, F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
