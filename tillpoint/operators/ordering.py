"""Whole-table order at scale: row numbers, quartile tiles, running sums and sliding id windows.

A window with ``orderBy`` and no ``partitionBy`` runs in a single task, which does not survive a
large table. These helpers spread the work instead:

1. ``repartitionByRange`` sends contiguous key ranges to ``n`` tasks (Spark samples the keys, so one
   hot value cannot fill a task as long as the order key ends in a unique tie-breaker), and each task
   sorts its range.
2. Each row records its task and position; ``checkpoint()`` writes the result to the shared folder so
   that positions are fixed even if executors are lost and stages re-run.
3. Per-task row counts (or sums) are at most ``n`` numbers. Their prefix sums become a literal array
   that every row indexes by its task, so no join and no single-task window over rows is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import shared_dir

_PART = "_order_part"
_POS = "_order_pos"
# monotonically_increasing_id keeps the record number in its lower 33 bits.
_RECORD_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def ranged(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``order``, tag each row with its task and position, and checkpoint.

    The checkpoint is reliable (written to the shared folder), never local, so later stages read the
    same positions after any executor loss.
    """
    shared_dir(df.sparkSession)
    n = _partitions(df, partitions)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_POS, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_POS), _RECORD_BITS).cast("int"))
    )
    return tagged.checkpoint(eager=True)


def _prefix_array(values: list[int | float], cast: str) -> Column:
    """Literal array with the exclusive prefix sums of ``values``, indexed from 1."""
    acc, out = 0, []
    for v in values:
        out.append(acc)
        acc += v
    return F.array(*[F.lit(x) for x in out]).cast(f"array<{cast}>") if out else F.array().cast(f"array<{cast}>")


def _per_task(tagged: DataFrame, n: int, value: Column | None = None) -> tuple[list[int], list[int], list]:
    """Row count, first position and (optionally) value sum of each task, in task order."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.min(_POS).alias("first")]
    if value is not None:
        aggs.append(F.sum(value).alias("total"))
    stats = {r[_PART]: r for r in tagged.groupBy(_PART).agg(*aggs).collect()}
    counts = [stats[i]["rows"] if i in stats else 0 for i in range(n)]
    firsts = [stats[i]["first"] if i in stats else 0 for i in range(n)]
    totals = [stats[i]["total"] if i in stats and stats[i]["total"] is not None else 0 for i in range(n)] if value is not None else []
    return counts, firsts, totals


def global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1-based position in ``order`` over the whole table, as ``row_number()`` would.

    Equal keys get consecutive numbers in an unspecified order, so callers that need reruns to agree
    put a unique tie-breaker last in ``order``.
    """
    n = _partitions(df, partitions)
    tagged = ranged(df, order, n)
    counts, firsts, _ = _per_task(tagged, n)
    offsets = _prefix_array(counts, "bigint")
    starts = F.array(*[F.lit(x) for x in firsts]).cast("array<bigint>")
    part = F.col(_PART) + F.lit(1)
    number = F.element_at(offsets, part) + (F.col(_POS) - F.element_at(starts, part)) + F.lit(1)
    return tagged.withColumn(name, number.cast("bigint")).drop(_PART, _POS)


def ntile_of(row_number: Column, total: Column | int, k: int) -> Column:
    """``NTILE(k)`` from a 1-based row number and the row count: k runs whose sizes differ by at most
    one, larger runs first."""
    i = row_number.cast("bigint")
    n = total if isinstance(total, Column) else F.lit(total)
    n = n.cast("bigint")
    q = F.floor(n / F.lit(k)).cast("bigint")
    r = n - q * F.lit(k)
    big = r * (q + F.lit(1))
    first = F.floor((i - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    rest = r + F.floor((i - big - F.lit(1)) / F.when(q > 0, q)) + F.lit(1)
    return F.when(i <= big, first).otherwise(rest).cast("int")


def global_running_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    value: str,
    name: str = "running_sum",
    partitions: int | None = None,
    result_type: str = "decimal(30,2)",
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over this row and every row before it in ``order`` (a ROWS frame).

    Within a task the sum is a window partitioned by task; the totals of earlier tasks come from a
    literal prefix array.
    """
    n = _partitions(df, partitions)
    tagged = ranged(df, order, n)
    _, _, totals = _per_task(tagged, n, F.col(value))
    offsets = _prefix_array(totals, result_type)
    within = F.sum(F.col(value)).over(
        Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.element_at(offsets, F.col(_PART) + F.lit(1)) + F.coalesce(within, F.lit(0))
    return tagged.withColumn(name, running.cast(result_type)).drop(_PART, _POS)


def sliding_id_window(
    df: DataFrame,
    id_col: str,
    span: int,
    aggregates: dict[str, Column],
    block: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Aggregate, for each row, all rows whose ``id_col`` lies in [id − span, id] (a RANGE frame on values).

    Ids are cut into blocks of ``block`` consecutive values (at least ``2·span``). Each row is copied
    into the next block as well when it lies within ``span`` of that block's start, so every frame
    lies inside one block; the window is partitioned by block and the copies are dropped afterwards.
    Without ``block``, blocks are sized from the id range so that there are a few per shuffle
    partition, and never wider than 2^20 ids, which bounds the rows one task sorts when ids are unique.
    ``keep`` limits which original rows are reported (their frames still see every row).
    """
    ident = F.col(id_col)
    if block is None:
        bounds = df.agg(F.min(id_col).alias("lo"), F.max(id_col).alias("hi")).first()
        width = (bounds["hi"] - bounds["lo"] + 1) if bounds["lo"] is not None else 1
        parts = _partitions(df, None)
        block = min(max(2 * span, -(-width // (4 * parts))), 1 << 20)
    if block < span:
        raise ValueError("block must be at least the span")
    home = F.floor(ident / F.lit(block)).cast("bigint")
    spill = (ident - home * F.lit(block)) >= F.lit(block - span)
    own = df.withColumn("_blk", home).withColumn("_orig", F.lit(True))
    own = own.withColumn("_report", keep if keep is not None else F.lit(True))
    copies = (
        df.where(spill)
        .withColumn("_blk", home + F.lit(1))
        .withColumn("_orig", F.lit(False))
        .withColumn("_report", F.lit(False))
    )
    both = own.unionByName(copies)
    frame = Window.partitionBy("_blk").orderBy(ident).rangeBetween(-span, 0)
    out = both.select("*", *[agg.over(frame).alias(alias) for alias, agg in aggregates.items()])
    return out.where(F.col("_orig") & F.col("_report")).drop("_blk", "_orig", "_report")
