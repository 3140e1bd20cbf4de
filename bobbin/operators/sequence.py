"""Ordered scans and gap-free numbering that stay parallel under skew.

Running balances, "state before this row" and row numbers are order-dependent.  Written as a
plain window over ``partitionBy(key)``, every row of a key lands in one task, so a supplier or
lot holding a third of all rows would stall one executor; a global ``row_number`` runs on a
single partition.  The scans here range-partition on (key, order) instead, so a hot key is
spread over many partitions in order.  Each range partition is a *segment*: it computes its
local scan and its segment total in one window pass, and the result is checkpointed to the
shared checkpoint folder.  Range bounds come from sampling, so the checkpoint is what makes
every later read see the same segments (and makes a lost executor's work recomputable without
re-sampling).  A small table with one row per (key, segment) then gives each segment its carry
from the segments before it, and the carry is added back.

Where the order starts with a date, a time or a row number, a ``period`` of it (a month, a day, a block of rows)
cuts the segments instead.  They are then the same on every read, so nothing is sampled or checkpointed, and a
key that owns a large share of all rows is spread over its periods.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bobbin.session import ensure_checkpoint_dir

PART = "_scan_part"

ColumnLike = Column | str


def _segments(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
              partitions: int | None) -> DataFrame:
    if not keys and not order:
        raise ValueError("an ordered scan needs at least one key or order column")
    ensure_checkpoint_dir(df.sparkSession)
    if partitions:
        parted = df.repartitionByRange(partitions, *keys, *order)
    else:
        # Without a fixed count, adaptive execution may merge neighbouring ranges up to the
        # advisory partition size: fewer, fuller segments for small inputs, and still in order.
        parted = df.repartitionByRange(*keys, *order)
    return parted.withColumn(PART, F.spark_partition_id())


def _carry_join(x: DataFrame, carries: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = carries.select(
        *[F.col(k).alias(f"_ck{i}") for i, k in enumerate(keys)],
        F.col(PART).alias("_cp"),
        *[c for c in carries.columns if c not in keys and c != PART],
    )
    if not keys:
        # One row per segment: bounded by the partition count, safe to broadcast.
        renamed = F.broadcast(renamed)
    cond = [x[PART] == F.col("_cp")] + [x[k].eqNullSafe(F.col(f"_ck{i}")) for i, k in enumerate(keys)]
    joined = x.join(renamed, on=cond, how="left")
    return joined.drop("_cp", *[f"_ck{i}" for i in range(len(keys))])


def _by_period(df: DataFrame, keys: Sequence[str], period: Column) -> DataFrame:
    """``df`` with its segment in one column, which also joins rows whose keys are null."""
    return df.withColumn(PART, F.struct(*keys, period.alias("_period")))


def _earlier_periods(keys: Sequence[str], latest_first: bool) -> WindowSpec:
    period = F.col(f"{PART}._period")
    return (Window.partitionBy(*[F.col(f"{PART}.{k}") for k in keys]).orderBy(period.desc() if latest_first else period)
            .rowsBetween(Window.unboundedPreceding, -1))


def _sums_by_period(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], sums: Mapping[str, Column],
                    period: Column, latest_first: bool) -> DataFrame:
    x = _by_period(df, keys, period)
    local = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = _earlier_periods(keys, latest_first)
    carries = x.groupBy(PART).agg(*[F.sum(e).alias(f"_tot_{n}") for n, e in sums.items()]).select(
        PART, *[F.sum(f"_tot_{n}").over(before).alias(f"_car_{n}") for n in sums])
    out = x.withColumns({f"_loc_{n}": F.sum(e).over(local) for n, e in sums.items()}).join(carries, PART)
    return out.select(*df.columns, *[
        (F.coalesce(f"_loc_{n}", F.lit(0)) + F.coalesce(f"_car_{n}", F.lit(0))).alias(n) for n in sums])


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
                 sums: Mapping[str, Column], *, inclusive: bool = True, partitions: int | None = None,
                 period: Column | None = None, latest_first: bool = False) -> DataFrame:
    """Add one running-sum column per entry of ``sums``, per ``keys`` in ``order``.

    ``order`` must be unique within a key for the result to be deterministic.  With
    ``inclusive`` the row's own value is included.  Null values count as nothing.  ``period``, where given, never
    falls along ``order`` (never rises with ``latest_first``); such sums include the row's own value.
    """
    if period is not None:
        return _sums_by_period(df, keys, order, sums, period, latest_first)
    x = _segments(df, keys, order, partitions)
    end = Window.currentRow if inclusive else -1
    seg = Window.partitionBy(*keys, PART)
    local_w = seg.orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    x = x.select("*",
                 *[F.sum(e).over(local_w).alias(f"_loc_{n}") for n, e in sums.items()],
                 *[F.sum(e).over(seg).alias(f"_tot_{n}") for n, e in sums.items()]).checkpoint()
    totals = x.select(*keys, PART, *[f"_tot_{n}" for n in sums]).dropDuplicates([*keys, PART])
    carry_w = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        *keys, PART, *[F.sum(f"_tot_{n}").over(carry_w).alias(f"_car_{n}") for n in sums])
    out = _carry_join(x, carries, keys)
    for n in sums:
        zero = F.lit(0)
        out = out.withColumn(n, F.coalesce(F.col(f"_loc_{n}"), zero) + F.coalesce(F.col(f"_car_{n}"), zero))
    return out.drop(PART, *[f"_{p}_{n}" for n in sums for p in ("loc", "tot", "car")])


def number_rows(df: DataFrame, order: Sequence[ColumnLike], out: str, *,
                keys: Sequence[str] = (), partitions: int | None = None,
                period: Column | None = None, latest_first: bool = False) -> DataFrame:
    """Gap-free 1, 2, 3, ... per ``keys`` (or over the whole frame) in ``order``, as int."""
    res = running_sums(df, keys, order, {out: F.lit(1)}, partitions=partitions, period=period, latest_first=latest_first)
    return res.withColumn(out, F.col(out).cast("int"))


def previous_state(df: DataFrame, keys: Sequence[str], order: Sequence[str], state: Column, out: str, *,
                   period: Column | None, latest_first: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``state`` among strictly earlier rows of the same key.

    Rows whose own ``state`` is null leave the state unchanged, so this is the value a sequential pass would hold
    just before reaching each row.  With ``latest_first`` the pass runs backwards: the next state after each row.
    Without a ``period`` one task passes over all rows of a key, which is cheaper where no key has very many.
    """
    place = [F.col(c).desc() if latest_first else F.col(c) for c in order]
    if period is None:
        earlier = Window.partitionBy(*keys).orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.last(state, ignorenulls=True).over(earlier))
    x = _by_period(df.withColumn("_state", state), keys, period)
    before = Window.partitionBy(PART).orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    last = F.min_by if latest_first else F.max_by
    # Rows without a state have no place among those a period's last state is taken from.
    carries = x.groupBy(PART).agg(last("_state", F.when(F.col("_state").isNotNull(), F.struct(*order))).alias("_last")).select(
        PART, F.last("_last", ignorenulls=True).over(_earlier_periods(keys, latest_first)).alias("_carry"))
    # There may be as many carries as keys, too many for a broadcast, which goes through the driver.
    found = x.withColumn("_before", F.last("_state", ignorenulls=True).over(before)).join(carries.hint("merge"), PART)
    return found.select(*df.columns, F.coalesce("_before", "_carry").alias(out))
