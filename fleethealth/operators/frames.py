"""Trailing row frames per unit that stay balanced when one unit holds a large share of rows.

A plain ``Window.partitionBy(unit).orderBy(cycle).rowsBetween(-4, 0)`` sends every reading of a
unit to one task. The fleet has long-running rigs that report for months, so a single unit can
hold a large fraction of the log, and that task would hold all of it.

Here a unit's readings are cut into cycle buckets of ``bucket_cycles`` consecutive cycles, and
the window runs per (unit, bucket). The first rows of a bucket still need the readings just
before it, which can come from several earlier buckets when cycles have gaps. Those few carry
rows are found without touching the full data again:

1. ``tails``: the last ``size - 1`` readings of every bucket. The top-k filter on a ranking window
   is planned as a partial ``WindowGroupLimit`` before the shuffle, so only a handful of rows per
   bucket and input split are exchanged.
2. ``edges``: from the tails, each bucket learns which earlier buckets (at most ``size - 1`` of
   them) hold its preceding readings, and how many rows it needs from each.
3. The carry rows are joined in, tagged with the bucket they serve, and unioned with the readings.
   One exchange on (unit, bucket) feeds the window, and carry rows are dropped afterwards.

Every task is bounded by the bucket width, whatever the length of the unit's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_frame_bucket"
CARRY = "_frame_carry"
DEFAULT_BUCKET_CYCLES = 4096


def _bucket_col(order_col: str, bucket_cycles: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(bucket_cycles)).cast("long")


def trailing_frames(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tie_col: str,
    aggregates: dict[str, callable],
    size: int,
    bucket_cycles: int = DEFAULT_BUCKET_CYCLES,
    keep: Sequence[str] = (),
    dedup: bool = False,
) -> DataFrame:
    """Evaluate aggregates over each row's trailing frame of ``size`` rows.

    ``rows`` must have a non-NULL ``order_col``, and one row per (keys, tie_col) value unless
    ``dedup`` is set, in which case rows sharing a ``tie_col`` value must be exact copies and only
    one of them is kept. The copies meet in the same task, so removing them costs no extra shuffle.
    The frame of a row is the ``size`` rows of its unit (``keys``) up to and including it, ordered
    by (``order_col``, ``tie_col``); gaps in ``order_col`` do not shrink it.

    ``aggregates`` maps an output column name to a function from a window spec to a column, such
    as ``lambda w: F.avg("sensor_2").over(w)``. ``keep`` lists extra columns copied from the row.
    """
    keys = list(keys)
    carry_cols = list(dict.fromkeys([*keys, order_col, tie_col, *keep, *_value_columns(rows, keys, order_col, tie_col, keep)]))
    base = rows.select(*carry_cols).withColumn(BUCKET, _bucket_col(order_col, bucket_cycles))

    lookback = size - 1
    if lookback <= 0:
        framed = base.withColumn(CARRY, F.lit(False))
    else:
        framed = base.withColumn(CARRY, F.lit(False)).unionByName(
            _carry_rows(base, keys, order_col, tie_col, lookback, dedup)
        )

    part = [*keys, BUCKET]
    ordered = Window.partitionBy(*part).orderBy(order_col, tie_col)
    framed = framed.repartition(*[F.col(c) for c in part])
    if dedup:
        # Copies sort next to each other; the frame window below reuses this sort.
        prev = F.lag(tie_col).over(ordered)
        framed = framed.withColumn("_prev_tie", prev).filter(
            F.col("_prev_tie").isNull() | (F.col("_prev_tie") != F.col(tie_col))
        )
    w = ordered.rowsBetween(-lookback, 0)
    out_cols = [F.col(c) for c in dict.fromkeys([*keys, order_col, tie_col, *keep])]
    out_cols += [fn(w).alias(name) for name, fn in aggregates.items()]
    return framed.select(*out_cols, F.col(CARRY)).filter(~F.col(CARRY)).drop(CARRY)


def _value_columns(rows: DataFrame, keys, order_col, tie_col, keep) -> list[str]:
    fixed = set([*keys, order_col, tie_col, *keep])
    return [c for c in rows.columns if c not in fixed]


def _carry_rows(
    base: DataFrame, keys: list[str], order_col: str, tie_col: str, lookback: int, dedup: bool
) -> DataFrame:
    """Rows from earlier buckets that complete the frames of each bucket's first rows."""
    part = [*keys, BUCKET]
    rank_w = Window.partitionBy(*part).orderBy(F.col(order_col).desc(), F.col(tie_col).desc())
    # dense_rank gives exact copies one rank, so the limit still keeps ``lookback`` distinct rows.
    rank = F.dense_rank() if dedup else F.row_number()
    tails = base.withColumn("_tail_rank", rank.over(rank_w)).filter(F.col("_tail_rank") <= lookback)
    if dedup:
        tails = tails.dropDuplicates([*part, tie_col])

    # Per bucket: how many readings it can lend (at most lookback) and its nonempty predecessors.
    sizes = tails.groupBy(*part).agg(F.count(F.lit(1)).alias("_lend"))
    prev_w = Window.partitionBy(*keys).orderBy(BUCKET)
    lagged = sizes.select(
        *part,
        *[F.lag(BUCKET, k).over(prev_w).alias(f"_src{k}") for k in range(1, lookback + 1)],
        *[F.lag("_lend", k).over(prev_w).alias(f"_len{k}") for k in range(1, lookback + 1)],
    )
    # Walk back through predecessors until lookback rows are covered.
    edges = []
    covered = F.lit(0)
    for k in range(1, lookback + 1):
        take = F.least(F.coalesce(F.col(f"_len{k}"), F.lit(0)), F.lit(lookback) - covered)
        edges.append(
            F.when(F.col(f"_src{k}").isNotNull() & (take > 0), F.struct(F.col(f"_src{k}").alias("src"), take.alias("take")))
        )
        covered = covered + F.coalesce(F.col(f"_len{k}"), F.lit(0))
    edge_rows = lagged.select(
        *keys,
        F.col(BUCKET).alias("_dst"),
        F.explode(F.filter(F.array(*edges), lambda e: e.isNotNull())).alias("_e"),
    ).select(*keys, "_dst", F.col("_e.src").alias(BUCKET), F.col("_e.take").alias("_take"))

    return (
        tails.join(edge_rows, on=part, how="inner")
        .filter(F.col("_tail_rank") <= F.col("_take"))
        .drop(BUCKET, "_tail_rank", "_take")
        .withColumnRenamed("_dst", BUCKET)
        .withColumn(CARRY, F.lit(True))
    )


def rolling_mean(value: str) -> callable:
    """Mean of the non-NULL values in the frame, NULL when there are none."""
    return lambda w: F.avg(F.col(value)).over(w)


def rolling_std(value: str) -> callable:
    """Sample standard deviation of the non-NULL frame values, 0 with fewer than two."""
    return lambda w: F.coalesce(F.stddev_samp(F.col(value)).over(w), F.lit(0.0))
