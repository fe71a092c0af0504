"""Reusable DataFrame -> DataFrame operators.

The operators are written for skewed keys: a single key (a very active
username, a large country, the null id) may hold a large share of the rows.

- Picking one row per group is a partial aggregate (``min_by`` over a sort-key
  struct), so a hot key is reduced inside each map task before the shuffle.
- Top-k per group filters the row number directly, which Spark plans as a
  ``WindowGroupLimit`` below the shuffle.
- Exact quantiles, medians and ranks are computed from value counts, so a
  window only ever sees one row per distinct value of a group.
- The previous-row lookup windows over (key, time bucket) and repairs bucket
  boundaries with a small per-bucket table, so no key is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Order:
    """One component of a row order: a column, its direction, null placement."""

    column: Column
    descending: bool = False
    nulls_last: bool = True


def asc(c: Column | str, nulls_last: bool = True) -> Order:
    return Order(_col(c), False, nulls_last)


def desc(c: Column | str, nulls_last: bool = True) -> Order:
    """Descending order; the column must be integral (use epoch micros for times)."""
    return Order(_col(c), True, nulls_last)


def order_key(orders: Sequence[Order]) -> Column:
    """A struct whose natural ascending order is the requested row order.

    Each component contributes a null flag (placing nulls first or last) and
    its value; descending integral values are reversed with bitwise NOT, which
    is order-reversing for every long and cannot overflow.
    """
    fields = []
    for i, o in enumerate(orders):
        flag = o.column.isNull() if o.nulls_last else o.column.isNotNull()
        value = F.bitwise_not(o.column.cast("long")) if o.descending else o.column
        fields.append(flag.alias(f"n{i}"))
        fields.append(value.alias(f"v{i}"))
    return F.struct(*fields)


def pick_one(
    df: DataFrame,
    keys: Sequence[str],
    orders: Sequence[Order],
    columns: Sequence[str],
) -> DataFrame:
    """Keep, per group of ``keys``, the values of ``columns`` from its first row.

    The first row is the smallest under ``orders``; include enough components
    for a total order. Planned as a partial aggregate, not a window, so large
    groups are reduced map-side.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min_by(payload, order_key(orders)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in columns])


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sort: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k per group (row number over ``sort``).

    The filter on the row number is planned as a partial WindowGroupLimit, so
    every map task keeps at most k rows per group before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def value_counts_cumulative(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group and distinct non-null value: count, running count and group size.

    Columns: keys, value, cnt, below (rows strictly below the value),
    cum (rows at or below it), n (group size).
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    return (
        counts.withColumn("cum", F.sum("cnt").over(running))
        .withColumn("n", F.sum("cnt").over(whole))
        .withColumn("below", F.col("cum") - F.col("cnt"))
    )


def _fraction(q: float) -> Column:
    return F.lit(Decimal(str(q))).cast("decimal(20,10)")


def nearest_rank_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank quantiles: the smallest v with at least q * n values <= v.

    The comparison runs in decimal arithmetic so q * n is exact.
    """
    vc = value_counts_cumulative(df, keys, value)
    aggs = [F.min(F.when(F.col("cum") >= _fraction(q) * F.col("n"), F.col(value))).alias(name) for name, q in quantiles.items()]
    return vc.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle ones.

    Columns: keys, n (non-null values), out (double, null when n = 0 rows).
    """
    vc = value_counts_cumulative(df, keys, value)
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1
    agg = vc.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.min(F.when(F.col("cum") >= lo_pos, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("cum") >= hi_pos, F.col(value))).alias("_hi"),
    )
    return agg.select(*keys, "n", ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2).alias(out))


def strictly_below_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group and distinct value: rows strictly below it and the group size."""
    return value_counts_cumulative(df, keys, value).select(*keys, value, "below", "n")


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, out: str, log_entries: int = 14) -> DataFrame:
    """Estimated distinct count of ``column`` per group, in one pass.

    A Theta sketch keeps up to 2**log_entries hashes: below that a count is exact,
    beyond it the standard error is about 1/sqrt(2**log_entries), 0.8 % by default.
    """
    counted = df.groupBy(*keys).agg(F.theta_sketch_agg(F.col(column), log_entries).alias("_sketch"))
    return counted.select(*keys, F.coalesce(F.theta_sketch_estimate("_sketch"), F.lit(0)).cast("long").alias(out))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Attach to each row the ``order`` and ``columns`` values of the previous row.

    Rows of a group are ordered by ``order``, which must be unique within the
    group. ``bucket`` is a coarse, monotone function of ``order`` (for example
    the UTC day of a timestamp). Rows are windowed per (key, bucket) and the
    first row of each bucket takes the last row of the nearest earlier bucket
    from a one-row-per-bucket table, so a hot key is spread over many tasks.
    Adds ``prefix + order`` and ``prefix + c`` for each column (null when the
    row is the first of its group).
    """
    tracked = [order, *columns]
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    inner = b.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in tracked], F.row_number().over(w).alias("_rn"))

    last_in_bucket = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in tracked]), F.col(order)).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    boundary = last_in_bucket.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_prev_bucket_last"))

    joined = inner.join(
        boundary,
        on=[inner[k].eqNullSafe(boundary[k]) for k in keys] + [inner["_bucket"] == boundary["_bucket"]],
        how="left",
    )
    out = [inner[c] for c in df.columns]
    for c in tracked:
        out.append(
            F.when(inner["_rn"] == 1, F.col(f"_prev_bucket_last.{c}")).otherwise(inner[f"_lag_{c}"]).alias(prefix + c)
        )
    return joined.select(*out)


def distinct_row_counts(df: DataFrame) -> DataFrame:
    """total_rows, distinct_rows, extra_copies and repeated_groups of a table.

    Rows are compared on every column, nested fields included, null equal to
    null. The copies are counted per distinct row with a partial aggregate.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.sum("_copies").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("extra_copies"),
        F.count_if(F.col("_copies") > 1).alias("repeated_groups"),
    )


def prefix_columns(df: DataFrame, prefix: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Rename every column not in ``exclude`` to ``prefix + name`` in one step."""
    return df.withColumnsRenamed({c: prefix + c for c in df.columns if c not in exclude})


def pivot_count(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str] | None = None) -> DataFrame:
    """Wide table of row counts per value of ``column``, zero-filled.

    With ``values`` the columns are fixed and no discovery job runs; without,
    the distinct values present are discovered first.
    """
    if values is None:
        counts = df.groupBy(*keys).pivot(column).count()
    else:
        counts = df.groupBy(*keys).agg(*[F.count_if(F.col(column) == v).alias(v) for v in values])
    value_cols = [c for c in counts.columns if c not in keys]
    return counts.na.fill(0, subset=value_cols)
