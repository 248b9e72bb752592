"""Order statistics over a whole column without a single-partition sort.

``value_at_rank`` finds the value at an exact zero-based position in the sorted
column by repeated bounded histograms: each pass groups the rows still in play
into at most ``buckets`` value ranges, brings only those bucket counts to the
driver and keeps the one bucket that holds the wanted position. Every pass is
a partial aggregation, so no task ever holds more than one bucket table and
nothing data-sized reaches the driver.

``running_totals_desc`` computes running sums in descending key order with a
range split on the key: quantile bounds cut the keys into slices, each slice is
summed within its own window partition, and the slice totals (one row per
slice) are turned into offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def _bucket_expr(c: Column, lo: float, hi: float, buckets: int) -> Column:
    # Monotone in c; lo maps to bucket 0 and hi to bucket buckets - 1.
    b = F.floor((c.cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo)) * F.lit(buckets))
    return F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1)).cast("int")


def value_stats(df: DataFrame, col: str) -> tuple[int, object, object]:
    """(non-null count, min, max) of one column, in one aggregation."""
    row = df.agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return int(row["n"]), row["lo"], row["hi"]


def value_at_rank(df: DataFrame, col: str, rank: int, stats=None, buckets: int = DEFAULT_BUCKETS):
    """Value at zero-based ``rank`` among the non-null values of ``col`` sorted ascending.

    ``stats`` may pass a precomputed (count, min, max). Returns None when the
    rank is outside the data.
    """
    n, lo, hi = stats if stats is not None else value_stats(df, col)
    if n == 0 or rank < 0 or rank >= n:
        return None
    c = F.col(col)
    r = rank
    while lo != hi:
        in_range = df.where(c.between(F.lit(lo), F.lit(hi)))
        hist = (
            in_range.groupBy(_bucket_expr(c, lo, hi, buckets).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"))
            .collect()
        )
        hist.sort(key=lambda row: row["b"])
        seen = 0
        for row in hist:
            if seen + row["n"] > r:
                lo, hi = row["lo"], row["hi"]
                r -= seen
                break
            seen += row["n"]
        else:
            raise RuntimeError("rank not found; the input changed while it was read")
    return lo


def median(df: DataFrame, col: str, stats=None):
    """Exact median: the middle value, or the mean of the two middle values."""
    stats = stats if stats is not None else value_stats(df, col)
    n = stats[0]
    if n == 0:
        return None
    a = value_at_rank(df, col, (n - 1) // 2, stats)
    if n % 2 == 1:
        return float(a)
    b = value_at_rank(df, col, n // 2, stats)
    return (float(a) + float(b)) / 2.0


def slice_bounds(df: DataFrame, col: str, slices: int) -> list:
    """Approximate quantile cut points of ``col``, used only to balance slices."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    row = df.agg(F.percentile_approx(col, probs, 10_000).alias("q")).first()
    qs = row["q"] or []
    return sorted(set(q for q in qs if q is not None))


def slice_index_desc(c: Column, bounds: list) -> Column:
    """Slice number in descending key order: the number of cut points above the key."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b > c)).cast("int")


def running_totals_desc(df: DataFrame, key: str, cols: list[str], slices: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows with key >= this row's key.

    ``df`` must hold one row per distinct key (group by the key first, so that
    ties move together). Rows are cut into slices by approximate quantiles of
    the key; each slice is summed in its own window partition, and slice
    offsets come from a table with one row per slice.
    """
    bounds = slice_bounds(df, key, slices or default_slices(df))
    sliced = df.withColumn("_slice", slice_index_desc(F.col(key), bounds))
    w = Window.partitionBy("_slice").orderBy(F.col(key).desc()).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.select("*", *[F.sum(c).over(w).alias(f"_local_{c}") for c in cols])
    totals = sliced.groupBy("_slice").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    # One row per slice: a window over it is tiny.
    wo = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", *[F.coalesce(F.sum(f"_tot_{c}").over(wo), F.lit(0)).alias(f"_off_{c}") for c in cols]
    )
    out = local.join(F.broadcast(offsets), "_slice")
    return out.select(
        *df.columns, *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols]
    )


def dense_rank_ids(df: DataFrame, col: str, slices: int | None = None) -> DataFrame:
    """Map the distinct values of ``col`` to 0..n-1 in ascending order, without gaps.

    Slices by approximate quantiles, numbers ids within each slice, and shifts
    each slice by the number of ids in the slices before it.
    """
    ids = df.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()
    bounds = slice_bounds(ids, "id", slices or default_slices(ids))
    # Ascending slice order = reversed descending order.
    asc_slice = F.lit(len(bounds)) - slice_index_desc(F.col("id"), bounds)
    sliced = ids.withColumn("_slice", asc_slice)
    w = Window.partitionBy("_slice").orderBy("id")
    local = sliced.withColumn("_local", F.row_number().over(w) - 1)
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_slice").select(
        "id", (F.col("_local") + F.col("_off")).cast("int").alias("idx")
    )


# Target rows per slice when numbering a whole table.
ROWS_PER_SLICE = 2_000_000
MAX_QUANTILE_SLICES = 1024


def default_slices(df: DataFrame) -> int:
    """Quantile slices for a table: one per shuffle partition, at least 16."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(16, min(parts, MAX_QUANTILE_SLICES))


def global_row_number(df: DataFrame, key: str, then: list[str] | None = None,
                      name: str = "row_number", slices: int | None = None, uniform: bool = False) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ascending (key, *then) order over the whole table.

    Rows are cut into slices of ``key`` (equal keys always share a slice),
    numbered within their slice, and shifted by the sizes of the slices
    before them, so no single task orders everything. With ``uniform`` the
    numeric key is cut into equal-width ranges, as many as the row count
    needs; that suits hashes only. Otherwise approximate quantiles cut it, which
    a single outlier (a wrong clock, say) can't upset.
    """
    then = then or []
    if uniform:
        n, lo, hi = value_stats(df, key)
        k = max(16, -(-n // ROWS_PER_SLICE))
        slice_col = F.lit(0) if n == 0 or lo == hi else _bucket_expr(F.col(key), lo, hi, k)
    else:
        bounds = slice_bounds(df, key, slices or default_slices(df))
        slice_col = F.lit(len(bounds)) - slice_index_desc(F.col(key), bounds)
    sliced = df.withColumn("_slice", slice_col)
    w = Window.partitionBy("_slice").orderBy(F.col(key), *[F.col(c) for c in then])
    local = sliced.withColumn("_local", F.row_number().over(w))
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    # One row per slice: a window over it is small.
    wo = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_slice")
    return out.select(*df.columns, (F.col("_local") + F.col("_off")).cast("bigint").alias(name))


# Groups larger than this are numbered slice by slice rather than in one task.
HOT_GROUP_ROWS = 4_000_000
HOT_SLICES = 64


def running_count(df: DataFrame, partition: list[str], order: list, name: str, slice_col: str,
                  hot_rows: int = HOT_GROUP_ROWS, slices: int = HOT_SLICES) -> DataFrame:
    """Add ``name`` = number of rows of the same group earlier in ``order`` (0-based).

    ``order`` must start with ``slice_col`` ascending. Ordinary groups use one
    window partition each. Groups with more than ``hot_rows`` rows are cut
    into ranges of ``slice_col`` by their own approximate quantiles (equal
    values always share a range, so ties are ordered exactly), numbered within
    each range, and shifted by the sizes of the ranges before it.
    """
    sizes = df.groupBy(*partition).agg(F.count(F.lit(1)).alias("_size"))
    hot = sizes.where(F.col("_size") > hot_rows).select(*partition)
    hot_keys = hot.limit(1).count()
    w = Window.partitionBy(*partition).orderBy(*order)
    if hot_keys == 0:
        return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))
    # Hot keys number at most rows / hot_rows, so this table stays small.
    from clickcart.session import materialize

    hot = materialize(hot.withColumn("_hot", F.lit(True)))
    marked = df.join(F.broadcast(hot), partition, "left")
    cold = marked.where(F.col("_hot").isNull()).drop("_hot")
    cold = cold.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))
    hot_rows_df = marked.where(F.col("_hot").isNotNull()).drop("_hot")
    probs = [i / slices for i in range(1, slices)]
    cuts = materialize(hot_rows_df.groupBy(*partition).agg(
        F.percentile_approx(slice_col, probs, 10_000).alias("_cuts")))
    sliced = hot_rows_df.join(F.broadcast(cuts), partition).withColumn(
        "_slice", F.size(F.filter(F.col("_cuts"), lambda b: b < F.col(slice_col)))).drop("_cuts")
    ws = Window.partitionBy(*partition, "_slice").orderBy(*order)
    local = sliced.withColumn("_local", F.row_number().over(ws) - 1)
    slice_sizes = sliced.groupBy(*partition, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    # One row per (hot key, slice): a window over it is small.
    wo = Window.partitionBy(*partition).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_sizes.select(*partition, "_slice", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    hot_out = local.join(F.broadcast(offsets), [*partition, "_slice"]).withColumn(
        name, (F.col("_local") + F.col("_off")).cast("bigint")).drop("_local", "_off", "_slice")
    return cold.unionByName(hot_out.select(*cold.columns))
