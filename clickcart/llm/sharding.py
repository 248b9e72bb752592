"""Cut a table into shards along a Hilbert curve through its metadata.

Each metadata dimension is quantised to a few levels that hold about equal numbers
of rows and keep their order. The levels are the coordinates of a cell, and a Hilbert
curve visits all cells so that neighbours on the curve are neighbours in every
dimension. Rows sorted by their place on the curve are cut into runs of nearly equal
bytes. A shard then covers a small range in each dimension at once, so filters on any
of them can skip most files.

No step orders all rows in one task: sizes are summed per cell and per block of a
cell, and a row's place in the whole order follows from the sums before it.

Defined results: a null text counts as empty; a null dimension comes first in its
order; rows equal in every dimension are ordered by a hash of ``doc_id``, then by
``doc_id``; with fewer rows than shards, some shards are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcart.operators.joins import join_dimension
from clickcart.session import materialize

SHARDS = 24
BITS = 4  # 16 levels in each dimension
BLOCK_ROWS = 200_000
EMPTY_ROW_BYTES = 8
NAME_RANGES = 64
BROADCAST_NAMES = 200_000


def with_name_order(rows: DataFrame, column: str, place: str) -> DataFrame:
    """Add ``place``: how many rows have a name in ``column`` that comes before this row's; null for null names.

    Names are compared in full. They are counted first, so one name is one row however common it is.
    """
    names = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    ranges = materialize(names.repartitionByRange(NAME_RANGES, column).withColumn("range", F.spark_partition_id()))
    inside = Window.partitionBy("range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    along = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = ranges.groupBy("range").agg(F.sum("n").alias("n")).select("range", F.sum("n").over(along).alias("start"))
    places = ranges.withColumn("own", F.sum("n").over(inside)).join(F.broadcast(starts), "range").select(
        column, (F.coalesce("start", F.lit(0)) + F.coalesce("own", F.lit(0))).cast("double").alias(place))
    return join_dimension(rows, places, column, "left", BROADCAST_NAMES)


def hilbert_index(axes: list[str], bits: int) -> Column:
    """Place on the Hilbert curve of the cell whose coordinates are ``axes`` (``bits`` bits each).

    Skilling's method: walking down from the top bit, reflect or swap the lower bits
    of the coordinates, then read the Gray code of the result bit by bit.
    """
    n = len(axes)
    start = F.array(*(F.col(a).cast("long") for a in axes))

    def turn(x: Column, level: Column) -> Column:
        low = level - 1
        axis = [F.element_at(x, i + 1) for i in range(n)]
        for i in range(n):
            reflect = axis[i].bitwiseAND(level) != 0
            swap = F.when(reflect, 0).otherwise(axis[0].bitwiseXOR(axis[i]).bitwiseAND(low))
            first = axis[0].bitwiseXOR(F.when(reflect, low).otherwise(swap))
            if i:
                axis[i] = axis[i].bitwiseXOR(swap)
            axis[0] = first
        return F.array(*axis)

    levels = F.array(*(F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1)))
    turned = F.aggregate(levels, start, turn)
    # Gray encoding: each coordinate takes in the one before it; the last one's bits then correct all.
    gray = F.aggregate(turned, F.array().cast("array<long>"), lambda done, v: F.concat(done, F.array(
        v.bitwiseXOR(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0).cast("long"))))))
    last = F.element_at(gray, -1)
    correction = F.aggregate(levels, F.lit(0).cast("long"), lambda t, level: F.when(
        last.bitwiseAND(level) != 0, t.bitwiseXOR(level - 1)).otherwise(t))
    index = F.lit(0).cast("long")
    for b in range(bits - 1, -1, -1):
        for i in range(1, n + 1):
            bit = F.shiftright(F.element_at(gray, i).bitwiseXOR(correction), b).bitwiseAND(F.lit(1).cast("long"))
            index = index * 2 + bit
    return index


def _levels(rows: DataFrame, axes: list[str]) -> DataFrame:
    """Replace each numeric dimension by its level: the number of quantiles below it."""
    steps = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    cuts = rows.agg(*(F.percentile_approx(a, steps, 10_000).alias(a) for a in axes)).first()
    for a in axes:
        level = F.lit(0)
        for cut in sorted(set(cuts[a] or [])):
            level = level + F.when(F.col(a) >= cut, 1).otherwise(0)
        rows = rows.withColumn(a, F.when(F.col(a).isNull(), 0).otherwise(level))
    return rows


def shard_along_curve(rows: DataFrame, axes: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` to rows with ``doc_id``, ``size`` and numeric ``axes``."""
    cells = _levels(rows, axes)
    # The curve is computed once for each cell, of which there are at most 2^(bits * dimensions).
    curve = materialize(cells.groupBy(*axes).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "curve_index", hilbert_index(axes, BITS)).withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS)))
    placed = materialize(cells.join(F.broadcast(curve.drop("n")), axes).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).drop("blocks", *axes))

    blocks = placed.groupBy("curve_index", "block").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    totals = blocks.groupBy("curve_index").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
    along = Window.orderBy("curve_index").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("curve_index").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    cell_start = totals.select("curve_index", before("bytes", along).alias("cell_bytes"), before("n", along).alias("cell_n"))
    starts = blocks.select("curve_index", "block", before("bytes", inside).alias("block_bytes"),
                           before("n", inside).alias("block_n")).join(F.broadcast(cell_start), "curve_index").select(
        "curve_index", "block", (F.col("cell_bytes") + F.col("block_bytes")).alias("bytes_before"),
        (F.col("cell_n") + F.col("block_n")).alias("rows_before"))

    total = placed.agg(F.sum("size")).first()[0] or 1
    order = Window.partitionBy("curve_index", "block").orderBy("doc_id", "row_key")
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (placed.withColumn("row_key", F.monotonically_increasing_id())
              .withColumn("own_bytes", before("size", upto)).withColumn("own_n", F.row_number().over(order) - 1)
              .join(starts, ["curve_index", "block"])
              # A row belongs to the shard in which the middle of its bytes lies.
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(
                  (F.col("bytes_before") + F.col("own_bytes") + F.col("size") / 2) * shards / total)).cast("int"))
              .withColumn("place", F.col("rows_before") + F.col("own_n")))
    ranked = materialize(ranked.drop("row_key", "own_bytes", "own_n", "bytes_before", "rows_before", "block"))
    first = ranked.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return ranked.join(F.broadcast(first), "shard").withColumn("slot", F.col("place") - F.col("first")).drop(
        "place", "first")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, ordered by source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + EMPTY_ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), "source", "lang").withColumn("by_size", F.log2("size"))
    docs = with_name_order(with_name_order(materialize(docs), "source", "by_source"), "lang", "by_language")
    return shard_along_curve(materialize(docs.drop("source", "lang")), ["by_source", "by_language", "by_size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index")
