"""Exact n-gram Jaccard join: which documents share 80% of their five-word shingles.

Equal shingle sets are merged first, so copies cost one row each. Sets then meet in
tiles, where only sets that agree on a group of minhash values and have similar
sizes are compared. In a tile, bitmaps that hold the parity of the hashed shingles
are compared first: the bits in which two bitmaps differ bound their overlap from
above. Pairs that could still reach the threshold are settled by intersecting the
sorted shingle arrays.

Large families of near copies would make many pairs. Each set is therefore first
compared with the oldest and the newest set that it often meets, then with the
closest set outside its component,
and only then are all remaining pairs between different components compared.
Pairs within a component can't change the result.

A pair at exactly the threshold meets in no tile with a chance of 1 in 10^9, and
similar pairs with a still smaller one; two different shingles count as equal with
a chance of 1 in 10^14.

Defined results: a null or empty text, or one without words, has no shingles and
is its own component; a text with fewer words than a shingle counts as one shingle;
repeated rows of a document id are fine; ties in similarity don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm.components import connected_components
from clickcart.llm.words import Texts, mix, slices, windows
from clickcart.session import materialize, ship_package

WORDS = 5
PERCENT = 80
# 52 keys of 5 minhash values each: (1 - 0.8^5)^52 leaves 1 pair in 10^9.
KEYS, VALUES = 52, 5
TILE = 1000  # sets from each side
_LEAST_BITS, _MOST_BITS = 64, 4096
_ELEMENT = 6  # bytes kept of each shingle hash in exact sets

_FACTORS = mix(np.arange(1, KEYS * VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin."""
    words, firsts = texts.word_hashes(lower=True)
    values, begins = windows(words, firsts, WORDS)
    counts = np.diff(firsts)
    out, ends = [], np.zeros(len(texts) + 1, dtype=np.int64)
    for n in range(len(texts)):
        if counts[n] >= WORDS:
            own = np.sort(values[begins[n]:begins[n + 1]])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif counts[n]:
            short = words[firsts[n]:firsts[n + 1]]
            with np.errstate(over="ignore"):
                own = mix((mix(short + np.arange(1, len(short) + 1, dtype=np.uint64))).sum(keepdims=True)
                          + np.uint64(len(short)))
        else:
            own = short = words[:0]
        out.append(own)
        ends[n + 1] = ends[n] + len(own)
    return np.concatenate([*out, np.zeros(0, np.uint64)]), ends


def _bitmap_sizes(counts: np.ndarray) -> np.ndarray:
    """Bits of each set's bitmap: the next power of two from its size."""
    exact = np.exp2(np.ceil(np.log2(np.maximum(counts, 1))))
    return np.clip(exact, _LEAST_BITS, _MOST_BITS).astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: set size, two hashes of the whole set, tile keys and parity bitmap."""
    for batch in slices(batches):
        values, begins = shingles(Texts(batch.column("text")))
        counts = np.diff(begins)
        full = np.flatnonzero(counts)
        keys = np.zeros((len(full), KEYS), dtype=np.uint64)
        hashes = np.zeros((2, len(counts)), dtype=np.uint64)
        if len(full):
            heads = begins[:-1][full]
            hashes[0, full] = np.add.reduceat(mix(values), heads)
            hashes[1, full] = np.add.reduceat(mix(values ^ np.uint64(0x5BD1E995)), heads)
            for k in range(KEYS):
                key = np.full(len(full), k + 1, dtype=np.uint64)
                for factor in _FACTORS[k * VALUES:(k + 1) * VALUES]:
                    key = mix(key + np.minimum.reduceat(values * factor, heads))
                keys[:, k] = key
        sizes = _bitmap_sizes(counts)
        base = np.concatenate(([0], np.cumsum(sizes)))
        owners = np.repeat(np.arange(len(counts)), counts)
        bits = np.bincount(base[owners] + ((values >> np.uint64(11)) & (sizes[owners] - 1).astype(np.uint64)).astype(
            np.int64), minlength=base[-1]) & 1
        packed = np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()
        ends = np.zeros(len(counts) + 1, dtype=np.int32)
        ends[full + 1] = KEYS
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(counts), pa.array(hashes[0].view(np.int64)),
            pa.array(hashes[1].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))),
            pa.array([packed[a // 8:b // 8] for a, b in zip(base[:-1], base[1:])], pa.binary())],
            names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "bitmap"])


def _exact_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, the sorted shingle array with the leading bytes of each hash."""
    for batch in slices(batches):
        values, begins = shingles(Texts(batch.column("text")))
        packed = np.ascontiguousarray(values.byteswap().view(np.uint8).reshape(-1, 8)[:, :_ELEMENT]).tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"),
             pa.array([packed[a * _ELEMENT:b * _ELEMENT] for a, b in zip(begins[:-1], begins[1:])], pa.binary())],
            names=["doc_id", "elements"])


def _elements(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // _ELEMENT, 8), dtype=np.uint8)
    out[:, :_ELEMENT] = np.frombuffer(packed, np.uint8).reshape(-1, _ELEMENT)
    return out.view(">u8").ravel().astype(np.uint64)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sorted arrays overlap enough."""
    for batch in batches:
        keep, last, left = [], None, None
        for a, b in zip(batch.column("a_elements"), batch.column("b_elements")):
            a = a.as_py()
            if a != last:
                last, left = a, _elements(a)
            right = _elements(b.as_py())
            joined = np.concatenate([left, right])
            joined.sort(kind="stable")  # merges the two sorted runs
            both = int(np.count_nonzero(joined[1:] == joined[:-1]))
            keep.append(100 * both >= PERCENT * (len(joined) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _overlap_bounds(words: np.ndarray, counts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The most shingles that sets ``a`` and ``b`` can share, from their bitmaps and sizes."""
    out = np.empty(len(a), dtype=np.int64)
    step = max(1, (1 << 20) // words.shape[1])
    for at in range(0, len(a), step):
        i, j = a[at:at + step], b[at:at + step]
        differ = np.bitwise_count(words[i] ^ words[j]).sum(axis=1, dtype=np.int64)
        out[at:at + step] = (counts[i] + counts[j] - differ) // 2
    return out


def _fold(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as 64-bit words, all of the shortest one's length: halves of longer ones are combined."""
    least = min(map(len, bitmaps))
    out = np.empty((len(bitmaps), least // 8), dtype=np.uint64)
    for n, bits in enumerate(bitmaps):
        out[n] = np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, least // 8), axis=0)
    return out


def _compare_tile(ids, counts, roots, left, bitmaps, nearest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a tile, from different components, that can reach the threshold."""
    a, b = np.triu_indices(len(ids), 1)
    small, large = np.minimum(counts[a], counts[b]), np.maximum(counts[a], counts[b])
    # Pairs within one side belong to the tile that pairs this side with itself.
    use = (roots[a] != roots[b]) & (100 * small >= PERCENT * large) & ((left[a] != left[b]) | left.all())
    a, b = a[use], b[use]
    if not len(a):
        return ids[:0], ids[:0]
    bound = _overlap_bounds(_fold(bitmaps), counts, a, b)
    use = (100 + PERCENT) * bound >= PERCENT * (counts[a] + counts[b])
    a, b, bound = a[use], b[use], bound[use]
    if nearest and len(a):
        # For each set its closest partner: the one whose bound is largest for their sizes.
        closeness = bound / (counts[a] + counts[b])
        who = np.concatenate([a, b])
        order = np.lexsort((-np.concatenate([closeness, closeness]), who))
        best = order[np.concatenate(([True], who[order][1:] != who[order][:-1]))] % len(a)
        best = np.unique(best)
        a, b = a[best], b[best]
    return np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])


def _compare_tiles(nearest: bool):
    """Compare each tile of a stream of rows sorted by tile."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables(
                [rest, pa.Table.from_batches([batch])])
            rest = yield from _complete_tiles(table, nearest, final=False)
        if rest is not None:
            yield from _complete_tiles(rest, nearest, final=True)

    return compare


def _complete_tiles(table: pa.Table, nearest: bool, final: bool):
    """Compare all tiles but the last, which may go on in the next batch; return its rows."""
    table = table.combine_chunks()
    if not table.num_rows:
        return table
    tile = table.column("tile").to_numpy()
    cuts = np.concatenate(([0], np.flatnonzero(tile[1:] != tile[:-1]) + 1, [len(tile)]))
    ids, counts, roots, left = (table.column(c).to_numpy() for c in ("rep", "n_shingles", "root", "lower"))
    bitmaps = table.column("bitmap").to_pylist()
    stop = len(cuts) - 1 if final else len(cuts) - 2
    found = [_compare_tile(ids[s:e], counts[s:e], roots[s:e], left[s:e], bitmaps[s:e], nearest)
             for s, e in zip(cuts[:stop], cuts[1:stop + 1]) if e - s > 1]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[k] for f in found])) for k in (0, 1)],
                                         names=["a", "b"])
    return None if final else table.slice(cuts[stop])


def _tiles(meetings: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows of all tiles in which sets of different components meet.

    The sets that share a key are cut by size into bands, and bands into blocks of
    about ``TILE`` sets. A tile pairs two blocks of one band or of neighbouring ones.
    """
    placed = (meetings.join(roots.withColumnRenamed("node", "rep"), "rep", "left")
              .withColumn("root", F.coalesce("root", "rep")))
    mixed = placed.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi")
    band = F.floor(F.log("n_shingles") / float(np.log(100 / PERCENT)))
    open_rows = placed.join(mixed.select("key"), "key", "left_semi").withColumn("band", band)
    filled = open_rows.groupBy("key", "band").agg(
        F.ceil(F.count(F.lit(1)) / TILE).alias("blocks"), F.min("root").alias("lo"), F.max("root").alias("hi"),
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    next_to = lambda step, name: filled.select("key", (F.col("band") + step).alias("band"), F.struct(
        "blocks", "lo", "hi", "least", "most").alias(name))
    around = (filled.join(next_to(-1, "above"), ["key", "band"], "left")
              .join(next_to(1, "below"), ["key", "band"], "left"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    # A set goes to a tile only if it can meet another component and a similar size there.
    tile = F.expr(f"""
        explode(concat(
          transform(if(lo < hi, sequence(0L, blocks - 1), array()),
                    o -> struct(band AS band, 0 AS up, least(block, o) AS p, greatest(block, o) AS q,
                                block <= o AS lower)),
          transform(if(least(lo, above.lo) < greatest(hi, above.hi) AND 100 * n_shingles >= {PERCENT} * above.least,
                       sequence(0L, above.blocks - 1), array()),
                    o -> struct(band AS band, 1 AS up, block AS p, o AS q, true AS lower)),
          transform(if(least(lo, below.lo) < greatest(hi, below.hi) AND 100 * below.most >= {PERCENT} * n_shingles,
                       sequence(0L, below.blocks - 1), array()),
                    o -> struct(band - 1 AS band, 1 AS up, o AS p, block AS q, false AS lower))))""")
    spread = open_rows.join(around, ["key", "band"]).withColumn("block", block)
    return (spread.select("key", "rep", "root", "n_shingles", tile.alias("t"))
            .select(F.xxhash64("key", "t.band", "t.up", "t.p", "t.q").alias("tile"), "rep", "root", "n_shingles",
                    "t.lower")
            .join(sets.select("rep", "bitmap"), "rep"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 80%, directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of
    the group) and ``same_set_as`` (the smallest ``doc_id`` with an equal set).
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    sketches = materialize(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, bitmap binary"))
    alike = ["set_a", "set_b", "n_shingles"]
    first = sketches.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("rep"))
    sets = materialize(first.join(
        sketches.select(F.col("doc_id").alias("rep"), "keys", "bitmap").dropDuplicates(["rep"]), "rep"))

    met = sets.select("rep", "n_shingles", F.explode("keys").alias("key"))
    shared = met.groupBy("key").agg(F.min("rep").alias("pivot"), F.max("rep").alias("most")).where("pivot < most")
    meetings = materialize(met.join(shared, "key"))

    involved = meetings.select(F.col("rep").alias("doc_id")).distinct()
    exact = materialize(docs.dropDuplicates(["doc_id"]).join(involved, "doc_id", "left_semi")
                        .mapInArrow(_exact_sets, "doc_id long, elements binary"))

    def settle(pairs: DataFrame) -> DataFrame:
        side = lambda s: exact.select(F.col("doc_id").alias(s), F.col("elements").alias(f"{s}_elements"))
        return pairs.join(side("b"), "b").join(side("a"), "a").select(
            "a", "b", "a_elements", "b_elements").mapInArrow(_linked, "a long, b long")

    def usual(partner: str) -> DataFrame:
        """Each set with the partner it shares most keys with."""
        return (meetings.where(F.col(partner) != F.col("rep")).groupBy("rep", partner).agg(F.count(F.lit(1)).alias("n"))
                .groupBy("rep").agg(F.max_by(partner, F.struct("n", -F.col(partner))).alias("other"))
                .select(F.least("rep", "other").alias("a"), F.greatest("rep", "other").alias("b")))

    links = materialize(settle(usual("pivot").union(usual("most")).distinct()))
    roots = connected_components(links)
    for nearest in (True, False):
        tiles = _tiles(meetings, sets, roots)
        pairs = (tiles.repartition("tile").sortWithinPartitions("tile")
                 .select("tile", "rep", "root", "n_shingles", "lower", "bitmap")
                 .mapInArrow(_compare_tiles(nearest), "a long, b long").distinct())
        links = links.union(materialize(settle(materialize(pairs))))
        roots = connected_components(links)

    grouped = first.join(roots, F.col("rep") == F.col("node"), "left").select(
        *alike, "rep", F.coalesce("root", "rep").alias("root"))
    return sketches.join(grouped, alike, "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce("rep", "doc_id").alias("same_set_as"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
