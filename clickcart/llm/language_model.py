"""Score texts with an n-gram language model kept in Elias-Fano tries.

The model is trained on word counts of the whole corpus and keeps every n-gram that
occurs ``MIN_COUNT`` times, so it grows with the corpus. It is cut into partitions by
the hash of an n-gram's first two words, as many as keep each small. A partition's trie
has these word pairs as roots and the words that follow them as leaves. Rising pointers
tell where the leaves of each root begin. Roots, pointers and leaves are sequences in
Elias-Fano coding, a few bits for each value, and are searched in that form.

The probability of a word after its context is its discounted share there, if the
n-gram is kept, plus the context's left-over weight times the probability after the
shorter context; the shortest one is the smoothed share ``(c + 1) / (N + V + 1)``.
In logarithms this is a sum with one term for each word, pair and triple of a text,
so the terms can be looked up apart from each other. Pairs and triples travel to their
partition in packed blocks, to be counted and to be looked up, and come back as one sum
for each text of a block. Partitions with very common pairs are looked up in several
tasks. Common words are looked up in memory and travel as small numbers; all others are
looked up by a join and travel as hashes.

Defined results: null and empty texts consist of the end token alone; without
training rows every word has probability 1; repeated rows get equal results.
"""

from __future__ import annotations

import io
import os
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructType

from clickcart.llm.words import Texts, mix, slices
from clickcart.session import materialize, scratch_tables, ship_package

MIN_COUNT = 2
VOCABULARY_SHARE = 2e-7  # words as common as this are looked up in memory: at most 5 million
PARTITION_TOKENS = 3_000_000
BLOCK_TOKENS = 1_000_000  # so many travel together
DISCOUNT = 0.75
_STEP = 2048  # quantised values are multiples of 1 / 2048 of log10
_END = np.uint64(0x9E3779B97F4A7C15)  # the end token
_NOTHING = np.uint64(1)  # in place of a third word, where a text ends after a pair
_FIRST_CODE = 2


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end token, and where each text's begin."""
    words, firsts = texts.word_hashes(lower=True)
    return np.insert(words, firsts[1:], _END), firsts + np.arange(len(firsts))


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first + second * _END)


def ngrams(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word pair's text, hash and two words, and the word that follows or ``_NOTHING``."""
    inner = np.ones(len(words), dtype=bool)
    inner[firsts[1:] - 1] = False  # no pair starts at an end token
    starts = np.flatnonzero(inner)
    third = np.append(words, _NOTHING)[starts + 2]
    third[~np.append(inner, False)[starts + 1]] = _NOTHING
    owners = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts) - 1)
    return owners, pair_hash(words[starts], words[starts + 1]), words[starts], words[starts + 1], third


def pack(numbers: np.ndarray, *words: np.ndarray) -> bytes:
    """Compress 32-bit ``numbers`` with equally long columns of words: small codes or hashes."""
    joined = np.concatenate(words)
    long = joined >> np.uint64(32) > 0
    short = np.concatenate((numbers.astype(np.uint32), np.where(long, 0, joined).astype(np.uint32)))
    # Equal bytes of all values side by side compress best.
    raw = short.view(np.uint8).reshape(-1, 4).T.tobytes() + joined[long].tobytes()
    return np.array([len(numbers), len(short), len(raw)]).tobytes() + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(data: bytes) -> list[np.ndarray]:
    count, size, raw_size = np.frombuffer(data, np.int64, 3).tolist()
    raw = pa.decompress(memoryview(data)[24:], decompressed_size=raw_size, codec="zstd", asbytes=True)
    short = np.ascontiguousarray(np.frombuffer(raw, np.uint8, 4 * size).reshape(4, size).T).view(np.uint32).ravel()
    words = short[count:].astype(np.uint64)
    words[words == 0] = np.frombuffer(raw[4 * size:], np.uint64)
    return [short[:count], *words.reshape(-1, count)]


class EliasFano:
    """A rising sequence of integers, coded in about 2 + log2(largest / length) bits each.

    The upper bits of all values form a bit vector with a one for each value and a
    zero after each possible upper part. ``starts`` is built from it when the sequence
    is opened, and tells how many values have a smaller upper part.
    """

    def __init__(self, lower_bits: int, low: np.ndarray, high: np.ndarray):
        self.lower_bits, self.low, self.high = lower_bits, low, high
        zeros = np.flatnonzero(np.unpackbits(~high, bitorder="little"))
        self.starts = np.concatenate(([0], zeros - np.arange(len(zeros)))).astype(np.int32)

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        most = int(values[-1]) if len(values) else 0
        bits = max(0, (most // max(len(values), 1)).bit_length() - 1)
        upper = (values >> np.uint64(bits)).astype(np.int64)
        vector = np.zeros((len(values) + (most >> bits) + 2 + 7) // 8 * 8, dtype=np.uint8)
        vector[upper + np.arange(len(values))] = 1
        low = values & np.uint64((1 << bits) - 1)
        return cls(bits, low.astype(np.uint32 if bits <= 32 else np.uint64), np.packbits(vector, bitorder="little"))

    def values(self) -> np.ndarray:
        upper = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(len(self.low))
        return upper.astype(np.uint64) << np.uint64(self.lower_bits) | self.low

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value in the sequence, or -1: successor search among values with its upper part."""
        if not len(self.low):
            return np.full(len(values), -1, dtype=np.int64)
        upper = np.minimum(values >> np.uint64(self.lower_bits), np.uint64(len(self.starts) - 2)).astype(np.int64)
        place, stop = self.starts[upper], self.starts[upper + 1]
        wanted = (values - (upper.astype(np.uint64) << np.uint64(self.lower_bits)))
        out = np.full(len(values), -1, dtype=np.int64)
        open_ = np.flatnonzero(place < stop)
        low, end, wanted = place[open_], stop[open_], wanted[open_]
        while (narrow := low + 1 < end).any():
            middle = (low + end) // 2
            ahead = narrow & (self.low[middle] <= wanted)
            low, end = np.where(ahead, middle, low), np.where(narrow & ~ahead, middle, end)
        found = self.low[low] == wanted
        out[open_[found]] = low[found]
        return out


def _quantise(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.round(log10 * _STEP), -32768, 32767).astype(np.int16)


@dataclass
class Trie:
    """The n-grams of one partition with their terms.

    The leaves of root ``r`` stand at the places from ``pointers[r]`` to ``pointers[r + 1]``.
    Each is the number of its word plus the root's base, which lies above all earlier leaves.
    """

    roots: EliasFano  # hashes of word pairs
    root_terms: np.ndarray
    words: np.ndarray  # sorted words that follow
    pointers: EliasFano
    leaves: EliasFano
    leaf_terms: np.ndarray

    def __post_init__(self):
        self.begins = self.pointers.values().astype(np.int64)
        self.bases = np.zeros(len(self.begins), dtype=np.uint64)
        later = self.begins > 0
        self.bases[later] = self.leaves.values()[self.begins[later] - 1] + np.uint64(1)

    @classmethod
    def build(cls, pair: np.ndarray, word: np.ndarray, term: np.ndarray) -> Trie:
        """From n-grams in any order; ``word`` is ``_NOTHING`` for the pairs themselves."""
        follows = word != _NOTHING
        order = np.argsort(pair[~follows])
        roots = pair[~follows][order]
        words, number = np.unique(word[follows], return_inverse=True)
        owner = np.searchsorted(roots, pair[follows])
        by_owner = np.lexsort((number, owner))
        owner, number = owner[by_owner], number[by_owner]
        begins = np.searchsorted(owner, np.arange(len(roots) + 1))
        spans = np.zeros(len(roots) + 1, dtype=np.int64)  # what each root adds to the next one's base
        full = np.flatnonzero(np.diff(begins))
        spans[full + 1] = number[begins[full + 1] - 1] + 1
        return cls(EliasFano.build(roots), _quantise(term[~follows][order]), words, EliasFano.build(begins.astype(np.uint64)),
                   EliasFano.build((np.cumsum(spans)[owner] + number).astype(np.uint64)), _quantise(term[follows][by_owner]))

    def terms(self, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Sum of the terms of each pair and of the triple it starts, in steps of quantisation."""
        place = self.roots.find(pair)
        out, known = np.zeros(len(pair), dtype=np.int64), place >= 0
        out[known] = self.root_terms[place[known]]
        if len(self.words):
            number = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            ask = np.flatnonzero(known & (self.words[number] == word))
            root = place[ask]
            leaf = self.leaves.find(self.bases[root] + number[ask].astype(np.uint64))
            own = (leaf >= self.begins[root]) & (leaf < self.begins[root + 1])
            out[ask[own]] += self.leaf_terms[leaf[own]]
        return out

    def dump(self) -> bytes:
        out = io.BytesIO()
        parts = [self.root_terms, self.words, self.leaf_terms]
        for e in (self.roots, self.pointers, self.leaves):
            parts += [np.array(e.lower_bits), e.low, e.high]
        np.savez(out, *parts)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Trie:
        with np.load(io.BytesIO(data)) as f:
            a = [f[f"arr_{k}"] for k in range(12)]
        roots, pointers, leaves = (EliasFano(int(a[k]), *a[k + 1:k + 3]) for k in (3, 6, 9))
        return cls(roots, a[0], a[1], pointers, leaves, a[2])


@dataclass
class Model:
    """What was learned: the words (hash ``key``, ``word`` as it stands in n-grams, ``n``, ``rest``) and the tries.

    ``tries`` has one row (``part``, ``trie``) for each of ``parts`` partitions with n-grams. ``copies``
    tells of partitions with very common pairs into how many tasks their lookups are dealt.
    """

    words: DataFrame
    tries: DataFrame
    total: int
    distinct: int
    parts: int
    copies: dict[int, int]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def summed():
        keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    for batch in slices(batches):
        waiting.append(tokens(Texts(batch.column("text")))[0])
        size += len(waiting[-1])
        if size > 2 * BLOCK_TOKENS:
            yield from summed()
            waiting, size = [], 0
    if waiting:
        yield from summed()


def _share(spark: SparkSession, *columns: np.ndarray) -> Callable:
    """Send equally long columns of 64-bit values to every executor; the result opens them there."""
    handle, path = tempfile.mkstemp(prefix="common-words-", suffix=".npy")
    os.close(handle)
    np.save(path, np.stack([c.view(np.uint64) for c in columns]))
    spark.sparkContext.addFile(path)
    name, empty = os.path.basename(path), not len(columns[0])

    def open_columns() -> np.ndarray:
        return np.zeros((len(columns), 0), np.uint64) if empty else np.load(SparkFiles.get(name), mmap_mode="r")

    return open_columns


def _encode(hashes: np.ndarray, common: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with common ones as their codes; which are common, and their places in ``common``."""
    if not len(common):
        return hashes, np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    place = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    known = common[place] == hashes
    return np.where(known, codes[place], hashes), known, place


def _name_words(open_codes: Callable) -> Callable:
    """Add the column ``word``: how a word stands in n-grams."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, codes = open_codes()
        for batch in batches:
            words, _, _ = _encode(batch.column("key").to_numpy().view(np.uint64), common, codes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(words.view(np.int64))], names=["key", "n", "word"])

    return name


def _by_part(parts: int, pair: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The partitions of the given pairs, each with the places of its pairs."""
    part = np.mod(pair.view(np.int64), parts).astype(np.uint16 if parts <= 1 << 16 else np.int64)  # short ones sort faster
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        yield int(p), order[cuts[p]:cuts[p + 1]]


def _summed(waiting: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Distinct n-grams (three words each) with their counts. Empties the list, so that its memory can be used again."""
    columns = [np.concatenate(c) for c in zip(*waiting)]
    waiting.clear()
    key = pair_hash(pair_hash(columns[0], columns[1]), columns[2])
    order = np.argsort(key)
    key = key[order]
    begins = np.flatnonzero(np.concatenate((np.ones(len(key[:1]), bool), key[1:] != key[:-1])))
    n = columns.pop()
    n = np.add.reduceat(n[order], begins) if len(begins) else n
    order = order[begins]
    for k, column in enumerate(columns):
        columns[k] = column[order]
    return [*columns, n]


def _count_ngrams(open_codes: Callable, parts: int) -> Callable:
    """Per block of texts, the distinct n-grams of each partition with their counts, packed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, codes = open_codes()
        waiting, size = [], 0

        def packed():
            *words, n = _summed(waiting)
            for p, at in _by_part(parts, pair_hash(words[0], words[1])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p], pa.int32()), pa.array([pack(n[at], *(w[at] for w in words))], pa.binary())],
                    names=["part", "grams"])

        for batch in slices(batches):
            hashes, firsts = tokens(Texts(batch.column("text")))
            _, _, *words = ngrams(_encode(hashes, common, codes)[0], firsts)
            waiting.append((*words, np.ones(len(words[0]), np.uint32)))
            size += len(hashes)
            if size > BLOCK_TOKENS:
                yield from packed()
                size = 0
        if waiting:
            yield from packed()

    return count


def _keep_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the blocks of a partition.

    Returns kept pairs with their words, count and left-over weight, and kept triples with their last
    word, the pair of their last two words and their share in the first pair relative to its left-over weight.
    """
    waiting, size, done = [], 0, 0
    for batch in batches:
        for data in batch.column("grams"):
            n, first, second, third = unpack(data.as_py())
            waiting.append((first, second, third, n.astype(np.int64)))
            size += len(n)
            if size > 2 * done + BLOCK_TOKENS:  # repeated n-grams take no more memory than distinct ones
                waiting = [_summed(waiting)]
                size = done = len(waiting[0][0])
    if not waiting:
        return
    first, second, third, n = _summed(waiting)
    pair = pair_hash(first, second)
    _, at, owner = np.unique(pair, return_index=True, return_inverse=True)
    whole = np.bincount(owner, weights=n).astype(np.int64)
    triple = np.flatnonzero((third != _NOTHING) & (n >= MIN_COUNT))
    rest = 1 - np.bincount(owner[triple], weights=n[triple] - DISCOUNT, minlength=len(at)) / whole
    kept = np.flatnonzero(whole >= MIN_COUNT)
    weight = (n[triple] - DISCOUNT) / whole[owner[triple]] / rest[owner[triple]]
    pairs = [pair[at[kept]], first[at[kept]], second[at[kept]], whole[kept]]
    triples = [pair[triple], third[triple], pair_hash(second[triple], third[triple])]
    table = pa.concat_tables([
        pa.table([*(c.view(np.int64) for c in pairs), rest[kept].astype(np.float32)],
                 names=["pair", "first", "second", "n", "weight"]),
        pa.table([*(c.view(np.int64) for c in triples), weight.astype(np.float32)],
                 names=["pair", "word", "shorter", "weight"])], promote_options="default")
    table = table.select(["pair", "first", "second", "n", "word", "shorter", "weight"])
    yield from table.to_batches(max_chunksize=100_000)


def _build_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One trie of all n-grams of a task, which are those of one partition."""
    if batches := [b for b in batches if b.num_rows]:
        table = pa.Table.from_batches(batches)
        pair, word = (table[c].to_numpy().view(np.uint64) for c in ("pair", "word"))
        trie = Trie.build(pair, word, table["term"].to_numpy())
        yield pa.RecordBatch.from_arrays([batches[0].column("part")[:1], pa.array([trie.dump()], pa.binary())],
                                         names=["part", "trie"])


def train(texts: DataFrame) -> Model:
    """Train on the column ``text``."""
    spark = texts.sparkSession
    ship_package(spark)
    texts = texts.select("text")
    with scratch_tables(spark) as write:
        counts = write(texts.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
        total, distinct = map(int, counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first())
        parts = max(spark.sparkContext.defaultParallelism, total // PARTITION_TOKENS + 1)

        # The most common words get the smallest codes.
        codes = counts.where(F.col("n") >= VOCABULARY_SHARE * total).toPandas()
        codes = codes.sort_values(["n", "key"], ascending=[False, True], ignore_index=True)
        codes["code"] = np.arange(len(codes), dtype=np.int64) + _FIRST_CODE
        codes = codes.iloc[np.argsort(codes["key"].to_numpy(np.int64).view(np.uint64))]
        shared = _share(spark, codes["key"].to_numpy(np.int64), codes["code"].to_numpy(np.int64))

        grams = write(texts.mapInArrow(_count_ngrams(shared, parts), "part int, grams binary")
                      .repartitionById(parts, F.col("part"))
                      .mapInArrow(_keep_ngrams, "pair long, first long, second long, n long, word long, shorter long, "
                                                "weight float"))
        pairs, triples = grams.where("word IS NULL"), grams.where("word IS NOT NULL")
        taken = pairs.groupBy(F.col("first").alias("word")).agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))
        words = materialize(counts.mapInArrow(_name_words(shared), "key long, n long, word long")
                                 .join(taken, "word", "left")
                                 .select("key", "word", "n", (1 - F.coalesce("taken", F.lit(0.0)) / F.col("n")).alias("rest")))
        # The parts of a kept n-gram occur as often as it does, so they are kept too.
        often = words.where(F.col("n") >= MIN_COUNT)
        context = often.select(F.col("word").alias("first"), F.col("n").alias("_n"), F.col("rest").alias("_rest"))
        alone = often.select(F.col("word").alias("second"), ((F.col("n") + 1) / (total + distinct + 1)).alias("_alone"))
        share, shorter = (F.col("n") - DISCOUNT) / F.col("_n"), F.col("_rest") * F.col("_alone")
        two = write(pairs.select("pair", "first", "second", "n", "weight").join(context, "first").join(alone, "second")
                          .select("pair", "n", (share + shorter).cast("float").alias("chance"),
                                  (F.log10(1 + share / shorter) + F.log10("weight")).cast("float").alias("term")))
        three = (triples.select("pair", "word", "shorter", "weight")
                 .join(two.select(F.col("pair").alias("shorter"), "chance"), "shorter")
                 .select("pair", "word", F.log10(1 + F.col("weight") / F.col("chance")).cast("float").alias("term")))
        part = F.pmod("pair", F.lit(parts)).cast("int").alias("part")
        tries = materialize(two.select("pair", F.lit(int(_NOTHING)).alias("word"), "term").union(three)
                                 .select("*", part)
                                 .repartitionById(parts, F.col("part")).mapInArrow(_build_trie, "part int, trie binary"))
        heavy = two.groupBy(part).agg(F.sum("n").alias("n")).where(F.col("n") > 2 * PARTITION_TOKENS).collect()
    return Model(words, tries, total, distinct, parts, {r["part"]: r["n"] // PARTITION_TOKENS for r in heavy})


def score_texts(docs: DataFrame, model: Model, keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` and, for each text, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``."""
    spark = docs.sparkSession
    ship_package(spark)
    common = model.words.where(F.col("n") >= VOCABULARY_SHARE * model.total).toPandas()
    common = common.iloc[np.argsort(common["key"].to_numpy(np.int64).view(np.uint64))]
    whole = float(np.log10(model.total + model.distinct + 1))
    open_words = _share(spark, common["key"].to_numpy(np.int64), common["word"].to_numpy(np.int64),
                        np.log10(common["n"].to_numpy(np.float64) + 1) - whole, np.log10(common["rest"].to_numpy(np.float64)))

    # Partitions with very common pairs have further places after those of all partitions.
    parts, places, places_of = model.parts, model.parts, {}
    for part, copies in model.copies.items():
        places_of[part] = [part, *range(places, places + copies - 1)]
        places += copies - 1

    # Rows are texts (with ``_kept``), or packed n-grams of a block of texts (with ``_grams``).
    kept = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("_kept")).schema
    schema = StructType().add("_part", "integer").add("_block", "long").add("_place", "integer").add("_kept", kept["_kept"].dataType)
    for name, kind in (("n_tokens", "long"), ("common", "long"), ("common_base", "double"), ("common_score", "double"),
                       ("rare", ArrayType(LongType())), ("_grams", "binary"), ("_trie", "binary")):
        schema = schema.add(name, kind)
    names = schema.names

    def rows(count: int, arrow: pa.Schema, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [columns[c].cast(arrow.field(c).type) if c in columns else pa.nulls(count, arrow.field(c).type)
             for c in names], names=names)

    arrow = to_arrow_schema(schema)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, codes, alone, rest = open_words()
        alone, rest = alone.view(np.float64), rest.view(np.float64)
        task = TaskContext.get().partitionId()
        block, place, waiting, size = 0, 0, [], 0

        def packed():
            text, pair, *words = map(np.concatenate, zip(*waiting))
            for p, at in _by_part(parts, pair):
                choice = places_of.get(p, [p])
                yield rows(1, arrow, _part=pa.array([choice[(task + block) % len(choice)]]),
                           _block=pa.array([(task << 32) + block]),
                           _grams=pa.array([pack(np.diff(text[at], prepend=0), *(w[at] for w in words))], pa.binary()))

        for batch in slices(batches, "_body"):
            hashes, firsts = tokens(Texts(batch.column("_body")))
            words, known, number = _encode(hashes, vocabulary, codes)
            base, score = np.zeros(len(hashes)), np.zeros(len(hashes))
            base[known] = alone[number[known]]
            score[known] = base[known] + rest[number[known]]
            heads, rare = firsts[:-1], np.concatenate(([0], np.cumsum(~known)))[firsts].astype(np.int32)
            numbers = place + np.arange(batch.num_rows, dtype=np.int32)
            yield rows(batch.num_rows, arrow, _part=pa.array(numbers % parts), _place=pa.array(numbers),
                       _block=pa.array(np.full(batch.num_rows, (task << 32) + block)), _kept=batch.column("_kept"),
                       n_tokens=pa.array(np.diff(firsts)), common=pa.array(np.add.reduceat(known.astype(np.int64), heads)),
                       common_base=pa.array(np.add.reduceat(base, heads)),
                       common_score=pa.array(np.add.reduceat(score, heads)),
                       rare=pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~known].view(np.int64))))
            owners, *grams = ngrams(words, firsts)
            waiting.append((numbers[owners], *grams))
            place, size = place + batch.num_rows, size + len(hashes)
            if size > BLOCK_TOKENS:
                yield from packed()
                block, place, waiting, size = block + 1, 0, [], 0
        if waiting:
            yield from packed()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, part = None, None
        for batch in batches:
            packed = batch.column("_kept").is_null()
            yield batch.filter(pc.invert(packed))
            for row in batch.filter(packed).select(["_part", "_block", "_grams", "_trie"]).to_pylist():
                if row["_trie"] is not None:
                    trie, part = Trie.load(row["_trie"]), row["_part"]
                elif part == row["_part"]:
                    steps, first, second, third = unpack(row["_grams"])
                    text = np.cumsum(steps, dtype=np.int64)
                    # Sums of quantised values are whole numbers, which add up alike in any order.
                    sums = np.bincount(text, weights=trie.terms(pair_hash(first, second), third)).astype(np.int64)
                    text, sums = np.flatnonzero(sums), sums[sums != 0]
                    if len(text):
                        signed = np.where(sums < 0, -2 * sums, 2 * sums + 1).astype(np.uint64)
                        yield rows(1, arrow, _block=pa.array([row["_block"]]), _grams=pa.array([pack(text, signed)], pa.binary()))

    def add_up(table: pa.Table) -> pa.Table:
        text, signed = map(np.concatenate, zip(*(unpack(b) for b in table["_grams"].to_pylist())))
        half = (signed >> np.uint64(1)).astype(np.int64)
        total = np.bincount(text, weights=np.where(signed % np.uint64(2) == 1, half, -half))
        return pa.table({"_block": np.full(len(total), table["_block"][0].as_py()),
                         "_place": np.arange(len(total), dtype=np.int32), "gram_score": total / _STEP})

    tries = model.tries.select(F.col("part").alias("_part"), F.col("trie").alias("_trie"))
    if places_of:
        further = [(part, place) for part, own in places_of.items() for place in own[1:]]
        tries = tries.union(tries.join(F.broadcast(spark.createDataFrame(further, "_part int, _to int")), "_part")
                            .select(F.col("_to").alias("_part"), "_trie"))
    requests = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("_kept"), F.col("text").alias("_body"))
    found = materialize(requests.mapInArrow(ask, schema).unionByName(tries, allowMissingColumns=True)
                        .repartitionById(places, F.col("_part")).sortWithinPartitions("_part", F.col("_trie").isNull())
                        .mapInArrow(look_up, schema))
    texts = found.where("_kept IS NOT NULL")
    grams = (found.where("_grams IS NOT NULL").select("_block", "_grams").groupBy("_block")
             .applyInArrow(add_up, "_block long, _place int, gram_score double"))
    # Words outside the vocabulary are rare, so no key of this join is common among training texts.
    rare = (texts.select("_block", "_place", F.explode("rare").alias("key")).join(model.words, "key", "left")
            .groupBy("_block", "_place").agg(
                F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1) - whole).alias("rare_base"),
                F.sum(F.log10(F.coalesce("rest", F.lit(1.0)))).alias("rare_rest")))
    zero = F.lit(0.0)
    return (texts.join(rare, ["_block", "_place"], "left").join(grams, ["_block", "_place"], "left").select(
        *(F.col("_kept")[c].alias(c) for c in keep), "n_tokens",
        (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("common_base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_base", zero) + F.coalesce("rare_rest", zero)
         + F.coalesce("gram_score", zero)).alias("score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learning from six sevenths of them.

    Rows whose ``crc32(doc_id) mod 7`` is 2 are held out: they teach nothing.
    """
    docs = (spark.read.parquet(f"{data_dir}/documents.parquet")
            .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2))
    return score_texts(docs, train(docs.where(~F.col("held_out"))), keep=("doc_id", "held_out"))
