"""Remove passages that an earlier document already holds.

A passage is a window of ``WORDS`` consecutive words. Which windows occur in several
documents is found by doubling their length. First a window is known by the smallest
hash among its half-length windows: equal windows share it, and few others do. Only
windows whose half is found in two documents are compared whole. Then twice that length
is compared, and so on, level by level; this tells how long the shared passages are. At
each level every window is compared whose two halves were found in two documents, until
none is left.

Documents are dealt into blocks of about ``BLOCK_BYTES`` by a hash of their id, and
written as a table bucketed by block, so no step shuffles a text. In each step a block
asks about each of its distinct windows once, in packed arrays of hashes and, but for
halves, the smallest document id that has the window there. So a passage found in a
third of all documents costs one entry for each block. The answers, one byte for each
window, come back to the block, which keeps one bit for each word.

Two different windows count as equal with a chance of one in 10^19.

Defined results: null and empty texts and texts with fewer words than a window lose
nothing; equal texts lose all but the one with the smallest id; rows with the same id are
one document to each other, and repeat nothing of each other; rows without an id come
after all others; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm.words import Texts, long_windows, slices
from clickcart.session import materialize, new_output_dir, ship_package

WORDS = 13
BLOCK_BYTES = 4_000_000
PART_BYTES = 64_000_000  # text whose windows are compared in one place
_SHARED, _EARLIER = 1, 2  # found in two documents; found in a document with a smaller id
_NO_ID = np.iinfo(np.int64).max

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def in_order(table: pa.Table) -> pa.Table:
    """Rows by id, those without one last; the text settles the order of equal ids."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


class Block:
    """The documents of one block in order of their ids, or the given ``rows`` of them, and their words."""

    def __init__(self, table: pa.Table, rows: np.ndarray | None = None):
        table = in_order(table)
        if rows is not None and len(rows) < len(table):
            table = table.take(pa.array(rows))
        self.ids = pc.fill_null(table["doc_id"], _NO_ID).to_numpy()
        parts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in slices(table.to_batches()):
            words, firsts = Texts(batch.column("text")).word_hashes()
            parts.append(words)
            counts.append(np.diff(firsts))
        self.words, self.counts = np.concatenate(parts), np.concatenate(counts)
        self.owners = np.repeat(np.arange(len(self.ids)), self.counts)
        self.ends = np.cumsum(self.counts)[self.owners]

    def fitting(self, at: np.ndarray, width: int) -> np.ndarray:
        """Those of the words ``at`` from which a window of ``width`` words fits into the text."""
        return at[at + width <= self.ends[at]]


class Questions:
    """The distinct windows of a block, and the windows that each stands for.

    ``hashes`` are in order of the document ids that belong to them.
    """

    def __init__(self, hashes: np.ndarray, ids: np.ndarray, parts: int):
        self.keys, first, self.stands_for = np.unique(hashes, return_index=True, return_inverse=True)
        self.least = ids[first]
        self.later = ids > self.least[self.stands_for]
        self.several = np.zeros(len(self.keys), bool)
        self.several[self.stands_for[self.later]] = True
        part = (self.keys % np.uint64(parts)).astype(np.int64)
        self.order = np.argsort(part, kind="stable")
        self.cuts = np.searchsorted(part[self.order], np.arange(parts + 1))

    def packed(self, number: int, with_ids: bool = True) -> pa.Table:
        """One row for each part that is asked."""
        asked = np.flatnonzero(np.diff(self.cuts))
        pieces = [self.order[self.cuts[p]:self.cuts[p + 1]] for p in asked]
        pack = lambda values: pa.array([values[at].tobytes() for at in pieces], pa.binary())
        return pa.table({"block": np.full(len(asked), number), "part": asked, "keys": pack(self.keys),
                         "least": pack(self.least) if with_ids else pa.array([b""] * len(asked), pa.binary()),
                         "several": pack(self.several)})

    def answered(self, rows: list[dict]) -> np.ndarray:
        """For each window, whether several documents hold it and whether an earlier one does."""
        told = np.zeros(len(self.keys), np.uint8)
        for row in rows:
            told[self.order[self.cuts[row["part"]]:self.cuts[row["part"] + 1]]] = np.frombuffer(row["told"], np.uint8)
        return told[self.stands_for] | np.where(self.later, _SHARED | _EARLIER, 0).astype(np.uint8)


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbours, from two overlapping minima of half as many."""
    have = 1
    while have < span and len(values):
        step = min(have, span - have)
        values, have = np.minimum(values[:max(len(values) - step, 0)], values[step:]), have + step
    return values


def _bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool) if count else np.zeros(0, bool)


def _compare(table: pa.Table) -> pa.Table:
    """Answer all blocks' questions about the windows of one part."""
    keys, least, several = (np.concatenate([np.frombuffer(b, kind) for b in table[name].to_pylist()])
                            for name, kind in (("keys", np.uint64), ("least", np.int64), ("several", bool)))
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
    counts = np.diff(np.append(starts, len(keys)))
    # Rows with one id lie in one block, so windows of two blocks are windows of two documents.
    shared = (counts > 1) | np.logical_or.reduceat(several[order], starts)
    told = np.zeros(len(keys), np.uint8)
    told[order] = np.repeat(shared, counts) * _SHARED
    if len(least):
        first = np.repeat(np.minimum.reduceat(least[order], starts), counts)
        told[order] |= np.where(least[order] > first, _EARLIER, 0).astype(np.uint8)
    ends = np.cumsum([len(b) // 8 for b in table["keys"].to_pylist()])
    return pa.table({"block": table["block"], "part": table["part"],
                     "told": pa.array([t.tobytes() for t in np.split(told, ends[:-1])], pa.binary())})


class Search:
    """The steps of one block, each on its texts and what is known of them."""

    def __init__(self, width: int, parts: int):
        self.width, self.parts = width, parts

    def halves(self, block: Block) -> tuple[np.ndarray, Questions]:
        """All windows, each known by its smallest half."""
        at, half = block.fitting(np.arange(len(block.words)), self.width), (self.width + 1) // 2
        hashes = _smallest(long_windows(block.words, half), self.width - half + 1)
        return at, Questions(hashes[at], block.ids[block.owners[at]], self.parts)

    def wholes(self, block: Block, state: dict) -> tuple[np.ndarray, Questions]:
        """The windows whose half, or both halves, are shared."""
        at = np.flatnonzero(_bits(state["open"], len(block.words)))
        return at, Questions(long_windows(block.words, self.width)[at], block.ids[block.owners[at]], self.parts)

    def ask_halves(self, texts: pa.Table) -> pa.Table:
        return self.halves(Block(texts))[1].packed(texts["block"][0].as_py(), False)

    def settle_halves(self, texts: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(texts)
        at, questions = self.halves(block)
        left = np.zeros(len(block.words), bool)
        left[at[questions.answered(told.to_pylist()) > 0]] = True
        return _state(texts["block"][0].as_py(), np.arange(len(block.ids)), left, b"", np.zeros(len(block.ids), np.int64))

    def ask_wholes(self, texts: pa.Table, states: pa.Table) -> pa.Table:
        state = states.to_pylist()[0]
        return self.wholes(Block(texts, _rows(state)), state)[1].packed(state["block"])

    def settle_wholes(self, texts: pa.Table, told: pa.Table) -> pa.Table:
        """What is known after this width: the words to remove, the longest windows, and those of twice the width to compare."""
        rows = told.to_pylist()
        state = next(r for r in rows if r["told"] is None)
        numbers = _rows(state)
        block = Block(texts, numbers)
        at, questions = self.wholes(block, state)
        found = questions.answered([r for r in rows if r["told"] is not None])
        earlier = at[found & _EARLIER > 0]
        longest = np.frombuffer(state["longest"], np.int64).copy()
        longest[numbers[block.owners[earlier]]] = self.width
        removed = state["removed"]
        if not removed:  # the shortest windows, of all documents
            covers = np.zeros(len(block.words) + 1, np.int64)
            covers[earlier] += 1
            covers[earlier + self.width] -= 1
            removed = np.packbits(np.cumsum(covers[:-1]) > 0).tobytes()
        shared = np.zeros(len(block.words), bool)
        shared[at[found > 0]] = True
        at = block.fitting(np.flatnonzero(shared), 2 * self.width)
        left = np.zeros(len(block.words), bool)
        left[at[shared[at + self.width]]] = True
        # Documents without such a window are done.
        going_on = np.zeros(len(block.ids), bool)
        going_on[block.owners[left]] = True
        return _state(state["block"], numbers[going_on], left[going_on[block.owners]], removed, longest)

    def cut_out(self, texts: pa.Table, states: pa.Table) -> pa.Table:
        """The documents of a block without what earlier documents hold."""
        table, state = in_order(texts), states.to_pylist()[0]
        own = [(t or "").encode().split() for t in table["text"].to_pylist()]
        masks = np.split(_bits(state["removed"], sum(map(len, own))), np.cumsum([len(w) for w in own])[:-1])
        return pa.table({
            "doc_id": table["doc_id"], "n_words": pa.array([len(w) for w in own], pa.int64()),
            "n_removed": pa.array([int(m.sum()) for m in masks], pa.int64()),
            "longest": np.frombuffer(state["longest"], np.int64),
            "removed": pa.array([_spans(m) for m in masks], SPANS),
            "kept_text": pa.array([b" ".join(compress(w, ~m) if m.any() else w).decode() for w, m in zip(own, masks)],
                                  pa.string())})


_STATE = "block long, rows binary, open binary, n_open long, removed binary, longest binary"


def _state(number: int, rows: np.ndarray, left: np.ndarray, removed: bytes, longest: np.ndarray) -> pa.Table:
    """What is known of a block: ``open`` has a bit for each word of the documents ``rows``, the others are done."""
    pack = lambda value: pa.array([value], pa.binary())
    return pa.table({"block": [number], "rows": pack(rows.astype(np.int64).tobytes()), "open": pack(np.packbits(left).tobytes()),
                     "n_open": [int(left.sum())], "removed": pack(removed), "longest": pack(longest.tobytes())})


def _rows(state: dict) -> np.ndarray:
    return np.frombuffer(state["rows"], np.int64)


def _spans(removed: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], removed, [False])))).reshape(-1, 2)
    return [{"start": int(a), "length": int(b - a)} for a, b in edges]


def _blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``block``, ``doc_id`` and ``text`` in a table bucketed by block, and the number of parts to compare windows in."""
    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = size // BLOCK_BYTES + 1
    name = f"passages_{uuid.uuid4().hex}"
    (docs.select(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(blocks)).alias("block"), "doc_id", "text")
     .repartition(buckets, "block").write.bucketBy(buckets, "block").sortBy("block")
     .option("path", new_output_dir(spark, "passages")).saveAsTable(name))
    return spark.table(name), int(size // PART_BYTES + 1)


def without_repeated_passages(docs: DataFrame, width: int = WORDS) -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, ``longest``, the ``removed`` spans and the ``kept_text``.

    Every word goes that lies in a window of ``width`` words which also starts in a document with
    a smaller id. The kept words are joined by single spaces. ``longest`` is 0 where nothing goes, else
    the greatest length ``width * 2^k`` of a window that an earlier document has too.
    """
    ship_package(docs.sparkSession)
    texts, parts = _blocks(docs)
    # Spark tells by the number of arguments whether a function takes the key, so methods need a wrapper.
    by_block, halves = texts.groupBy("block"), Search(width, parts)

    def answers(asked: DataFrame) -> DataFrame:
        return asked.groupBy("part").applyInArrow(_compare, "block long, part long, told binary")

    questions = "block long, part long, keys binary, least binary, several binary"
    told = answers(by_block.applyInArrow(lambda rows: halves.ask_halves(rows), questions))
    state = materialize(by_block.cogroup(told.groupBy("block")).applyInArrow(
        lambda rows, known: halves.settle_halves(rows, known), _STATE))

    def compared(state: DataFrame, search: Search) -> DataFrame:
        told = answers(by_block.cogroup(state.groupBy("block")).applyInArrow(
            lambda rows, known: search.ask_wholes(rows, known), questions))
        return materialize(by_block.cogroup(told.unionByName(state, allowMissingColumns=True).groupBy("block")).applyInArrow(
            lambda rows, known: search.settle_wholes(rows, known), _STATE))

    length = width
    state = compared(state, Search(length, parts))
    while state.where("n_open > 0").limit(1).count():
        length *= 2
        state = compared(state, Search(length, parts))
    return by_block.cogroup(state.groupBy("block")).applyInArrow(
        lambda rows, known: halves.cut_out(rows, known), "doc_id long, n_words long, n_removed long, longest long, "
                        "removed array<struct<start: long, length: long>>, kept_text string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones hold already, and a digest of the rest."""
    found = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "longest")
