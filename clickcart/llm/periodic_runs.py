"""Find runs of words that repeat with a fixed period, and collapse them to one period.

Generated and badly extracted texts often say the same words over and over. A run is
a stretch of words that repeats with its smallest period at least ``EXPONENT`` times,
has at least ``LEAST_WORDS`` words, and can't be made longer at either end.

Runs are found with a suffix automaton. Its suffix links form a tree in which the path
from the root to a prefix's state holds all suffixes of that prefix. Each appended word
recolours this path with its own position, so the path's old colours say where each
suffix ended last. If a suffix of ``length`` words ended ``distance`` words ago and
``distance <= length``, the two overlap or touch: a square with that distance as its
period. Where the next word breaks the period, the square is a whole run. Recolouring
works as the access operation of a link-cut tree does; because the tree is complete
before the first word is coloured, its paths are fixed, and each keeps its coloured
segments on a stack.

Before that, sorting the three-word windows of many texts at once finds the stretches
in which every window occurs three times, as it must within a run. Other words never
reach the automaton.

Defined results: null and empty texts and texts without words have no runs and an empty
collapsed text; runs may overlap, and a word is dropped if it lies behind the first
period of any run; repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.llm.words import Texts, slices, windows
from clickcart.session import ship_package

EXPONENT = 4
LEAST_WORDS = 6

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest string of every state, and the state of every prefix."""
    following, link, longest = [{}], [-1], [0]
    last, prefixes = 0, []
    for word in words:
        state = len(link)
        following.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        p = last
        while p >= 0 and word not in following[p]:
            following[p][word] = state
            p = link[p]
        if p >= 0:
            q = following[p][word]
            if longest[p] + 1 == longest[q]:
                link[state] = q
            else:
                clone = len(link)
                following.append(following[q].copy())
                link.append(link[q])
                longest.append(longest[p] + 1)
                while p >= 0 and following[p].get(word) == q:
                    following[p][word] = clone
                    p = link[p]
                link[q] = link[state] = clone
        last = state
        prefixes.append(state)
    return link, longest, prefixes


def heavy_paths(link: list[int], longest: list[int]) -> list[int]:
    """The topmost state of each state's path; a root path crosses few of them."""
    order = np.argsort(longest, kind="stable").tolist()
    size = [1] * len(link)
    for v in reversed(order[1:]):
        size[link[v]] += size[v]
    heavy = [0] * len(link)
    for v in order[1:]:
        parent = link[v]
        if not heavy[parent] or size[v] > size[heavy[parent]]:
            heavy[parent] = v
    head = list(range(len(link)))
    for v in order[1:]:
        if heavy[link[v]] == v:
            head[v] = head[link[v]]
    return head


def word_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of every run, by start and period."""
    link, longest, prefixes = suffix_automaton(words)
    head = heavy_paths(link, longest)
    # Per path, from its deepest coloured segment to its topmost: longest suffix in it, and its colour.
    segments: dict[int, list[tuple[int, int]]] = {}
    runs, n = [], len(words)
    for i, state in enumerate(prefixes):
        newest = -1  # colours grow towards the root; a colour counts where it first shows
        while state > 0:
            top = head[state]
            stack, reach = segments.setdefault(top, []), longest[state]
            met, covered = [], 0
            while stack and stack[-1][0] <= reach:
                met.append(stack.pop())
                covered = met[-1][0]
            if stack and covered < reach:
                met.append((reach, stack[-1][1]))
            stack.append((reach, i))
            for length, end in met:
                period = i - end
                if (end > newest and length >= (EXPONENT - 1) * period and length + period >= LEAST_WORDS
                        and (i + 1 == n or words[i + 1] != words[i + 1 - period])):
                    runs.append((i + 1 - length - period, length + period, period))
            if met:
                newest = max(newest, met[0][1])
            state = link[top]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive_stretches(words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, first and last word (one more) of each stretch that may hold runs.

    A run of ``n`` words has ``n - 2`` three-word windows, and each of them occurs at least
    ``EXPONENT - 1`` times in it. What a round leaves is cut into shorter stretches, so
    windows are counted again until nothing changes.
    """
    hashes, begins = windows(words, firsts, 3)
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(begins))
    at, group = np.arange(len(hashes)), owner
    while len(at):
        order = np.lexsort((hashes[at], group))
        new = np.concatenate(([True], (np.diff(hashes[at][order]) != 0) | (np.diff(group[order]) != 0)))
        counts = np.diff(np.append(np.flatnonzero(new), len(at)))
        often = np.zeros(len(at), bool)
        often[order] = np.repeat(counts >= EXPONENT - 1, counts)
        kept = at[often]
        cut = np.concatenate(([True], (np.diff(kept) != 1) | (np.diff(owner[kept]) != 0))) if len(kept) else often[:0]
        group = np.cumsum(cut)
        sizes = np.bincount(group, minlength=1)
        long_enough = sizes[group] >= LEAST_WORDS - 2
        kept, group = kept[long_enough], group[long_enough]
        if len(kept) == len(at):
            break
        at = kept
    edges = np.flatnonzero(np.concatenate(([True], np.diff(group) != 0))) if len(at) else at
    for a, b in zip(edges, [*edges[1:], len(at)]):
        text = owner[at[a]]
        first = at[a] - begins[text] + firsts[text]
        yield int(text), int(first), int(first + b - a + 2)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        texts = Texts(batch.column("_text"))
        words, firsts = texts.word_hashes()
        runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for text, start, stop in repetitive_stretches(words, firsts):
            before = start - int(firsts[text])
            _, numbers = np.unique(words[start:stop], return_inverse=True)
            runs[text] += [(before + s, n, q) for s, n, q in word_runs(numbers.tolist())]
        collapsed = []
        for text, own in enumerate(runs):
            spelled = texts.bytes[texts.offsets[text]:texts.offsets[text + 1]].split()
            if own:
                dropped = np.zeros(len(spelled) + 1, np.int64)
                for start, length, period in own:
                    dropped[start + period] += 1
                    dropped[start + length] -= 1
                spelled = compress(spelled, np.cumsum(dropped[:-1]) == 0)
            collapsed.append(b" ".join(spelled).decode())
        own_columns = [batch.column(c) for c in batch.schema.names if c != "_text"]
        yield pa.RecordBatch.from_arrays(
            [*own_columns, pa.array(np.diff(firsts)),
             pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], RUNS),
             pa.array(collapsed, pa.string())],
            names=[*(c for c in batch.schema.names if c != "_text"), "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and, for each ``text``, ``n_words``, its ``runs`` and the ``collapsed`` text.

    ``runs`` are in order of start and period and count words from 0. The collapsed text holds
    one period of each run; its words are joined by single spaces.
    """
    ship_package(docs.sparkSession)
    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(
        _collapse, f"{schema}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run that repeats most often; of equals, the first."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is length / period in thousandths, rounded down. ``runs_sha256``
    covers a line ``start,length,period`` for each run.
    """
    found = collapse_runs(docs).withColumn("_best", strongest(F.col("runs")))
    best = F.col("_best")
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
