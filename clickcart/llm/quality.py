"""Quality rules whose cutoffs carry a guarantee on wrongly rejected documents.

Each rule rejects a text whose signal (symbols per word, repeated words, upper
case and so on) lies above a cutoff. Cutoffs are not chosen by hand: on a labelled
holdout, and separately for each stratum such as a language, a set of cutoffs, one for
each signal, counts as safe if an exact binomial test shows that together they reject
less than ``max_loss`` of the good texts. The sets form a path from the loosest to the
strictest: each rejects a larger share of the stratum's other texts by every signal, so
the path doesn't depend on the texts it is tested on. The test stops at the first set
that fails, which needs no correction within the path; across strata the error rate is
divided by their number (Bonferroni). A signal that would reject more than an even
share of the allowed loss is then loosened, which only lowers the loss. So with
confidence ``1 - error`` no stratum loses more than ``max_loss`` of its good texts to
all rules together.

Defined results: a null or empty text has zero words and fails the fixed base
rules; a stratum (null is one too) with too few labelled good texts gets no
cutoffs, so it loses nothing beyond the base rules; repeated rows get equal
results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from clickcart.llm.words import Texts, byte_table, slices, windows
from clickcart.session import materialize, ship_package

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOSS = 0.01
ERROR = 0.05
# Shares of the other texts that the cutoffs along a path reject by each signal.
PATH = [0.5 * 0.9 ** k for k in range(80, -1, -1)]

_SYMBOL = byte_table("#*$%&|<>")
_UPPER = byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LINE = bytes(int(b != 10) for b in range(256))
_FIRST_BYTE = bytes(int(not 0x80 <= b < 0xC0) for b in range(256))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")

# A signal grows as a text gets worse. Its cutoffs are whole thousandths.
SIGNALS = {
    "symbols": "n_symbols / n_words",
    "repeats": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_words",
    "upper_case": "n_upper / word_chars",
    "long_words": "word_chars / n_words / 20",
}


def _repeats(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each position, whether an earlier position of the same text has the same hash."""
    order = np.lexsort((np.arange(len(hashes)), hashes, owners))
    same = np.zeros(len(hashes), dtype=bool)
    same[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (owners[order[1:]] == owners[order[:-1]])
    return same


def _repeated_words(words: np.ndarray, firsts: np.ndarray, width: int = 3) -> np.ndarray:
    """Words of each text that lie in a window which the text has twice or more."""
    found, begins = windows(words, firsts, width)
    if not len(found):
        return np.zeros(len(firsts) - 1, np.int64)
    owners = np.repeat(np.arange(len(firsts) - 1), np.diff(begins))
    order = np.lexsort((found, owners))
    equal = (found[order[1:]] == found[order[:-1]]) & (owners[order[1:]] == owners[order[:-1]])
    twice = np.zeros(len(found), dtype=bool)
    twice[order[1:]] |= equal
    twice[order[:-1]] |= equal
    at = np.flatnonzero(twice)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    place = at - begins[owners[at]] + firsts[owners[at]]
    for k in range(width):
        covered[place + k] = 1
    total = np.concatenate(([0], np.cumsum(covered)))
    return total[firsts[1:]] - total[firsts[:-1]]


def count_text(texts: Texts) -> list[np.ndarray]:
    """The ``COUNTS`` of each text."""
    starts, ends, firsts = texts.words()
    prefix = texts.prefix_hash()
    inside = np.zeros(len(texts.bytes) + 1, dtype=np.int8)
    inside[starts] = 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    # Words that touch across two texts leave 0 at the second one's start, and a sum of 1 still.
    lines, stops, first_line = texts.spans(texts.where(_LINE))
    owners = np.repeat(np.arange(len(texts)), np.diff(first_line))
    with_word = np.searchsorted(starts, lines) < np.searchsorted(starts, stops)
    again = _repeats(texts.span_hash(prefix, lines[with_word], stops[with_word]), owners[with_word])
    return [np.diff(firsts), texts.count(inside & texts.where(_FIRST_BYTE)), texts.count(texts.where(_SYMBOL)),
            np.bincount(owners[with_word], weights=again, minlength=len(texts)).astype(np.int64),
            _repeated_words(texts.span_hash(prefix, starts, ends), firsts), texts.count(texts.where(_UPPER))]


def text_counts(docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``COUNTS`` of every whole text, beside the columns ``keep``."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), *map(pa.array, count_text(Texts(batch.column("_text"))))],
                names=[*keep, *COUNTS])

    schema = docs.select(*keep).schema
    for c in COUNTS:
        schema = schema.add(c, "long")
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(count, schema)


def allowed_rejections(good: int, max_loss: float, error: float) -> int:
    """The most rejections among ``good`` texts that still prove a rate below ``max_loss``; -1 if none do.

    Exact: the largest k with P(X <= k) <= error for X ~ Binomial(good, max_loss).
    """
    k, total = -1, 0.0
    while k < good:
        following = k + 1
        total += math.exp(math.lgamma(good + 1) - math.lgamma(following + 1) - math.lgamma(good - following + 1)
                          + following * math.log(max_loss) + (good - following) * math.log1p(-max_loss))
        if total > error:
            return k
        k = following
    return k


def cutoff_paths(others: DataFrame) -> DataFrame:
    """Per ``stratum``, the cutoffs of each signal along the path."""
    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        out = {"stratum": rows["stratum"].iloc[0]}
        for name in SIGNALS:
            seen = rows[rows["signal"] == name].sort_values("value", ascending=False)
            reached = seen["n"].cumsum().to_numpy() / seen["n"].sum()
            out[f"path_{name}"] = seen["value"].to_numpy(np.float64)[
                np.minimum(np.searchsorted(reached, PATH, side="right"), len(seen) - 1)].tolist()
        return pd.DataFrame([out])

    schema = others.select("stratum").schema
    for name in SIGNALS:
        schema = schema.add(f"path_{name}", ArrayType(DoubleType()))
    return _signal_counts(others).groupBy("stratum").applyInPandas(follow, schema)


def _signal_counts(texts: DataFrame, *more: str) -> DataFrame:
    """How many texts of a stratum have each value of a signal: at most a few thousand rows for each stratum."""
    return texts.select("stratum", F.explode(F.array(*(
        F.struct(F.lit(name).alias("signal"), F.col(name).cast("long").alias("value")) for name in (*SIGNALS, *more)
    ))).alias("s")).groupBy("stratum", "s.signal", "s.value").agg(F.count(F.lit(1)).alias("n"))


def safe_cutoffs(others: DataFrame, good: DataFrame, max_loss: float = MAX_LOSS, error: float = ERROR) -> DataFrame:
    """Per ``stratum``, the strictest proven cutoff of each signal, in thousandths (null: none).

    ``good`` has the signals of labelled good texts, ``others`` those of texts that give the path.
    """
    paths = materialize(cutoff_paths(others)).withColumnRenamed("stratum", "_stratum")
    level = error / max(paths.count(), 1)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        out = {"stratum": rows["stratum"].iloc[0], "steps": 0}
        for name in ("passed", *SIGNALS):
            seen = rows[rows["signal"] == name].sort_values("value", ascending=name == "passed")
            count, rejected = int(seen["n"].sum()), seen["n"].cumsum().to_numpy()
            if name == "passed":  # the steps of the path that a text passes; the next one rejects it
                fails = np.flatnonzero(rejected > allowed_rejections(count, max_loss, level))
                out["steps"] = int(seen["value"].iloc[fails[0]]) if len(fails) else len(PATH)
                if allowed_rejections(count, max_loss, level) < 0:
                    out["steps"] = 0
            else:
                fails = np.flatnonzero(rejected > count * max_loss / len(SIGNALS))
                out[f"even_{name}"] = float(seen["value"].iloc[fails[0]])
        return pd.DataFrame([out])

    schema = good.select("stratum").schema.add("steps", "integer")
    for name in SIGNALS:
        schema = schema.add(f"even_{name}", "double")
    same = F.col("stratum").eqNullSafe(F.col("_stratum"))
    passed = good.join(F.broadcast(paths), same).withColumn("passed", F.least(*(
        F.expr(f"size(filter(path_{name}, c -> {name} <= c))") for name in SIGNALS)))
    chosen = _signal_counts(passed, "passed").groupBy("stratum").applyInPandas(choose, schema)
    return chosen.join(F.broadcast(paths), same).select("stratum", *(
        F.expr(f"CASE WHEN steps > 0 THEN greatest(path_{name}[steps - 1], even_{name}) END").alias(f"max_{name}")
        for name in SIGNALS))


def with_signals(counts: DataFrame) -> DataFrame:
    """Add the signals in thousandths, rounded up (at most 10,000), and the verdict of the fixed base rules."""
    for name, ratio in SIGNALS.items():
        counts = counts.withColumn(name, F.coalesce(
            F.expr(f"CASE WHEN n_words > 0 THEN least(ceil(1000 * {ratio}), 10000) END"), F.lit(0)).cast("long"))
    return counts.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def apply_cutoffs(scored: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: no base rule and no proven cutoff rejects the text."""
    cutoffs = cutoffs.withColumnRenamed("stratum", "_stratum")
    joined = scored.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    rejected = F.col("base_failed")
    for name in SIGNALS:
        rejected = rejected | F.coalesce(F.col(name) > F.col(f"max_{name}"), F.lit(False))
    return joined.withColumn("kept", ~rejected)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs proven per language."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("stratum", F.col("lang"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")
    scored = materialize(with_signals(text_counts(docs, ("doc_id", "stratum"))))
    good = scored.where(~F.col("base_failed")).join(labels, "doc_id", "left_semi")
    cutoffs = materialize(safe_cutoffs(scored.join(labels, "doc_id", "left_anti"), good))
    return apply_cutoffs(scored, cutoffs).select("doc_id", *COUNTS[:5], "base_failed", "kept", *SIGNALS)
