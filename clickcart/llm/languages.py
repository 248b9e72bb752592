"""Language identification with language-bitmask n-gram filters.

Every four-byte window of a text's letters is looked up in one bit-sliced Bloom
filter. A slot of the filter holds one bit per language, so a single lookup
returns all languages in which the n-gram is typical. Per language the hits of a
text are counted, corrected for the filter's false positives, and the language
with the most hits wins.

Defined results: a text that is null, empty or without a letter gets ``und``
and score 0; equal texts get equal results; ties go to the language with more
training text; documents without a language or text teach nothing; with no
training rows every text is ``und``. Other columns of the input are ignored by
``predict_languages`` except those named in ``keep``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm.words import Texts, mix, slices
from clickcart.session import materialize, ship_package

UNDETERMINED = "und"
HASHES = 3
# N-grams below this share of a language's text are not typical of it. The
# share also bounds a filter: no language can have more than 1 / MIN_SHARE.
MIN_SHARE = 2e-6
# Within a language counted as typical: at least this part of the share that the
# n-gram has in the language where it is most common.
TYPICAL = 0.4

# ASCII letters in lower case; digits, punctuation and control characters become
# spaces; bytes of other characters stay.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_ASCII_LETTER = bytes(int(65 <= b <= 90 or 97 <= b <= 122) for b in range(256))
_BLANK = 0x20202020


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All four-byte windows that aren't blank, and the number of each text's first one."""
    data = np.frombuffer(texts.bytes.translate(_LETTERS), dtype=np.uint8).astype(np.uint32)
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    inside = grams != _BLANK
    for back in (1, 2, 3):  # windows that would run into the next text
        at = texts.offsets[1:] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    kept = np.flatnonzero(inside)
    return grams[kept], np.searchsorted(kept, texts.offsets)


@dataclass
class LanguageFilter:
    """The bit-sliced Bloom filter: ``slots[i, l // 64]`` has bit ``l % 64`` for language ``l``."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilter:
        most = max(np.bincount(owners).max() if len(owners) else 1, 1024)
        size = 1 << int(np.ceil(np.log2(8 * most)))
        slots = np.zeros((size, (len(languages) + 63) // 64 or 1), dtype=np.uint64)
        bits = np.uint64(1) << (owners % 64).astype(np.uint64)
        for at in cls._positions(grams, size):
            np.bitwise_or.at(slots, (at, owners // 64), bits)
        return cls(languages, slots)

    @staticmethod
    def _positions(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
        h = mix(grams.astype(np.uint64) + np.uint64(1))
        for k in range(HASHES):
            yield ((h >> np.uint64(21 * k)) & np.uint64(size - 1)).astype(np.int64)

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram the bitmask of languages that contain it."""
        found = None
        for at in self._positions(grams, len(self.slots)):
            found = self.slots[at] if found is None else found & self.slots[at]
        return found

    def false_positive_rates(self) -> np.ndarray:
        fill = [np.mean((self.slots[:, n // 64] >> np.uint64(n % 64)) & np.uint64(1))
                for n in range(len(self.languages))]
        return np.array(fill) ** HASHES

    def shares(self, texts: Texts) -> np.ndarray:
        """Per text and language, the corrected share of n-grams that the language contains."""
        grams, firsts = _grams(texts)
        found, total = self.containing(grams), np.diff(firsts)
        out = np.zeros((len(texts), len(self.languages)))
        for n, chance in enumerate(self.false_positive_rates()):
            bits = (found[:, n // 64] >> np.uint64(n % 64)) & np.uint64(1)
            hits = np.concatenate(([0], np.cumsum(bits.astype(np.int64))))
            hits = hits[firsts[1:]] - hits[firsts[:-1]]
            out[:, n] = np.clip((hits - chance * total) / (max(1 - chance, 1e-9) * np.maximum(total, 1)), 0, 1)
        return out


def _count_grams(languages: list[str]):
    """Per task, the number of times each n-gram occurs in each language."""
    codes = {name: n for n, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def merged():
            every = np.concatenate([keys, *(k for k, _ in waiting)])
            sums = np.concatenate([counts, *(c for _, c in waiting)])
            distinct, at = np.unique(every, return_inverse=True)
            return distinct, np.bincount(at, weights=sums, minlength=len(distinct)).astype(np.int64)

        for batch in slices(batches):
            grams, firsts = _grams(Texts(batch.column("text")))
            owner = np.array([codes[x] for x in batch.column("lang").to_pylist()], dtype=np.uint64)
            waiting.append(np.unique(np.repeat(owner, np.diff(firsts)) << np.uint64(32) | grams, return_counts=True))
            if sum(len(k) for k, _ in waiting) > 1_000_000:
                keys, counts = merged()
                waiting = []
        if waiting:
            keys, counts = merged()
        for at in range(0, len(keys), 100_000):
            part = keys[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([
                pa.array((part >> np.uint64(32)).astype(np.int32)),
                pa.array((part & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts[at:at + 100_000])],
                names=["owner", "gram", "n"])

    return count


def learn_filter(docs: DataFrame) -> LanguageFilter:
    """Learn which n-grams are typical of each language from all rows that have ``text`` and ``lang``."""
    ship_package(docs.sparkSession)
    known = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    languages = [r.lang for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    counts = materialize(known.mapInArrow(_count_grams(languages), "owner int, gram long, n long")
                         .groupBy("gram", "owner").agg(F.sum("n").alias("n")))
    shares = (counts.join(F.broadcast(counts.groupBy("owner").agg(F.sum("n").alias("total"))), "owner")
              .where(F.col("n") >= MIN_SHARE * F.col("total"))
              .select("gram", "owner", (F.col("n") / F.col("total")).alias("share")))
    typical = (shares.join(shares.groupBy("gram").agg(F.max("share").alias("most")), "gram")
               .where(F.col("share") >= TYPICAL * F.col("most")).select("gram", "owner").toPandas())
    return LanguageFilter.build(languages, typical["gram"].to_numpy(np.uint64), typical["owner"].to_numpy(np.int64))


def _has_letter(texts: Texts, column: pa.Array) -> np.ndarray:
    letters = texts.count(texts.where(_ASCII_LETTER)) > 0
    for at in np.flatnonzero(~letters & (np.diff(texts.offsets) > 0)):
        letters[at] = any(c.isalpha() for c in column[int(at)].as_py())
    return letters


def predict_languages(docs: DataFrame, learned: LanguageFilter, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The language of every text: columns ``keep``, ``lang_pred`` and ``score`` (0 to 1)."""
    ship_package(docs.sparkSession)
    names = np.array([*learned.languages, UNDETERMINED], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            column = batch.column("_text")
            texts = Texts(column)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if learned.languages:
                shares, known = learned.shares(texts), _has_letter(texts, column)
                best[known] = shares.argmax(axis=1)[known]
                score[known] = shares.max(axis=1)[known]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(names[best], pa.string()), pa.array(score)],
                names=[*keep, "lang_pred", "score"])

    kept = docs.select(*keep, F.col("text").alias("_text"))
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return kept.mapInArrow(predict, schema)


def in_known_language(docs: DataFrame, learned: LanguageFilter, min_score: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose language is recognised with at least ``min_score``."""
    ship_package(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            known = _has_letter(texts, batch.column("text"))
            if learned.languages:
                known &= learned.shares(texts).max(axis=1) >= min_score
            yield batch.filter(pa.array(known))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of them.

    Rows whose ``crc32(doc_id) mod 5`` is 0 are held out: they teach nothing.
    """
    docs = (spark.read.parquet(f"{data_dir}/documents.parquet")
            .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0))
    learned = learn_filter(docs.where(~F.col("held_out")))
    return predict_languages(docs, learned, keep=("doc_id", "held_out"))
