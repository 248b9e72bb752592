"""Find benchmark questions in documents, also those with changed numbers and names.

Texts become templates: numbers, names and units turn into typed placeholders
while their values are kept aside. Windows of template words are looked up among
those of the benchmark. Where a document follows a question for long enough, the
values in its slots are compared: one value of the question must always stand for
the same value of the document, as in a question that was re-parameterised. Text
that merely has the same shape fails that check.

A capital letter at the start of a sentence may or may not mean a name, so each text
is compared in three forms: with such words as they are, with them as names, and
without any placeholder. The last one finds every exact copy.

"Mary Ann" may stand where the question has "Tom", and "twenty-five" where it has "7".
So each text is read twice: word by word, and with names and spelled-out numbers of several
words joined into one. Number words, units and openings are English; other languages match by digits and names.

The benchmark is a stated set of questions. It is broadcast in blocks of bounded
size, so a benchmark of any length works, one pass over the documents per block.

Defined results: null and empty texts match nothing; questions of fewer than
``MIN_WORDS`` words are too short to recognise and match nothing; repeated
questions each match; other columns are ignored or passed through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm.words import Texts, slices, windows
from clickcart.session import ship_package

WIDTH = 8
MIN_WORDS = 4
# A match needs this many words in line with the question, or most of a shorter one.
LONG_MATCH, MOST = 13, 0.8
CONSISTENT = 0.75
BLOCK_WORDS = 2_000_000

UNITS = ("mm cm m km g kg mg t l ml s ms min h inch inches foot feet yard yards mile miles ounce ounces "
         "pound pounds ton tons gallon gallons liter liters litre litres meter meters metre metres kilometer "
         "kilometers gram grams kilogram kilograms second seconds minute minutes hour hours day days week weeks "
         "month months year years dollar dollars euro euros cent cents percent degrees").split()

NUMBERS = ("zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
           "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million "
           "billion dozen half").split()

# Words that open a question or task without being a name.
OPENERS = ("who whom whose what when where why which how the a an this that these those there it he she they we you i "
           "his her their our your my its if in on at of for from to by with and or but so as is are was were am be do "
           "does did can could will would shall should may might must has have had not no some any all each every both "
           "after before during while then once since until name find calculate compute solve list give write explain "
           "describe determine show prove simplify evaluate convert estimate draw choose select complete suppose let "
           "consider assume").split()

_NUMBER, _NAME, _UNIT = np.uint64(101), np.uint64(202), np.uint64(303)
_DIGIT = bytes(int(48 <= b <= 57) for b in range(256))
_POINT = bytes(int(b in b".,") for b in range(256))
_TOKEN = bytes(int(chr(b).isalnum() if b < 128 else True) for b in range(256))
_CAPITAL = bytes(int(65 <= b <= 90) for b in range(256))
_STOP = bytes(int(b in b".!?:;\n") for b in range(256))


def _hashes(words: list[str]) -> np.ndarray:
    return np.sort(Texts(pa.array(words)).word_hashes(lower=True)[0])


_UNITS, _OPENERS, _NUMBERS = _hashes(UNITS), _hashes(OPENERS), _hashes(NUMBERS)


class Template(NamedTuple):
    forms: list[np.ndarray]  # each word in every form to compare
    value: np.ndarray  # its value hash
    firsts: np.ndarray  # each text's first word
    number: np.ndarray  # each word's number in its text, before words were joined


def template(texts: Texts, joined: bool = False) -> Template:
    """The words of texts as they are compared; ``joined`` makes one word of long names and numbers."""
    digit, inside = texts.where(_DIGIT), texts.where(_TOKEN).copy()
    if len(inside) > 2:  # 3.5 and 1,000 are one word
        inside[1:-1] |= texts.where(_POINT)[1:-1] & digit[:-2] & digit[2:]
    starts, ends, firsts = texts.spans(inside)
    prefix = texts.prefix_hash(lower=True)
    values = texts.span_hash(prefix, starts, ends)
    place = np.arange(len(starts)) - np.repeat(firsts[:-1], np.diff(firsts))
    if not len(values):
        return Template([values] * (2 if joined else 3), values, firsts, place)
    capital = texts.where(_CAPITAL)
    raw = np.frombuffer(texts.bytes, np.uint8)
    following = np.minimum(starts + 1, len(raw) - 1)
    # Upper-case letters with accents are the bytes C3 80 to C3 9E.
    upper = capital[starts] | ((raw[starts] == 0xC3) & (raw[following] >= 0x80) & (raw[following] <= 0x9E))
    stops = np.concatenate(([0], np.cumsum(texts.where(_STOP), dtype=np.int64)))
    opening = np.ones(len(starts), dtype=bool)
    opening[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opening[firsts[:-1][firsts[:-1] < len(starts)]] = True
    number = digit[starts]
    capitalised = upper & (ends - starts > 1) & ~capital[following]
    if joined:
        spelled, named = np.isin(values, _NUMBERS), capitalised & ~(opening & np.isin(values, _OPENERS))
        goes_on = np.zeros(len(starts), dtype=bool)
        goes_on[1:] = ((starts[1:] == ends[:-1] + 1) & np.isin(raw[ends[:-1] % len(raw)], (32, 45)) & (place[1:] > 0)
                       & ((spelled[1:] & spelled[:-1]) | (named[1:] & named[:-1])))
        heads = np.flatnonzero(~goes_on)
        firsts = np.searchsorted(heads, firsts)
        starts, ends = starts[heads], ends[np.append(heads[1:], len(ends)) - 1]
        values = texts.span_hash(prefix, starts, ends)
        number, capitalised, opening, place = (number | spelled)[heads], capitalised[heads], opening[heads], place[heads]
    unit = np.zeros(len(starts), dtype=bool)
    unit[1:] = number[:-1] & np.isin(values[1:], _UNITS)
    names = capitalised & ~opening, capitalised & ~np.isin(values, _OPENERS)
    forms = [np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], values) for name in names]
    return Template(forms if joined else [*forms, values], values, firsts, place)


class Index:
    """The template windows of questions, read in one of the two ways."""

    def __init__(self, texts: Texts, joined: bool):
        self.joined = joined
        forms, self.value, self.firsts, _ = template(texts, joined)
        lengths = np.diff(self.firsts)
        self.needed = np.minimum(LONG_MATCH, np.ceil(MOST * lengths)).astype(np.int64)
        self.index = {}
        for width in sorted({int(min(WIDTH, n)) for n in lengths if n >= MIN_WORDS}):
            entries = []
            for form in forms:
                found, begins = windows(form, self.firsts, width)
                owner = np.repeat(np.arange(len(lengths)), np.diff(begins))
                place = np.arange(len(found)) - begins[owner]
                slots = np.concatenate(([0], np.cumsum(form != self.value)))
                at = self.firsts[owner] + place
                # Windows of nothing but slots fit anywhere; questions use one width each.
                use = (slots[at + width] - slots[at] <= max(width - 3, 0)) & (np.minimum(lengths[owner], WIDTH) == width)
                new = ~np.any([found == e for e, _ in entries], axis=0) if entries else True
                entries.append((found, (found, owner, place, use & new)))
            found, owner, place, use = map(np.concatenate, zip(*(e for _, e in entries)))
            order = np.argsort(found[use], kind="stable")
            self.index[width] = found[use][order], owner[use][order], place[use][order]

    def matches(self, texts: Texts) -> Iterator[tuple[int, int, int, int, bool]]:
        """(text, question, words in line, first word, whether values were changed) of every match."""
        forms, value, firsts, number = template(texts, self.joined)
        for width, (known, owners, places) in self.index.items():
            seen, hits = [], []
            for form in forms:
                found, begins = windows(form, firsts, width)
                ask = np.flatnonzero(np.all([found != s for s in seen], axis=0)) if seen else np.arange(len(found))
                seen.append(found)
                low = np.searchsorted(known, found[ask])
                hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == found[ask]) if len(known) else low[:0]
                hits.append((ask[hit], low[hit], np.searchsorted(known, found[ask[hit]], side="right")))
            at, low, high = map(np.concatenate, zip(*hits))
            if not len(at):
                continue
            text = np.searchsorted(begins, at, side="right") - 1
            counts = high - low
            hit = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            text, word = np.repeat(text, counts), np.repeat(at - begins[text], counts)
            question, shift = owners[hit], word - places[hit]
            order = np.lexsort((word, shift, question, text))
            text, question, shift, word = text[order], question[order], shift[order], word[order]
            new = np.ones(len(text), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (question[1:] != question[:-1]) | (shift[1:] != shift[:-1])
            cuts = np.append(np.flatnonzero(new), len(text))
            for s, e in zip(cuts[:-1], cuts[1:]):
                covered = np.unique((word[s:e, None] + np.arange(width)).ravel())
                if len(covered) < self.needed[question[s]]:
                    continue
                theirs = firsts[text[s]] + covered
                ours = self.firsts[question[s]] + covered - shift[s]
                slot = (forms[0][theirs] != value[theirs]) | (self.value[ours] != value[theirs])
                if self._consistent(self.value[ours][slot], value[theirs][slot]):
                    yield (int(text[s]), int(question[s]), len(covered), int(number[theirs[0]]),
                           bool((self.value[ours] != value[theirs]).any()))

    @staticmethod
    def _consistent(ours: np.ndarray, theirs: np.ndarray) -> bool:
        """Whether values map one to one, but for a few slots."""
        if not len(ours):
            return True
        forth, back = {}, {}
        fits = sum(forth.setdefault(a, b) == b and back.setdefault(b, a) == a
                   for a, b in zip(ours.tolist(), theirs.tolist()))
        return fits >= CONSISTENT * len(ours)


class Questions:
    """A block of benchmark questions."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.ids = np.array(ids, dtype=np.int64)
        words = Texts(pa.array(texts, pa.string()))
        self.readings = [Index(words, joined) for joined in (False, True)]

    def matches(self, texts: Texts) -> Iterator[tuple[int, int, int, int, bool]]:
        """All matches of both readings; a question may be found by each."""
        for index in self.readings:
            yield from index.matches(texts)


def question_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[Questions]:
    """The benchmark (``item_id``, ``text``) in blocks of about ``block_words`` words."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += row.text.count(" ") + 1
        if size >= block_words:
            yield Questions(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Questions(ids, texts)


def find_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and question found in it: the longest match of the two, unchanged ones first."""
    ship_package(docs.sparkSession)
    schema = "doc_id long, item_id long, matched_words long, first_word long, changed boolean"

    def search(questions: Questions) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows = list(questions.matches(Texts(batch.column("text"))))
                if rows:
                    text, question, words, first, changed = map(np.array, zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(text)), pa.array(questions.ids[question]),
                         pa.array(words), pa.array(first), pa.array(changed)],
                        names=["doc_id", "item_id", "matched_words", "first_word", "changed"])
        return run

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for questions in question_blocks(benchmark):
        found = found.union(rows.mapInArrow(search(questions), schema))
    best = F.max_by(F.struct("matched_words", "first_word", "changed"),
                    F.struct("matched_words", ~F.col("changed"), -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def without_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, in which no question was found."""
    ship_package(docs.sparkSession)

    def clean(questions: Questions) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[m[0] for m in questions.matches(Texts(batch.column("text")))]] = False
                yield batch.filter(pa.array(keep))
        return run

    for questions in question_blocks(benchmark):
        docs = docs.mapInArrow(clean(questions), docs.schema)
    return docs


def document_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions found in documents."""
    return find_questions(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
