"""Toxicity detection with a chain of linear classifiers.

The categories are predicted one after the other. Each model sees the words of a
text and the probabilities that the earlier models gave it, so that what is known
about one category informs the next. While training, those probabilities come
from models that did not see the row (out-of-fold predictions), as they will for
new texts.

A text is described by which words and word beginnings it has, ignoring case and
punctuation; beginnings catch inflected and compounded forms. Words that tell the
categories apart are chosen from the counts of all labelled rows. The models are
then fitted on a bounded sample of labelled rows (``max_rows``).

Defined results: a null or empty text has no words and gets the models' base
probability, which is never toxic; repeated rows get equal results; rows
without a label teach nothing; if a category lacks both kinds of examples, its
probability is the share of its positive ones (0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm.words import Texts, slices
from clickcart.operators.joins import join_dimension
from clickcart.session import ship_package

# Chain order: what is known of a text's quality informs the toxicity model.
CATEGORIES = ("low_quality", "toxic")
MAX_ROWS = 10_000
MAX_FEATURES = 4_000
FOLDS = 3
# A feature must be tied to a category this strongly (chi-squared, one degree of
# freedom): far beyond chance even when millions of features are tried.
MIN_CHI2 = 40.0
# The verdict's threshold is the lowest that calls at most this share of harmless
# training rows toxic, judged by out-of-fold predictions, within these limits.
MAX_FALSE = 0.0005
THRESHOLDS = (0.1, 0.5)

_BEGINNINGS = (4, 5, 6)  # bytes
_TOKEN = bytes(int(chr(b).isalnum() if b < 128 else True) for b in range(256))


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text that each stands in."""
    starts, ends, firsts = texts.spans(texts.where(_TOKEN))
    prefix = texts.prefix_hash(lower=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    values, owners = [texts.span_hash(prefix, starts, ends)], [owner]
    for size in _BEGINNINGS:
        longer = ends - starts > size
        begin = starts[longer]
        values.append(texts.span_hash(prefix, begin, begin + size) ^ np.uint64(size))
        owners.append(owner[longer])
    return np.concatenate(values), np.concatenate(owners)


def _distinct(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each (text, feature) once."""
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], owners[new]


def _count_features(categories: tuple[str, ...]):
    """Per task: how many labelled texts have a feature, in total and per category."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, np.uint64), np.zeros((0, 1 + len(categories)), np.int64)

        def packed():
            for at in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at:at + 100_000].view(np.int64)),
                     *(pa.array(c) for c in sums[at:at + 100_000].T)], names=["feature", "n", *categories])

        for batch in slices(batches):
            values, owners = _distinct(*_features(Texts(batch.column("text"))))
            labels = np.stack([np.ones(batch.num_rows, np.int64),
                               *(batch.column(c).to_numpy(zero_copy_only=False) for c in categories)], axis=1)
            distinct, at = np.unique(np.concatenate([keys, values]), return_inverse=True)
            total = np.zeros((len(distinct), labels.shape[1]), np.int64)
            total[at[:len(keys)]] = sums
            for c in range(labels.shape[1]):
                total[:, c] += np.bincount(at[len(keys):], weights=labels[owners, c],
                                           minlength=len(distinct)).astype(np.int64)
            keys, sums = distinct, total
            if len(keys) > 500_000:
                yield from packed()
                keys, sums = keys[:0], sums[:0]
        yield from packed()

    return count


def select_features(labelled: DataFrame, categories: tuple[str, ...], limit: int = MAX_FEATURES) -> np.ndarray:
    """The features most clearly tied to a category over all labelled rows, as sorted hashes."""
    counts = labelled.mapInArrow(_count_features(categories),
                                 "feature long, n long, " + ", ".join(f"{c} long" for c in categories))
    counts = counts.groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("n", *categories))).where("n >= 5")
    rows = labelled.agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    if not rows.n:
        return np.zeros(0, np.uint64)
    strength = []
    for c in categories:
        positive = float(rows[c] or 0)
        difference = F.col(c) * float(rows.n) - F.col("n") * positive
        spread = F.col("n") * (rows.n - F.col("n")) * max(positive * (rows.n - positive), 1e-9)
        strength.append(F.when(spread > 0, difference * difference * float(rows.n) / spread).otherwise(0.0))
    # Equal shares of the places, so that a common category can't crowd out a rare one.
    chosen: set[int] = set()
    for s in strength:
        best = counts.where(s >= MIN_CHI2).orderBy(s.desc(), "feature").limit(limit // len(categories))
        chosen.update(r.feature for r in best.select("feature").collect())
    return np.sort(np.array(sorted(chosen), dtype=np.int64).view(np.uint64))


def _fit(rows: np.ndarray, columns: np.ndarray, dense: np.ndarray, labels: np.ndarray, width: int,
         steps: int = 200, ridge: float = 1e-4) -> np.ndarray:
    """L2-regularised logistic regression by Nesterov's accelerated gradient.

    ``rows`` and ``columns`` are the ones of a sparse 0/1 matrix; ``dense`` has
    further columns. The result holds weights of both, then the intercept.
    """
    n = len(labels)
    weights = ahead = np.zeros(width + dense.shape[1] + 1)
    # The step follows the largest possible curvature, column by column.
    curve = np.concatenate([np.bincount(columns, minlength=width), (dense ** 2).sum(axis=0), [n]]) / n
    per_row = np.bincount(rows, minlength=n).max(initial=0) ** 0.5 + dense.shape[1] + 1
    rate = 4.0 / (per_row * np.maximum(curve, 1 / n) + ridge)
    for k in range(steps):
        z = np.bincount(rows, weights=ahead[columns], minlength=n) + dense @ ahead[width:-1] + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / n
        slope = np.concatenate([np.bincount(columns, weights=error[rows], minlength=width),
                                error @ dense, [error.sum()]])
        slope[:-1] += ridge * ahead[:-1]
        following = ahead - rate * slope
        ahead = following + k / (k + 3) * (following - weights)
        weights = following
    return weights


def _probability(weights: np.ndarray, rows: np.ndarray, columns: np.ndarray, dense: np.ndarray) -> np.ndarray:
    width = len(weights) - dense.shape[1] - 1
    z = (np.bincount(rows, weights=weights[:width][columns], minlength=len(dense))
         + dense @ weights[width:-1] + weights[-1])
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class ClassifierChain:
    """One linear model per category, in chain order, over shared text features."""

    categories: tuple[str, ...]
    features: np.ndarray
    models: list[np.ndarray] = field(default_factory=list)
    threshold: float = THRESHOLDS[1]

    def match(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(text, feature number) of every known feature that a text has, each once."""
        values, owners = _features(texts)
        if not len(self.features):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.features, values), len(self.features) - 1)
        known = self.features[at] == values
        pairs = np.unique(owners[known] * len(self.features) + at[known])
        return pairs // len(self.features), pairs % len(self.features)

    def fit(self, rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> None:
        """Fit the chain; ``labels`` has a column for each category."""
        before = np.zeros((len(labels), 0))
        for c in range(len(self.categories)):
            target = labels[:, c].astype(float)
            self.models.append(_fit(rows, columns, before, target, len(self.features)))
            unseen = np.zeros(len(labels))
            for fold in range(FOLDS):
                inside = folds != fold
                if inside.all():
                    continue
                number = np.cumsum(inside) - 1
                use = inside[rows]
                model = _fit(number[rows[use]], columns[use], before[inside], target[inside], len(self.features))
                unseen[~inside] = _probability(model, rows, columns, before)[~inside]
            before = np.column_stack([before, unseen])
        harmless = before[labels[:, -1] == 0, -1]
        if len(harmless) >= 1 / MAX_FALSE:
            self.threshold = float(np.clip(np.quantile(harmless, 1 - MAX_FALSE), *THRESHOLDS))

    def predict(self, texts: Texts) -> np.ndarray:
        """Probability of each text and category."""
        rows, columns = self.match(texts)
        before = np.zeros((len(texts), 0))
        for model in self.models:
            before = np.column_stack([before, _probability(model, rows, columns, before)])
        return before


def train_chain(labelled: DataFrame, categories: tuple[str, ...] = CATEGORIES,
                max_rows: int = MAX_ROWS) -> ClassifierChain:
    """Train on rows with ``doc_id``, ``text`` and a 0/1 column per category.

    Features are chosen from all rows; the models are fitted on at most
    ``max_rows`` of them, picked by a hash of ``doc_id``.
    """
    ship_package(labelled.sparkSession)
    complete = labelled.select("doc_id", "text", *(F.col(c).cast("long").alias(c) for c in categories)).dropna()
    chain = ClassifierChain(categories, select_features(complete, categories))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, columns = chain.match(Texts(batch.column("text")))
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), pa.array(columns.astype(np.int32))),
                 *(batch.column(c) for c in ("fold", *categories))], names=["found", "fold", *categories])

    order = F.xxhash64("doc_id")
    chosen = complete.select("doc_id", *categories).orderBy(order, "doc_id").limit(max_rows).select("doc_id").distinct()
    sample = (complete.join(F.broadcast(chosen), "doc_id", "left_semi")
              .withColumn("fold", F.pmod(order, F.lit(FOLDS)).cast("int")))
    table = sample.mapInArrow(describe, "found array<int>, fold int, " + ", ".join(f"{c} long" for c in categories))
    found = table.limit(max_rows).toPandas()
    if len(found):
        rows = np.repeat(np.arange(len(found)), found["found"].str.len().to_numpy(np.int64))
        chain.fit(rows, np.concatenate([*found["found"], []]).astype(np.int64),
                  found[list(categories)].to_numpy(), found["fold"].to_numpy())
    else:
        chain.models = [np.append(np.zeros(len(chain.features) + c), -30.0) for c in range(len(categories))]
    return chain


def score_texts(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """``doc_id``, a probability ``p_<category>`` for each category, and the verdict ``is_toxic``."""
    ship_package(docs.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = chain.predict(Texts(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(p) for p in found.T), pa.array(found[:, -1] > chain.threshold)],
                names=["doc_id", *(f"p_{c}" for c in chain.categories), "is_toxic"])

    schema = docs.select("doc_id").schema
    for c in chain.categories:
        schema = schema.add(f"p_{c}", "double")
    return docs.select("doc_id", "text").mapInArrow(predict, schema.add("is_toxic", "boolean"))


def without_toxic(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """The documents, with all their columns, that the chain doesn't call toxic."""
    ship_package(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(chain.predict(Texts(batch.column("text")))[:, -1] <= chain.threshold))

    return docs.mapInArrow(keep, docs.schema)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that have labels, with a 0/1 column for each category of the chain.

    Labels are narrow, so while their number permits they go to the texts, which
    then stay where they are read.
    """
    known = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return join_dimension(docs.select("doc_id", "text"), known, "doc_id", "inner")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities and a verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_texts(docs, train_chain(labelled_documents(docs, labels)))
