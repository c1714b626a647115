"""Toxicity scores from a chain of linear classifiers.

The categories are learned in order.  Each model sees which telling words a document has
and the earlier categories' probabilities.  For training, those come from models that did
not see the document (out of fold), so a later model relies on them only as far as they
hold for new text.

Spark finds the telling words and scores all documents.  The models themselves are fitted
on the driver, to a sample of fixed size.  Every telling word of the sample is a feature: a
limit on their number would let the words of one much-copied text crowd out the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.filters import build_filter, id_hash
from wattgrid.llm.tables import materialize, read_documents, text_or_empty

TRAINING_ROWS = 8_000
FOLDS = 3
ROUNDS = 150
PENALTY = 0.0005
_WORD = re.compile(r"[^\W\d_]+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Features:
    """The words of each row, one (row, word) pair for each, and the earlier categories' chances.

    Weights stand in the order intercept, words, earlier categories.
    """

    rows: np.ndarray
    words: np.ndarray
    vocabulary: int
    earlier: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each row."""
        words = np.bincount(self.rows, weights[1 + self.words], len(self.earlier))
        return weights[0] + words + self.earlier @ weights[1 + self.vocabulary :]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each weight, the sum of ``values`` over the rows, times its feature."""
        words = np.bincount(self.words, values[self.rows], self.vocabulary)
        return np.concatenate([[values.sum()], words, values @ self.earlier])

    def of_words(self, kept: np.ndarray) -> Features:
        """The same rows, without the words where ``kept`` is false; their weights stay zero."""
        held = kept[self.words]
        return replace(self, rows=self.rows[held], words=self.words[held])

    def only(self, kept: np.ndarray) -> Features:
        """The rows where ``kept`` is true."""
        held = kept[self.rows]
        places = np.cumsum(kept) - 1
        return Features(places[self.rows[held]], self.words[held], self.vocabulary, self.earlier[kept])


def fit_linear(features: Features, label: np.ndarray) -> np.ndarray:
    """Logistic regression with an absolute-value penalty; the first weight is the intercept.

    Accelerated proximal steps; each weight's step follows from a bound on its curvature.
    """
    weights = ahead = np.zeros(1 + features.vocabulary + features.earlier.shape[1])
    pace = 4 * len(label) / np.maximum(features.totals(features.scores(np.ones(len(weights)))), 1e-9)
    for step in range(1, ROUNDS + 1):
        slope = features.totals(_sigmoid(features.scores(ahead)) - label) / len(label)
        moved = ahead - pace * slope
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - pace[1:] * PENALTY, 0)
        ahead = moved + (step - 1) / (step + 2) * (moved - weights)
        weights = moved
    return weights


def out_of_fold(features: Features, label: np.ndarray, folds: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Each row's probability from the model fitted without its fold.

    ``telling[fold]`` marks the words that tell by the labels outside that fold.
    """
    chance = np.zeros(len(label))
    for fold in np.unique(folds):
        held = folds == fold
        weights = fit_linear(features.of_words(telling[fold]).only(~held), label[~held])
        chance[held] = _sigmoid(features.only(held).scores(weights))
    return chance


def best_threshold(chance: np.ndarray, label: np.ndarray) -> float:
    """The decision threshold, in hundredths, with the best F1; of equal ones, the middle."""
    steps = np.arange(1, 100) / 100
    found = [2 * label[chance >= s].sum() / max((chance >= s).sum() + label.sum(), 1) for s in steps]
    return float(np.median(steps[np.array(found) >= max(found) - 1e-9]))


@dataclass
class ToxicityChain:
    """A fitted chain: the vocabulary, one weight vector per category, and the threshold of the last."""

    vocabulary: list[str]
    categories: list[str]
    weights: list[np.ndarray]
    threshold: float

    def __post_init__(self):
        self.places = {word: i for i, word in enumerate(self.vocabulary)}

    def chances(self, text: str | None) -> list[float]:
        """Probability of each category, in order."""
        places = self.places
        found = [places[word] for word in set(_WORD.findall((text or "").lower())) if word in places]
        out: list[float] = []
        for weights in self.weights:
            words = weights[1 : 1 + len(places)]
            out.append(float(_sigmoid(weights[0] + words[found].sum() + weights[1 + len(places) :] @ np.array(out))))
        return out

    def with_chances(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``chances``, an array of the categories' probabilities."""
        chain = self

        @F.pandas_udf("array<double>")
        def score(texts: pd.Series) -> pd.Series:
            return texts.map(chain.chances)

        return docs.withColumn("chances", score("text"))

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id, ``chance_`` columns with each category's probability, and ``toxic``: whether the last reaches the threshold.

        Null and empty texts have no words and score as such texts do.  Every row gets an
        answer, repeated ones too; columns other than doc_id and text are ignored.
        """
        scored = self.with_chances(docs.select("doc_id", "text"))
        columns = [F.col("chances")[i].alias(f"chance_{c}") for i, c in enumerate(self.categories)]
        return scored.select("doc_id", *columns, (F.col("chances")[len(columns) - 1] >= self.threshold).alias("toxic"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """``docs``, all columns, without the rows that score as toxic."""
        scored = self.with_chances(docs.select(F.struct("*").alias("row"), "text"))
        return scored.filter(F.col("chances")[len(self.categories) - 1] < self.threshold).select("row.*")


def _words(docs: DataFrame, *columns: str) -> DataFrame:
    """One row for each distinct lower-case word of letters of each document; a null word if it has none."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(set(_WORD.findall(text.lower()))) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(words, pa.list_(pa.string()))], [*columns, "words"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    listed = docs.select(*columns, "text").mapInArrow(split, f"{kinds}, words array<string>")
    return listed.select(*columns, F.explode_outer("words").alias("word"))


def telling_words(words: DataFrame, sample: pd.DataFrame, categories: list[str]) -> DataFrame:
    """Words whose share in some category departs from chance by four standard deviations.

    ``telling`` has one flag for each fold, judged by the rows outside it, and a last one
    judged by all rows.  Words that no flag marks are left out.
    """
    sums = [F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]]
    by_fold = words.filter("word is not null").groupBy("word", "fold").agg(*sums)
    flags, totals = [], []
    for fold in range(FOLDS + 1):
        seen = sample[sample["fold"] != fold]
        inside = F.col("fold") != fold
        total = lambda c: F.coalesce(F.sum(F.when(inside, F.col(c))), F.lit(0.0)).alias(f"{c}_{fold}")
        totals += [total("n"), *[total(c) for c in categories]]
        departure = [F.lit(0.0)]
        for c in categories:
            p = float(np.clip(seen[c].mean() if len(seen) else 0.5, 1e-6, 1 - 1e-6))
            n = F.col(f"n_{fold}")
            departure.append(F.abs(F.col(f"{c}_{fold}") - n * p) / F.sqrt(F.greatest(n, F.lit(1.0)) * p * (1 - p)))
        flags.append((F.col(f"n_{fold}") >= 3) & (F.greatest(*departure) >= 4))
    found = by_fold.groupBy("word").agg(*totals).select("word", F.array(*flags).alias("telling"))
    return found.filter(F.exists("telling", lambda flag: flag))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], training_rows: int = TRAINING_ROWS) -> ToxicityChain:
    """Fit the chain on ``labels`` (doc_id and one 0/1 column for each category, in order).

    At most about ``training_rows`` labelled documents are used, chosen by a hash of their
    doc_id.  The vocabulary is every word whose share in some category departs from chance by
    four standard deviations at least.  Folds follow a hash of the text, so copies share one,
    and the models that score a fold choose their words without its labels.  The last category
    decides, at the threshold with the best F1 out of fold.  Labels with nulls, and labels of
    unknown documents, are left out; without any labels, nothing is toxic.
    """
    known = labels.select("doc_id", *[F.col(c).cast("double").alias(c) for c in categories]).dropna().dropDuplicates(["doc_id"])
    share = min(1.0, training_rows / max(known.count(), 1))
    known = materialize(known.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(share * 1_000_000)))
    maybe = build_filter(known.select(id_hash()), known.count()).column(id_hash())
    rows = docs.select("doc_id", text_or_empty().alias("text")).filter(maybe).join(known, "doc_id").dropDuplicates(["doc_id"])
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"))
    words = materialize(_words(rows, "doc_id", "fold", *categories))

    sample = words.select("doc_id", "fold", *categories).distinct().toArrow().to_pandas()  # within training_rows
    found = telling_words(words, sample, categories).orderBy("word").toArrow()  # within the sample's words
    vocabulary = found["word"].to_pylist()
    telling = np.array(found["telling"].to_pylist(), bool).reshape(-1, FOLDS + 1).T

    places = docs.sparkSession.createDataFrame(list(enumerate(vocabulary)), "place int, word string")
    held = words.join(F.broadcast(places), "word").select("doc_id", "place").toArrow()  # within the sample's words
    rows_held = pd.Index(sample["doc_id"]).get_indexer(held["doc_id"].to_numpy())
    features = Features(rows_held.astype(np.int32), held["place"].to_numpy(), len(vocabulary), np.zeros((len(sample), 0)))
    folds = sample["fold"].to_numpy(int)

    weights, threshold = [], 1.0
    for category in categories:
        label = sample[category].to_numpy(float)
        weights.append(fit_linear(features.of_words(telling[FOLDS]), label) if len(sample) else np.zeros(1 + len(vocabulary) + features.earlier.shape[1]))
        chance = out_of_fold(features, label, folds, telling)
        threshold = best_threshold(chance, label) if label.any() else 1.0
        features = replace(features, earlier=np.column_stack([features.earlier, chance]))
    return ToxicityChain(vocabulary, categories, weights, threshold)


def document_chain(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """The chain for this corpus: low quality first, then toxic."""
    known = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), F.col("toxic").alias("toxicity"))
    return fit_chain(docs, known, ["low_quality", "toxicity"])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities of every document and whether to reject it as toxic."""
    docs = read_documents(spark, data_dir)
    return document_chain(docs, read_documents(spark, data_dir, "labels")).score(docs)
