"""Quality scores learned from trusted good texts and unlabelled web text.

Only good examples are trusted; the rest of the corpus is a mixture of good and bad in
an unknown order. With the share of good texts (the class prior) known, the risk of a
classifier on bad texts follows from the two samples: what it does on unlabelled texts
less what the good ones among them account for. That difference can't be negative, so
training steps back whenever its estimate is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.fingerprints import LINE_END, slices, spans, text_bytes
from marquee.llm.language import held_out
from marquee.llm.line_frequency import per_row, text_measures
from marquee.session import ensure_checkpoint_dir

# Rows of each sample that the model is fitted on.
MOST_EXAMPLES = 20_000
# Where each measure is cut, as shares of the sample; bad texts sit in the tails.
CUTS = (0.005, 0.01, 0.02, 0.04, 0.07, *(k / 10 for k in range(1, 10)), 0.93, 0.95, 0.96, 0.97, 0.98, 0.99, 0.995)
STEPS = 1000
LEARNING_RATE = 0.2
SHRINK = 1e-5
GOOD_FROM = 0.3

UPPER, DIGIT = np.zeros(256, bool), np.zeros(256, bool)
UPPER[65:91] = True
DIGIT[48:58] = True
POINTS = np.isin(np.arange(256), list(b".,;:!?"))


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of measures per text: length, repetition, symbols, case, punctuation and line shape."""
    data, offsets = text_bytes(texts)
    found = text_measures(data, offsets)
    words = np.maximum(found["n_words"], 1)
    chars = np.maximum(found["word_chars"], 1)
    lines = np.maximum(np.diff(spans(data, offsets, LINE_END).first), 1)
    words_of = spans(data, offsets)
    size = words_of.end - words_of.start
    return np.column_stack([
        np.log1p(found["n_words"]), found["n_repeat_words"] / words, found["n_dup_lines"] / lines,
        found["n_symbols"] / words, per_row(UPPER[data], offsets) / chars, per_row(DIGIT[data], offsets) / chars,
        per_row(POINTS[data], offsets) / words, per_row(data == 33, offsets) / words, chars / words,
        words / lines, per_row(size > 20, words_of.first) / words, per_row(size == 1, words_of.first) / words,
    ]).astype(np.float64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = text_features(batch.column("text"))
        flat = pa.FixedSizeListArray.from_arrays(pa.array(rows.reshape(-1)), rows.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), flat], ["doc_id", "features"])


# Feature rows, and the share of all rows that each stands for.
Sample = tuple[np.ndarray, np.ndarray]


class QualityModel:
    """An additive logistic model: every measure is cut into bins with a weight each."""

    def __init__(self, good: Sample, unlabelled: Sample, prior: float) -> None:
        both, shares = (np.concatenate(parts) for parts in zip(good, unlabelled, strict=True))
        self.edges = [np.unique(np.quantile(column, CUTS, weights=shares, method="inverted_cdf")) for column in both.T]
        self.begin = np.append(0, np.cumsum([len(e) + 1 for e in self.edges]))[:-1]
        self.weights, self.bias = np.zeros(sum(len(e) + 1 for e in self.edges)), 0.0
        self._fit((self._places(good[0]), good[1]), (self._places(unlabelled[0]), unlabelled[1]), prior)

    def _places(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([b + np.searchsorted(e, column, "right")
                                for b, e, column in zip(self.begin, self.edges, rows.T, strict=True)])

    def _logit(self, places: np.ndarray) -> np.ndarray:
        return self.weights[places].sum(axis=1) + self.bias

    def _fit(self, good: Sample, unlabelled: Sample, prior: float) -> None:
        """Minimise the non-negative risk by Adam steps over both samples."""
        (good, of_good), (unlabelled, of_all) = good, unlabelled
        size = len(self.weights)
        mean, square = np.zeros(size + 1), np.zeros(size + 1)

        def pull(places: np.ndarray, slope: np.ndarray) -> np.ndarray:
            return np.append(np.bincount(places.ravel(), np.repeat(slope, places.shape[1]), size), slope.sum())

        for step in range(1, STEPS + 1):
            on_good, on_all = self._logit(good), self._logit(unlabelled)
            p_good, p_all = _sigmoid(on_good), _sigmoid(on_all)
            as_bad = np.logaddexp(0, on_all) @ of_all - prior * np.logaddexp(0, on_good) @ of_good
            bad = pull(unlabelled, p_all * of_all) - prior * pull(good, p_good * of_good)
            if as_bad >= 0:
                slope = prior * pull(good, (p_good - 1) * of_good) + bad
            else:
                slope = -bad
            slope[:-1] += SHRINK * self.weights
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
            move = LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            self.weights -= move[:-1]
            self.bias -= move[-1]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self._logit(self._places(rows)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _sample(rows: DataFrame, most: int) -> Sample:
    """About ``most`` distinct feature rows or fewer, and the share of all rows that each stands for.

    Equal rows count as one with a weight. A row with n copies is drawn, by a hash, as likely as one of n
    independent draws succeeds, so a text with a large part of the corpus is always there, once. Dividing
    by that chance corrects the weights.
    """
    chance = (F.shiftrightunsigned(F.xxhash64("features"), 11) + 0.5) / 2.0 ** 53
    rate = most / max(1, rows.count())
    drawn = rows.groupBy("features").agg(F.count("*").alias("n"))
    if rate < 1:
        drawn = drawn.where(-F.log(chance) < rate * F.col("n"))
    drawn = drawn.toPandas()
    if not len(drawn):
        return np.zeros((0, 0)), np.zeros(0)
    weight = drawn["n"].to_numpy(float)
    if rate < 1:
        weight /= -np.expm1(-weight * rate)
    return np.stack(drawn["features"].to_numpy()), weight / weight.sum()


def _prior_from(good: Sample, unlabelled: Sample) -> float:
    """The share of good texts among the unlabelled, when only good ones are labelled.

    Wherever good texts lie, at least their part of the unlabelled texts lies too. So the share is at
    most that of the unlabelled texts above a score, divided by that of the good ones above it. The
    least such bound counts, among scores that a fifth of the good texts reach.
    """
    model = QualityModel(good, unlabelled, 0.5)
    own, all_scores = model.score(good[0]), model.score(unlabelled[0])
    cuts = np.quantile(own, np.arange(1, 17) / 20)
    return min(unlabelled[1][all_scores >= cut].sum() / good[1][own >= cut].sum() for cut in cuts)


def score_quality(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` for every row of ``docs``.

    ``labels`` (``doc_id``, ``quality`` 1 or 0) names the trusted good texts. The class prior is their share
    among the labelled ones, or an estimate from both samples if none is labelled 0. Labels that are null or contradict each other are
    ignored. Null and empty texts are scored as texts of no words. Without any good
    example every score is the prior.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, features array<double>").checkpoint()
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    share = known.agg(F.avg("quality")).first()[0]
    good = _sample(measured.join(known.where("quality = 1").select("doc_id"), "doc_id", "left_semi"), most_examples)
    unlabelled = _sample(measured, most_examples)
    if share == 1 and len(good[0]):
        share = _prior_from(good, unlabelled)
    prior = min(0.98, max(0.02, 0.5 if share is None else float(share)))
    if not len(good[0]):
        scored = measured.select("doc_id", F.lit(prior).alias("score"))
    else:
        model, width = QualityModel(good, unlabelled, prior), good[0].shape[1]

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, width)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))],
                                                 ["doc_id", "score"])

        scored = measured.mapInArrow(predict, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; the labels of a fifth of them are kept out of the fit."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id"), 5, 0))
    scored = score_quality(docs, labels)
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")
