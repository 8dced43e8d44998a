"""Text quality classification with a Naive Bayes SVM (NBSVM; Wang and Manning, ACL 2012).

Each text is represented by binary hashed n-gram features, scaled by their log-count ratio between
good and bad examples. A linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al.,
ICML 2008), and a sigmoid fitted on held-out examples calibrates its margins into probabilities.

Training is distributed following Lee and Roth (ICML 2015): each task updates the dual variables of
its own examples, and an exact line search combines the steps. Texts and n-grams stay on executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.llm.batches import WordBatch, hash_strings, list_array, iter_text_chunks
from earnmark.llm.corpus import text_or_empty, sanitize_utf8
from earnmark.llm.examples import (
    CALIBRATION_FOLD,
    MAX_EXAMPLES,
    sample_labelled_examples,
)
from earnmark.llm.parameters import read_parameters, write_parameters
from earnmark.runtime import stage

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
MAX_WORD_NGRAM = 2
MAX_SHAPE_NGRAM = 4
# Regex replacements that map a word to its shape, e.g. "Hello!!" becomes "Aa!!".
SHAPE_RULES = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}
REPEATED_WORD_SHAPE_HASH = np.uint64(0xD6E8FEB86659FD93)
NGRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum number of tasks per sweep. This bounds the updates collected and summed on the driver,
# and more blocks would also need more sweeps to converge.
MAX_BLOCKS = 8
# Number of passes each task makes over its examples before the updates are aggregated.
LOCAL_PASSES = 3
# Training stops when a sweep's relative improvement in the dual objective falls below this.
TOLERANCE = 1e-3
# Sigmoid slope and intercept used when there are no calibration examples.
PRIOR_SIGMOID = (3.0, 0.0)


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    # One weight per feature, followed by the bias.
    weights: np.ndarray
    sigmoid: tuple[float, float] = PRIOR_SIGMOID

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each row's ``text`` is good quality.

        The score depends only on the text. Null and empty texts have no n-grams and are scored by
        the bias alone. Invalid UTF-8 is replaced with U+FFFD, and each text is loaded fully into
        memory. Duplicate rows are preserved, and empty input gives empty output. An existing
        ``score`` column is overwritten, and other columns are unchanged.
        """
        slope, intercept = self.sigmoid
        logit = self.margin(text_or_empty()) * slope + intercept
        return docs.withColumn("score", 1 / (1 + F.exp(-logit)))

    def margin(self, text: Column) -> Column:
        scaled_weights = self.ratios * self.weights[:-1]
        squared_ratios = self.ratios**2
        bias = self.weights[-1]

        @F.arrow_udf("double")
        def quality_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ngrams in map(_ngram_indicators_batch, iter_text_chunks(batches)):
                row_idx = pc.list_parent_indices(ngrams).to_numpy()
                feature_idx = ngrams.values.to_numpy()
                dot_products = np.bincount(
                    row_idx, scaled_weights[feature_idx], len(ngrams)
                )
                norms = np.sqrt(
                    np.bincount(row_idx, squared_ratios[feature_idx], len(ngrams))
                )
                yield pa.array(
                    dot_products / np.where(norms > 0, norms, 1) + bias, pa.float64()
                )

        return quality_margin(sanitize_utf8(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later documents can be scored consistently."""
        arrays = {
            "ratios": self.ratios,
            "weights": self.weights,
            "sigmoid": np.array(self.sigmoid),
        }
        write_parameters(spark, path, **arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        params = read_parameters(spark, path)
        return cls(
            params["ratios"], params["weights"], tuple(params["sigmoid"].tolist())
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    cost: float = 1.0,
    max_sweeps: int = 200,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` rows of ``labels(doc_id, label)``, where 1 is good.

    See `sample_labelled_examples` for null and duplicate handling. If either class is missing from
    the training set, every text scores the smoothed positive rate, which is 0.5 with no examples.
    Raises `ArithmeticError` if coordinate descent does not converge within ``max_sweeps``.
    """
    examples = stage(sample_labelled_examples(docs, labels, max_examples))
    is_training = F.col("fold") != CALIBRATION_FOLD
    featurized = examples.withColumn("ngrams", ngram_indicators(F.col("text"))).filter(
        is_training
    )
    training = stage(featurized.selectExpr("doc_id", "2 * label - 1 AS sign", "ngrams"))
    num_positive, num_negative = training.selectExpr(
        "count_if(sign > 0)", "count_if(sign < 0)"
    ).first()
    if not num_positive or not num_negative:
        log_odds = float(np.log((num_positive + 1) / (num_negative + 1)))
        return QualityModel(
            np.zeros(NUM_FEATURES), np.zeros(NUM_FEATURES + 1), (0.0, log_odds)
        )
    ratios = log_count_ratios(training)
    model = QualityModel(ratios, fit_linear_svm(training, ratios, cost, max_sweeps))
    holdout = (
        examples.filter(~is_training)
        .select(model.margin(F.col("text")), "label")
        .toArrow()
    )
    return replace(
        model, sigmoid=_fit_sigmoid(*(column.to_numpy() for column in holdout.columns))
    )


def ngram_indicators(text: Column) -> Column:
    """Return a text's feature indices: hashed n-grams of its lowercased words and word shapes."""

    @F.arrow_udf("array<int>")
    def ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_ngram_indicators_batch, iter_text_chunks(batches))

    return ngrams(sanitize_utf8(text))


def _ngram_indicators_batch(texts: pa.Array) -> pa.ListArray:
    words = WordBatch.of(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.code]
    shapes = words.distinct
    for pattern, symbol in SHAPE_RULES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shape_hashes = hash_strings(shapes, seed=1)[words.code]
    is_repeat = (word_hashes[1:] == word_hashes[:-1]) & (
        words.owner[1:] == words.owner[:-1]
    )
    shape_hashes[1:][is_repeat] = REPEATED_WORD_SHAPE_HASH

    def iter_ngram_hashes(
        tokens: np.ndarray, max_n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = tokens
        for offset in range(max_n):
            within_text = words.owner[offset:] == words.owner[: len(hashes)]
            yield words.owner[offset:][within_text], hashes[within_text]
            hashes = hashes[:-1] * NGRAM_MULTIPLIER + tokens[offset + 1 :]

    ngram_hashes = chain(
        iter_ngram_hashes(word_hashes, MAX_WORD_NGRAM),
        iter_ngram_hashes(shape_hashes, MAX_SHAPE_NGRAM),
    )
    return words.buckets(ngram_hashes, FEATURE_BITS)


def log_count_ratios(training: DataFrame) -> np.ndarray:
    """Return each feature's smoothed log-count ratio between the classes, or 0 if it is unseen."""
    feature_counts = (
        training.select("sign", F.explode("ngrams").alias("feature"))
        .groupBy("feature")
        .agg(F.expr("count_if(sign > 0) + 1"), F.expr("count_if(sign < 0) + 1"))
    )
    features, pos_counts, neg_counts = (
        column.to_numpy() for column in feature_counts.toArrow().columns
    )
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[features] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def fit_linear_svm(
    training: DataFrame, ratios: np.ndarray, cost: float, max_sweeps: int
) -> np.ndarray:
    """Fit weights that minimise ``|w|² / 2 + cost * hinge loss`` on ``(doc_id, sign, ngrams)``."""
    sc = training.sparkSession.sparkContext
    doc_ids = np.sort(training.select("doc_id").toArrow()["doc_id"].to_numpy())
    duals = np.zeros(len(doc_ids))
    weights = np.zeros(len(ratios) + 1, np.float32)
    constants_bc = sc.broadcast((doc_ids, ratios, cost))
    for _ in range(max_sweeps):
        state_bc = sc.broadcast((duals, weights))
        dual_step, weight_step = _run_coordinate_descent_sweep(
            training, constants_bc, state_bc
        )
        state_bc.destroy()
        slope = dual_step.sum() - weights @ weight_step
        curvature = weight_step @ weight_step
        if slope <= 0:
            break
        step_size = 1.0 if curvature <= slope else slope / curvature
        duals = duals + step_size * dual_step
        weights = np.float32(weights + step_size * weight_step)
        gain = step_size * slope - step_size**2 * curvature / 2
        if gain < TOLERANCE * (duals.sum() - weights @ weights / 2):
            break
    else:
        raise ArithmeticError(f"the descent did not converge in {max_sweeps} sweeps")
    constants_bc.destroy()
    return weights


def _run_coordinate_descent_sweep(
    training: DataFrame, constants_bc: Broadcast, state_bc: Broadcast
) -> list[np.ndarray]:
    """Run coordinate descent on each partition, and sum the resulting dual and weight steps."""

    def optimize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_ids, ratios, cost = constants_bc.value
        duals, weights = (values.astype(np.float64) for values in state_bc.value)
        for batch in batches:
            dual_indices = np.searchsorted(doc_ids, batch["doc_id"].to_numpy())
            rows = list(zip(dual_indices, _iter_signed_features(batch, ratios)))
            for _ in range(LOCAL_PASSES):
                for i, (feature_idx, values) in rows:
                    delta = (1 - weights[feature_idx] @ values) / (values @ values)
                    delta = min(max(delta, -duals[i]), cost - duals[i])
                    if delta:
                        duals[i] += delta
                        weights[feature_idx] += delta * values
        steps = [new - old for new, old in zip((duals, weights), state_bc.value)]
        yield pa.record_batch(
            [list_array(step, [len(step)]) for step in steps], ["dual", "weight"]
        )

    blocks = training.coalesce(MAX_BLOCKS)
    steps = blocks.mapInArrow(
        optimize_partition, "dual array<double>, weight array<double>"
    ).toArrow()
    return [sum(step.values.to_numpy() for step in column) for column in steps.columns]


def _iter_signed_features(
    batch: pa.RecordBatch, ratios: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each example's feature indices and signed L2-normalised values, plus a bias term."""
    features = batch["ngrams"].values.to_numpy()
    offsets = batch["ngrams"].offsets.to_numpy()
    for sign, (start, end) in zip(batch["sign"].to_pylist(), pairwise(offsets)):
        feature_idx = features[start:end]
        values = ratios[feature_idx] / (np.linalg.norm(ratios[feature_idx]) or 1)
        yield np.append(feature_idx, len(ratios)), sign * np.append(values, 1.0)


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of labels on margins (Platt scaling) with a unit Gaussian prior."""
    design = np.c_[margins, np.ones(len(margins))]
    prior = np.array(PRIOR_SIGMOID)
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (probabilities - labels) + coefficients - prior
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient)
    return tuple(coefficients.tolist())
