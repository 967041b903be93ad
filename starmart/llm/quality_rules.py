"""Quality rules: fixed limits on length and repetition, and on a calibrated probability.

The probability is that of a logistic regression on hashed word and character n-grams. It is fitted
on a bounded sample of labelled rows and calibrated on a part of it that the fit has not seen
(Platt, 1999). Judging reads each text once and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    Words,
    as_bytes,
    iter_chunks,
    map_texts,
    prepare_workers,
    repartition_if_small,
    select_texts,
)
from starmart.llm.features import SparseRows, hash_ngrams, collect_labelled_sample

SYMBOLS = b"#*$%&|<>"

_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)
_CALIBRATION_FRACTION = 0.25
_MAX_NEWTON_ITERATIONS = 200


@dataclass(frozen=True)
class QualityModel:
    """The log-odds of good quality are ``weights`` times a text's n-grams, plus ``intercept``."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        ngrams = hash_ngrams(texts, len(self.weights).bit_length() - 1)
        return _sigmoid(ngrams.times(self.weights) + self.intercept)


@dataclass(frozen=True)
class QualityThresholds:
    """A text is kept if it is within all three."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    hash_bits: int = 18,
    penalty: float = 0.1,
) -> QualityModel:
    """Learn from at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``, 1 if good. With labels of one kind only, all texts lean
    that way; without any, all get the probability one half.
    """
    rows, good = collect_labelled_sample(docs, labels, max_rows, hash_bits)
    cut = int(len(rows) * _CALIBRATION_FRACTION)
    weights, intercept = fit_logistic(rows.rows(cut, len(rows)), good[cut:], penalty)
    margins = rows.rows(0, cut).times(weights) + intercept
    slope, shift = _fit_calibration(margins, good[:cut])
    return QualityModel((slope * weights).astype(np.float32), slope * intercept + shift)


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Per row, whatever its id: ``doc_id``, five counts, the verdicts and the ``probability``.

    Words are cut at ASCII white space; a null text has none. ``word_chars`` counts their code
    points and ``n_symbols`` the ``SYMBOLS``. ``n_dup_lines`` counts lines with a word that equal
    an earlier line, ``n_repeat_words`` the words in runs of three that the text has more than once.
    ``base_failed`` is the verdict of the first two limits and ``kept`` that of all three.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        select_texts(docs, "doc_id"),
        lambda texts: list(_compute_verdicts(texts, shared.value, limits).values()),
        _VERDICT_SCHEMA,
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def is_kept(texts: pa.Array) -> pa.Array:
        parts = iter_chunks([pa.record_batch({"text": texts.fill_null("")})])
        kept = [
            _compute_verdicts(part["text"], shared.value, limits)["kept"]
            for part in parts
        ]
        return pa.chunked_array(kept, pa.bool_()).combine_chunks()

    # Marked so that the filter stays after the step that spreads a small input over the cores.
    return repartition_if_small(docs).where(is_kept.asNondeterministic()("text"))


def _compute_verdicts(
    texts: pa.Array, model: QualityModel, limits: QualityThresholds
) -> dict[str, np.ndarray]:
    words, raw = Words(texts), as_bytes(texts)
    repeated = _count_repeated_words(words)
    failed = (words.per_text < limits.min_words) | (
        100 * repeated > limits.max_repeat_percent * words.per_text
    )
    probability = model.probabilities(texts)
    word_lengths = pc.utf8_length(words.values).to_numpy()
    return {
        "n_words": words.per_text,
        "word_chars": np.bincount(words.owner, word_lengths, len(texts)).astype(
            np.int64
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in raw]),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": ~failed & (probability >= limits.min_probability),
        "probability": probability,
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Runs of three words are numbered exactly, one word at a time, and not hashed."""
    ids = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
    starts = np.flatnonzero(words.owner[2:] == words.owner[:-2])
    run = words.owner[starts]
    for step in range(3):
        run = pd.factorize(run * len(ids) + ids[starts + step])[0]
    recurring = starts[np.bincount(run)[run] > 1]
    covered = np.zeros(len(ids), bool)
    for step in range(3):
        covered[recurring + step] = True
    return np.bincount(words.owner[covered], minlength=len(words.per_text))


def fit_logistic(
    rows: SparseRows, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression, by Newton's method."""

    def margins(point: np.ndarray) -> np.ndarray:
        return rows.times(point[:-1]) + point[-1]

    def pulled_back(per_row: np.ndarray) -> np.ndarray:
        return np.append(rows.transposed_times(per_row), per_row.sum())

    def loss(point: np.ndarray) -> float:
        scores = margins(point)
        return np.sum(
            np.logaddexp(0, scores) - targets * scores
        ) + penalty / 2 * np.sum(point**2)

    point = np.zeros(rows.width + 1)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        fitted = _sigmoid(margins(point))
        gradient = pulled_back(fitted - targets) + penalty * point
        if np.sum(gradient**2) <= (1e-5 * len(rows) + 1e-3) ** 2:
            return point[:-1], float(point[-1])
        step = _solve_conjugate_gradient(
            lambda v, p=fitted: pulled_back(p * (1 - p) * margins(v)) + penalty * v,
            -gradient,
        )
        current = loss(point)
        while loss(point + step) > current:
            step /= 2
        point += step
    raise RuntimeError(
        f"the regression did not settle in {_MAX_NEWTON_ITERATIONS} steps"
    )


def _solve_conjugate_gradient(
    product: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Conjugate gradients for ``product(x) = target``, to a tenth of the target's length."""
    x = np.zeros_like(target)
    residual = target
    direction = target
    error = start = np.sum(target**2)
    while error > 0.01 * start:
        image = product(direction)
        reach = error / np.sum(direction * image)
        x = x + reach * direction
        residual = residual - reach * image
        error, before = np.sum(residual**2), error
        direction = residual + error / before * direction
    return x


def _fit_calibration(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The slope and shift that turn unseen rows' margins into log-odds; none with one class."""
    positives = good.sum()
    negatives = len(good) - good.sum()
    if not positives or not negatives:
        return 1.0, 0.0
    targets = np.where(good, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    column = SparseRows(np.arange(len(good) + 1), np.zeros(len(good), int), margins, 1)
    (slope,), shift = fit_logistic(column, targets, penalty=1e-3)
    return float(slope), shift


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds.astype(np.float64) / 2)
