"""Text quality from trusted good examples and unlabelled text (positive-unlabelled learning)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from retailstar.llm.texts import map_texts

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))

#: Slots into which the pieces of three bytes of a text are hashed.
PIECE_SLOTS = 256


def measures(text: bytes | None) -> list[float]:
    """Numbers that describe how a whole text is written, whatever its language; all 0 for an empty one."""
    text = text or b""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]

    def share(characters: bytes) -> float:
        return len(text) - len(text.translate(None, characters))

    return [
        np.log1p(len(words)),
        min(share(SYMBOLS) / n, 3.0),
        min(text.count(b"!") / n, 3.0),
        share(CAPITALS) / size,
        share(DIGITS) / size,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        text.count(b" | ") / n,
        min(size / n, 40.0) / 10,
        len(set(lines)) / max(len(lines), 1),
        min(len(lines) / n, 1.0),
    ]


def pieces(text: bytes | None) -> np.ndarray:
    """Share of the text's pieces of three bytes that fall into each slot; all 0 for a shorter text."""
    codes = np.frombuffer(text or b"", np.uint8).astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return np.bincount(mixed >> np.uint32(24), minlength=PIECE_SLOTS) / max(len(mixed), 1)


def features(text: bytes | None) -> np.ndarray:
    """The measures of a text, then its pieces."""
    return np.concatenate((measures(text), pieces(text))).astype(np.float32)


def piece_weights(positive: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """How much more common each slot of pieces is in good rows than in unlabelled ones, as a logarithm."""
    good, other = (rows[:, -PIECE_SLOTS:].mean(axis=0) + 1e-5 for rows in (positive, unlabelled))
    return np.log(good / other)


@dataclass
class QualityModel:
    """A small network over standardised measures and the weighted sum of a text's pieces."""

    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        """What the network reads of rows of ``features``."""
        known = np.column_stack((rows[:, :-PIECE_SLOTS], rows[:, -PIECE_SLOTS:] @ self.weights))
        return (known - self.centre) / self.spread

    def logits(self, rows: np.ndarray) -> np.ndarray:
        inner, bias, outer, offset = self.layers
        return np.tanh(self.inputs(rows) @ inner + bias) @ outer + offset[0]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        return chance(self.logits(rows))


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def unbiased_risk(good: np.ndarray, other: np.ndarray, prior: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Non-negative unbiased risk of the logits of good and unlabelled rows, and the slopes to descend.

    The risk of calling unlabelled rows good, less the share that the good rows among
    them (``prior``) account for, estimates the risk on the bad ones. It cannot be
    negative: when it is, the model fits the unlabelled rows too closely, and the step
    goes back up on that part alone.
    """
    as_good = prior * np.logaddexp(0, -good).mean()
    on_bad = np.logaddexp(0, other).mean() - prior * np.logaddexp(0, good).mean()
    good_slope, other_slope = -prior * chance(good) / len(good), chance(other) / len(other)
    if on_bad < 0:
        return as_good, -good_slope, -other_slope
    return as_good + on_bad, good_slope + prior * (chance(good) - 1) / len(good), other_slope


def contrast_risk(good: np.ndarray, other: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Logistic loss of telling good rows from unlabelled ones, and its slopes."""
    return (np.logaddexp(0, -good).mean() + np.logaddexp(0, other).mean(),
            (chance(good) - 1) / len(good), chance(other) / len(other))


def descend(positive: np.ndarray, unlabelled: np.ndarray, risk: Callable, *, hidden: int = 16, rounds: int = 1500,
            batch: int = 2048, rate: float = 0.02, penalty: float = 1e-4, seed: int = 7) -> QualityModel:
    """Fit the network to a risk. Each step draws ``batch`` good and as many unlabelled rows; steps get shorter towards the end."""
    random = np.random.default_rng(seed)
    rows = np.concatenate((positive, unlabelled))
    model = QualityModel(piece_weights(positive, unlabelled), np.zeros(1), np.ones(1), [])
    known = model.inputs(rows)
    model.centre, model.spread = known.mean(axis=0), known.std(axis=0) + 1e-6
    scaled = (known - model.centre) / model.spread
    layers = model.layers = [random.normal(0, scaled.shape[1] ** -0.5, (scaled.shape[1], hidden)), np.zeros(hidden),
                             random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    for step in range(1, rounds + 1):
        inner, bias, outer, offset = layers
        data = scaled[np.concatenate((random.integers(len(positive), size=batch),
                                      random.integers(len(positive), len(rows), size=batch)))]
        active = np.tanh(data @ inner + bias)
        logit = active @ outer + offset[0]
        slope = np.concatenate(risk(logit[:batch], logit[batch:])[1:])
        below = slope[:, None] * outer * (1 - active ** 2)
        slopes = [data.T @ below + penalty * inner, below.sum(axis=0),
                  active.T @ slope + penalty * outer, np.array([slope.sum()])]
        for x, g, m, v in zip(layers, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            x -= rate * (1 - step / (rounds + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the share of good rows among the unlabelled ones, without any row known to be bad.

    One half of the rows teaches a network to tell good from unlabelled rows, which ranks the
    other half. Above any score, unlabelled rows are at least as common as the good ones
    among them, so the share of unlabelled rows there over the share of good rows bounds the
    prior. The lowest bound is taken, with an allowance for small samples.
    """
    model = descend(positive[::2], unlabelled[::2], contrast_risk, rounds=300, batch=1024)
    good, other = (np.sort(model.logits(rows[1::2] if len(rows) > 1 else rows)) for rows in (positive, unlabelled))
    of_good = 1 - np.searchsorted(good, good) / len(good)
    of_other = 1 - np.searchsorted(other, good) / len(other)
    doubt = sum(np.sqrt(np.log(40) / (2 * len(rows))) for rows in (good, other))
    best = np.argmin((of_other + doubt) / of_good)
    return float(np.clip(of_other[best] / of_good[best], 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Fit the quality model to rows of ``features`` by the non-negative unbiased risk."""
    return descend(positive, unlabelled, partial(unbiased_risk, prior=prior))


def fit_on_rows(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                good: str = "quality", max_rows: int = 20_000) -> QualityModel | None:
    """Fit on documents that ``labels`` marks good (1) and on documents of any kind, taken as unlabelled.

    At most ``max_rows`` of either are used, picked by a hash of their id, and one row of
    each id. Labels of bad documents are not needed and not read: ``class_prior`` estimates
    the share of good ones. Without a good document there is nothing to learn and the result
    is ``None``.
    """
    trusted = labels.where(F.col(good) == 1).select(id_column).distinct()
    known = docs.select(id_column).where(F.col(id_column).isNotNull()).distinct()

    def sample(rows: DataFrame) -> DataFrame:
        return rows.orderBy(F.xxhash64(id_column), id_column).limit(max_rows)

    good_rows, any_rows = (
        np.array([np.frombuffer(row[1], np.float32) for row in sorted(_measured(
            docs.join(F.broadcast(sample(rows).select(id_column)), id_column), [id_column], text)
            .groupBy(id_column).agg(F.min("features")).collect())])
        for rows in (known.join(trusted, id_column, "left_semi"), known))
    return fit(good_rows, any_rows, class_prior(good_rows, any_rows)) if len(good_rows) else None


def _measured(docs: DataFrame, keep: list[str], text: str) -> DataFrame:
    return map_texts(docs, keep, text, {"features": BinaryType()},
                     lambda: lambda texts: [[features(t).tobytes() for t in texts]])


def score_quality(docs: DataFrame, model: QualityModel | None, *, keep: list[str], text: str = "text") -> DataFrame:
    """Return the ``keep`` columns and the quality ``score`` (0 to 1) of every whole text.

    Null and empty texts are scored like a text without words, and repeated rows get equal
    scores. An empty table gives an empty result. Without a model every text scores 0.5.
    """
    def score(texts):
        if model is None:
            return [[0.5] * len(texts)]
        return [model.scores(np.array([features(t) for t in texts])).tolist()]

    return map_texts(docs, keep, text, {"score": DoubleType()}, lambda: score)
