"""Quality scores learned from trusted good documents and unlabelled text only.

Positive-unlabelled learning: the loss on bad documents is the loss of calling unlabelled
text bad less the part owed to good documents in it, which their share in the unlabelled
text gives. Where that difference would fall below zero, the model is only fitting noise,
and its step is reversed. The share of good documents is itself estimated, from the scores
of a first model that tells trusted from unlabelled text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.labelled import SAMPLE_ROWS, training_rows
from lotlens.llm.statistics import shares, text_statistics

BINS = 10


@dataclass(frozen=True)
class PuModel:
    """A linear model over statistics cut into bins at quantiles."""

    names: tuple[str, ...]
    cuts: tuple[np.ndarray, ...]
    weights: np.ndarray
    prior: float

    def score(self, values: dict[str, np.ndarray]) -> np.ndarray:
        """Between 0 and 1; higher where a document is likelier to be good."""
        return _sigmoid(_features(values, self.names, self.cuts) @ self.weights)

    def column(self) -> Column:
        """The same score as an expression over columns with the statistics' names."""
        total, at = F.lit(float(self.weights[0])), 1
        for name, cuts in zip(self.names, self.cuts):
            inner = F.lit(1)
            for cut in cuts:
                inner = inner + (F.col(name) > float(cut)).cast("int")
            total = total + F.element_at(F.lit(self.weights[at : at + len(cuts) + 1].tolist()), inner)
            at += len(cuts) + 1
        return 1 / (1 + F.exp(-total))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _features(values: dict[str, np.ndarray], names: tuple[str, ...], cuts: tuple[np.ndarray, ...]) -> np.ndarray:
    columns = [np.ones((len(values[names[0]]), 1))]
    for name, at in zip(names, cuts):
        columns.append(np.eye(len(at) + 1)[np.searchsorted(at, np.asarray(values[name], float))])
    return np.hstack(columns)


def _descend(gradient, size: int, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Adam from zero weights."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def class_prior(good: np.ndarray, unlabelled: np.ndarray, least: float = 0.1) -> float:
    """The share of good documents in unlabelled text, from scores of a model that tells the two sets apart.

    Above any score, unlabelled text has at least the good documents' share of it times the
    prior; the score at which the rest is smallest bounds the prior most closely.
    """
    at = np.quantile(good, np.linspace(0, 1 - least, 91))
    above_good = (good[:, None] >= at).mean(0)
    above_all = (unlabelled[:, None] >= at).mean(0)
    slack = np.sqrt(np.log(20) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
    k = int(np.argmin((above_all + slack) / above_good))
    return float(np.clip(above_all[k] / above_good[k], 0.01, 0.99))


def fit(
    good: dict[str, np.ndarray], unlabelled: dict[str, np.ndarray], prior: float | None = None, penalty: float = 0.003
) -> PuModel:
    """Fit on trusted good and unlabelled documents. Without either, every document scores the same.

    ``prior`` is the share of good documents in unlabelled text where an audit has estimated it.
    """
    names = tuple(good)
    every = {k: np.concatenate([good[k], unlabelled[k]]).astype(float) for k in names}
    cuts = tuple(np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for x in every.values())
    p, u = _features(good, names, cuts), _features(unlabelled, names, cuts)
    size = p.shape[1]
    if not len(p) or not len(u):
        return PuModel(names, cuts, np.zeros(size), 0.5)

    def apart(w: np.ndarray) -> np.ndarray:
        return p.T @ (_sigmoid(p @ w) - 1) / len(p) + u.T @ _sigmoid(u @ w) / len(u) + penalty * w

    if prior is None:
        first = _descend(apart, size)
        prior = class_prior(p @ first, u @ first)

    def unbiased(w: np.ndarray) -> np.ndarray:
        gp, gu = p @ w, u @ w
        as_bad = u.T @ _sigmoid(gu) / len(u) - prior * (p.T @ _sigmoid(gp)) / len(p)
        if np.logaddexp(0, gu).mean() < prior * np.logaddexp(0, gp).mean():
            return -as_bad
        return prior * (p.T @ (_sigmoid(gp) - 1)) / len(p) + as_bad + penalty * w

    return PuModel(names, cuts, _descend(unbiased, size), prior)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> PuModel:
    """Fit on at most ``sample_rows`` reviewed and as many unlabelled documents outside the held-out quarter.

    Of the reviewed documents only the good ones are trained on; all of them together give
    the share of good documents. Without any, that share is estimated from the scores.
    """
    reviewed, unlabelled = training_rows(docs, labels, sample_rows)
    good = reviewed["quality"] == 1
    prior = float(np.clip(good.mean(), 0.01, 0.99)) if (~good).any() else None
    return fit({k: reviewed[k][good] for k in shares()}, {k: unlabelled[k] for k in shares()}, prior)


def score_documents(docs: DataFrame, model: PuModel, text: str = "text", within: str | None = None, **kept: Column) -> DataFrame:
    """The columns ``kept`` of each row and its ``score``; ``within`` names a kept struct that holds the text.

    Null and empty texts have statistics of zero and get the score of these. Every row is
    scored by itself, so repeated rows score alike and an empty table gives an empty one.
    """
    return text_statistics(docs, text, within, **kept).withColumns(shares()).select(*kept, model.column().alias("score"))
