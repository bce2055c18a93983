"""Quality rules learned from labelled documents, as a readable list of conditions.

Sequential covering: grow one conjunction of thresholds that picks out rejected documents,
prune it on rows it wasn't grown on, keep it if it is precise, set aside what it covers,
and go on with the rest. The result is an ordered Spark ``when`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.labelled import SAMPLE_ROWS, training_rows
from lotlens.llm.statistics import COUNTS, shares, text_statistics


@dataclass(frozen=True)
class Rule:
    """Reject where all terms hold; a term is (statistic, "<=" or ">", threshold)."""

    terms: tuple[tuple[str, str, float], ...]

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        held = np.ones(len(next(iter(values.values()))), bool)
        for name, side, cut in self.terms:
            held &= values[name] <= cut if side == "<=" else values[name] > cut
        return held

    def column(self) -> Column:
        held = F.lit(True)
        for name, side, cut in self.terms:
            held = held & (F.col(name) <= cut if side == "<=" else F.col(name) > cut)
        return held

    def __str__(self) -> str:
        return " and ".join(f"{name} {side} {cut:.4g}" for name, side, cut in self.terms)


def _best_term(values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, tuple[str, str, float] | None]:
    """The threshold with the greatest gain in information about bad rows, counted over those it keeps."""
    best, term, rate = 1e-9, None, np.log2(max(bad.mean(), 1e-9)) if len(bad) else 0.0
    for name, x in values.items():
        order = np.argsort(x, kind="stable")
        cuts = np.flatnonzero(np.diff(x[order]) > 0)
        hits = np.cumsum(bad[order])[cuts]
        for side, p, n in (("<=", hits, cuts + 1), (">", bad.sum() - hits, len(x) - cuts - 1)):
            if len(cuts):
                gain = p * (np.log2(np.maximum(p, 1e-9) / n) - rate)
                k = int(np.argmax(gain))
                if gain[k] > best:
                    middle = (x[order][cuts[k]] + x[order][cuts[k] + 1]) / 2
                    best, term = gain[k], (name, side, float(middle))
    return best, term


def learn(
    values: dict[str, np.ndarray], bad: np.ndarray, *, precision: float = 0.9, least: int = 3, max_terms: int = 4, max_rules: int = 32
) -> list[Rule]:
    """Rules for rejecting, in order. Each is right for ``precision`` of the rows it covers, and covers ``least`` bad ones.

    Without bad rows, or without rows, there are no rules and everything is kept.
    """
    rules: list[Rule] = []
    bad = np.asarray(bad, bool)
    left, grown_on = np.ones(len(bad), bool), np.arange(len(bad)) % 3 > 0
    while len(rules) < max_rules and (left & bad).sum() >= least:
        inside, terms = left & grown_on, []
        while len(terms) < max_terms and (inside & ~bad).any():
            _, term = _best_term({k: x[inside] for k, x in values.items()}, bad[inside])
            if term is None:
                break
            terms = [t for t in terms if t[:2] != term[:2]] + [term]
            inside &= Rule((term,)).covers(values)
        def worth(k: int) -> tuple[float, int]:
            held = Rule(tuple(terms[:k])).covers(values) & left & ~grown_on
            p, n = int((held & bad).sum()), int((held & ~bad).sum())
            return (p - n) / max(p + n, 1), -k
        if not terms:
            break
        rule = Rule(tuple(terms[: max(range(1, len(terms) + 1), key=worth)]))
        held = rule.covers(values) & left
        if (held & bad).sum() < max(least, precision * held.sum()):
            break
        rules.append(rule)
        left &= ~held
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that rejects the row; null where none does."""
    found = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(rule.column(), F.lit(i)).otherwise(found)
    return found


def learn_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules from at most ``sample_rows`` reviewed documents outside the held-out quarter."""
    reviewed, _ = training_rows(docs, labels, sample_rows)
    return learn({k: reviewed[k] for k in shares()}, reviewed["quality"] == 0)


def apply_rules(docs: DataFrame, rules: list[Rule], text: str = "text", **kept: Column) -> DataFrame:
    """The columns ``kept``, the text's counts and ``rejected_by``, the number of the first rule that rejects it, or null.

    A null text counts as empty. Every row is judged by itself, and an empty table gives an empty one.
    """
    return text_statistics(docs, text, **kept).withColumns(shares()).select(
        *kept, *COUNTS, verdict(rules).alias("rejected_by")
    )
