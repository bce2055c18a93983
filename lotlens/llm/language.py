"""Language identification by rank-order profiles of character n-grams.

A language's profile is the ranking of its most frequent n-grams of one to three letters.
A text is ranked the same way; its distance to a profile is the sum over its n-grams of
how far out of place they are, and the nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile.
PROFILE_SIZE = 400
#: What a text without letters, or without a profile to compare it with, is given.
UNKNOWN = "und"
_is_letter: np.ndarray | None = None


def ngrams(text: str | None) -> np.ndarray:
    """All n-grams of a text as numbers: three places of 21 bits, 0 for anything but letters, which ends a word."""
    global _is_letter
    if _is_letter is None:
        _is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([[0], np.where(_is_letter[codes], codes, 0), [0]]).astype(np.int64)
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = (pairs[:-1] << 21 | codes[2:])[codes[1:-1] > 0]
    return np.concatenate([codes[codes > 0], pairs, triples]) if len(codes) > 2 else np.zeros(0, np.int64)


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, in order; ties go to the smaller number."""
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(grams)))
    return grams[first[np.argsort(-counts, kind="stable")[:size]]]


@dataclass(frozen=True)
class Profiles:
    """Ranks by n-gram (rows) and language (columns); ``size`` where a profile lacks the n-gram."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language and how close its profile is: 1 in the same order, 0 with no n-gram in common."""
        own = ranked(ngrams(text), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], self.size)
        away = np.where(ranks < self.size, np.abs(ranks - np.arange(len(own))[:, None]), self.size).sum(0)
        best = int(np.argmin(away))
        return self.languages[best], 1 - float(away[best]) / (self.size * len(own))


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from all rows of ``docs`` that have a language. Only the profiles come to the driver."""
    rows = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            held = 0
            for i, (name, body) in enumerate(zip(batch["lang"].to_pylist(), batch["text"])):
                found.setdefault(name, []).append(ngrams(body.as_py()))
                held += len(found[name][-1])
                if held > 4_000_000 or i + 1 == batch.num_rows:
                    for each, parts in found.items():
                        grams, counts = np.unique(np.concatenate(parts), return_counts=True)
                        yield pa.RecordBatch.from_pydict({"lang": pa.array([each] * len(grams), pa.string()), "gram": grams, "n": counts})
                    found, held = {}, 0

    counts = rows.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = counts.withColumn("rank", rank).where(F.col("rank") < size).toPandas()
    languages = tuple(sorted(top["lang"].unique()))
    grams = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), size)
    column = {name: i for i, name in enumerate(languages)}
    ranks[np.searchsorted(grams, top["gram"]), top["lang"].map(column).to_numpy(int)] = top["rank"]
    return Profiles(languages, grams, ranks, size)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text", **kept: Column) -> DataFrame:
    """The columns ``kept``, ``lang_pred`` and ``score`` of each row.

    Whole texts are ranked. A null text, or one without a letter, gets ``und`` and 0. Of
    equally near languages the first by name is taken. An empty table gives an empty one.
    """
    rows = docs.select(*(c.alias(k) for k, c in kept.items()), F.col(text).alias("_text"))
    names = [*kept, "lang_pred", "score"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(body.as_py()) for body in batch.columns[-1]]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + columns, names)

    return rows.mapInArrow(judged, rows.drop("_text").schema.add("lang_pred", "string").add("score", "double"))
