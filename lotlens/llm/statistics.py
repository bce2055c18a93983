"""Counts of words, characters, lines and repetition for every text, computed over whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.spans import Texts, chunks, mixed

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits",
    "n_punctuation", "n_letters", "n_distinct_words", "n_same_next",
)
_SPACE, _INNER, _LETTER, _UPPER, _DIGIT, _SYMBOL, _POINT, _WIDE = range(8)


def _classes() -> np.ndarray:
    kinds = np.full(256, _POINT, np.uint8)
    for b in range(256):
        c = chr(b)
        if b in b" \t\n\x0b\x0c\r":
            kinds[b] = _SPACE
        elif b >= 128:
            kinds[b] = _INNER if b < 192 else _WIDE
        elif c.isalpha():
            kinds[b] = _UPPER if c.isupper() else _LETTER
        elif c.isdigit():
            kinds[b] = _DIGIT
        elif c in "#*$%&|<>":
            kinds[b] = _SYMBOL
    return kinds


KINDS = _classes()


def _repeated(values: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of text ``of``: whether the text has it twice or more, and whether it has it earlier."""
    keys = mixed(values + mixed(of.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.concatenate([[False], same])[: len(keys)]
    twice, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order], earlier[order] = later | np.concatenate([same, [False]])[: len(keys)], later
    return twice, earlier


def count(texts: Texts) -> dict[str, np.ndarray]:
    n = len(texts.first)
    kind = KINDS[texts.data]
    kinds = np.stack([np.add.reduceat(kind == k, texts.first, dtype=np.int64) for k in range(8)], 1)
    n_words = np.diff(texts.words)
    of_word, word = np.repeat(np.arange(n), n_words), texts.word_hashes()

    value, begin, at = texts.runs(3)
    of_run = np.repeat(np.arange(n), np.diff(at))
    twice, _ = _repeated(value, of_run)
    edges = np.zeros(len(word) + 4, np.int64)
    np.add.at(edges, begin[twice], 1)
    np.add.at(edges, begin[twice] + 3, -1)

    line_end = np.flatnonzero(texts.data == 10)
    line_start = np.concatenate([[0], line_end + 1])[:-1]
    worded = np.searchsorted(texts.start, line_end) > np.searchsorted(texts.start, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    of_line = np.searchsorted(texts.first, line_start, "right") - 1
    _, earlier_line = _repeated(texts.hashes(line_start, line_end), of_line)
    _, earlier_word = _repeated(word, of_word)
    per_text = lambda of: np.bincount(of, minlength=n)
    return {
        "n_words": n_words,
        "word_chars": kinds.sum(1) - kinds[:, _SPACE] - kinds[:, _INNER],
        "n_symbols": kinds[:, _SYMBOL],
        "n_dup_lines": per_text(of_line[earlier_line]),
        "n_repeat_words": per_text(of_word[np.cumsum(edges)[: len(word)] > 0]),
        "n_lines": per_text(of_line),
        "n_upper": kinds[:, _UPPER],
        "n_digits": kinds[:, _DIGIT],
        "n_punctuation": kinds[:, _POINT],
        "n_letters": kinds[:, _LETTER] + kinds[:, _UPPER] + kinds[:, _WIDE],
        "n_distinct_words": n_words - per_text(of_word[earlier_word]),
        "n_same_next": per_text(of_word[1:][(word[1:] == word[:-1]) & (of_word[1:] == of_word[:-1])]),
    }


def text_statistics(docs: DataFrame, text: str = "text", within: str | None = None, **kept: Column) -> DataFrame:
    """The columns ``kept`` and the ``COUNTS`` of each row's text; a null text has none of anything.

    Words are runs of characters other than space, tab and line ends. ``n_dup_lines`` counts
    lines equal to an earlier one, ``n_repeat_words`` words in a run of three that the text
    has more than once, ``n_same_next`` words equal to the one before.
    If whole rows are kept as a struct, ``within`` names it, and the text is taken from there.
    """
    rows = docs.select(*(c.alias(k) for k, c in kept.items()), *([] if within else [F.col(text).alias("_text")]))
    names, n_kept = [*kept, *COUNTS], len(kept)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch[within].field(text) if within else batch["_text"]):
                part = batch.slice(at, len(texts.first))
                found = count(texts)
                columns = part.columns[:n_kept] + [pa.array(found[k], pa.int64()) for k in COUNTS]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = rows.drop("_text").schema
    for k in COUNTS:
        schema = schema.add(k, "long")
    return rows.mapInArrow(counted, schema)


def shares() -> dict[str, Column]:
    """Rates that don't depend on a text's length; an empty text has 0 for all."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "symbol_rate": per("n_symbols", "word_chars"),
        "upper_rate": per("n_upper", "n_letters"),
        "digit_rate": per("n_digits", "word_chars"),
        "punctuation_rate": per("n_punctuation", "word_chars"),
        "repeat_rate": per("n_repeat_words", "n_words"),
        "same_next_rate": per("n_same_next", "n_words"),
        "distinct_rate": per("n_distinct_words", "n_words"),
        "dup_line_rate": per("n_dup_lines", "n_lines"),
        "word_length": per("word_chars", "n_words"),
        "line_length": per("n_words", "n_lines"),
    }
