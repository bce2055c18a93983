"""SentencePiece tokens by looking all pieces up in a suffix array of a batch's words.

The different words of a batch are joined and their suffixes sorted, so every piece of the
vocabulary is a range of them, found by binary search. Each place in that range is an edge
from where the piece starts to where it ends. Edges are sorted by position and relaxed in
that order: a word's start has a last piece, and an edge extends it if merging would leave
the last piece and the new one as they are. BPE has exactly one such path, the model's own tokens.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count as counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.llm.piece_vocabulary import SPACE, Vocabulary, vocabulary

#: A word takes the spaces before it; no piece runs on from a letter to a space, and none holds a zero character.
WORD = re.compile(f"\0|{SPACE}*[^{SPACE}\0]+|{SPACE}+")
#: Characters of different words that are sorted together.
CHARS = 250_000
#: Characters of texts whose words are looked up together.
BATCH_CHARS = 4_000_000
#: Rows whose tokens are held at once.
ROWS = 1000
#: Pieces that are spelled out at once; each byte of them takes some 25 bytes meanwhile.
SPELLED = 200_000


def gathered(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each run of ``counts`` places, one run after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def suffix_array(codes: np.ndarray, longest: int) -> np.ndarray:
    """Places of ``codes`` in the order of what follows them, up to ``longest`` codes, by doubling."""
    present = np.zeros(int(codes.max()) + 1, np.int64)
    present[codes] = 1
    symbol = np.cumsum(present)[codes]
    bits = int(symbol.max()).bit_length()
    width = min(longest, 62 // bits)
    key, ahead = np.zeros(len(codes), np.int64), np.append(symbol, np.zeros(width, np.int64))
    for k in range(width):
        key = key << bits | ahead[k : k + len(codes)]
    order = np.argsort(key)
    while width < longest:
        rank = np.empty(len(codes) + width, np.int64)
        rank[len(codes) :] = 0
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        key = rank[: len(codes)] * (len(codes) + 1) + rank[width:]
        order, width = np.argsort(key), 2 * width
    return order


def edges(vocab: Vocabulary, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and piece of every place where a piece occurs in ``codes``."""
    pieces, lengths, ids = vocab.codes
    order = suffix_array(codes, pieces.shape[1])
    low, high = np.zeros(len(ids), np.int64), np.full(len(ids), len(order))
    padded = np.concatenate([codes, np.zeros(pieces.shape[1], codes.dtype)])

    def bound(rows: np.ndarray, k: int, after: bool) -> np.ndarray:
        """In each piece's range, where suffixes with its next character start or, with ``after``, end."""
        a, b, wanted = low[rows], high[rows], pieces[rows, k]
        while (a < b).any():
            middle = (a + b) // 2
            there = padded[order[np.minimum(middle, len(order) - 1)] + k]
            before = (there <= wanted if after else there < wanted) & (a < b)
            a, b = np.where(before, middle + 1, a), np.where(before, b, np.minimum(middle, b))
        return a

    for k in range(pieces.shape[1]):
        rows = np.flatnonzero((lengths > k) & (low < high))
        low[rows], high[rows] = bound(rows, k, False), bound(rows, k, True)
    count = high - low
    start = order[gathered(low, count)]
    return start, start + np.repeat(lengths, count), np.repeat(ids, count)


def encode_words(vocab: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all words, and how many each word has."""
    text = "\0".join(words) + "\0"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    first = np.cumsum(sizes + 1) - sizes - 1
    start, end, piece = edges(vocab, codes)
    # The last piece of the path to each place; -1 at the start of a word, -2 where no path leads.
    last, origin = np.full(len(codes) + 1, -2), np.full(len(codes) + 1, -1)
    last[first] = -1
    # Characters without a piece are passed over by their bytes, and nothing merges with them.
    known = np.zeros(len(codes), bool)
    known[start[end - start == 1]] = True
    known[(first + sizes)] = True
    bare = np.flatnonzero(~known)
    start, end, piece = np.append(start, bare), np.append(end, bare + 1), np.append(piece, np.full(len(bare), -1))
    # Words are independent, so places equally far into their words are relaxed at once.
    within = (end - np.repeat(first, sizes + 1)[end - 1]).astype(np.uint16 if sizes.max() < 2**16 else np.int64)
    order = np.argsort(within, kind="stable")
    start, end, piece = start[order], end[order], piece[order]
    steps = np.append(np.flatnonzero(np.diff(within[order].astype(np.int64), prepend=-1)), len(order))
    for a, b in zip(steps[:-1], steps[1:]):
        before, new = last[start[a:b]], piece[a:b]
        good = before > -2
        both = np.flatnonzero(good & (new >= 0))
        good[both] = vocab.fits(before[both], new[both])
        last[end[a:b][good]], origin[end[a:b][good]] = new[good], start[a:b][good]
    return _paths(vocab, text, first, first + sizes, last, origin)


def _paths(vocab: Vocabulary, text: str, first: np.ndarray, at: np.ndarray, last: np.ndarray, origin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Follow each word's path back from its end."""
    word, found = np.arange(len(at)), []
    while len(word):
        word, at = word[at > first[word]], at[at > first[word]]
        found.append((word, last[at], origin[at]))
        at = origin[at]
    of, ids, place = (np.concatenate([f[i] for f in found[::-1]]) for i in range(3)) if found else (np.zeros(0, int),) * 3
    bare = np.flatnonzero(ids < 0)
    if len(bare):
        spelled = [[vocab.bytes[b] for b in text[i].encode()] for i in place[bare].tolist()]
        times = np.ones(len(ids), np.int64)
        times[bare] = [len(s) for s in spelled]
        of, ids = np.repeat(of, times), np.repeat(ids, times)
        ids[ids < 0] = [i for s in spelled for i in s]
    return ids[np.argsort(of, kind="stable")].astype(np.int32), np.bincount(of, minlength=len(first))


def encode_texts(vocab: Vocabulary, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The piece ids of each text, as the model's own library gives them; none for null and empty texts."""
    # Each different word has a number, and a text is held as the numbers of its words.
    number, waiting, held = defaultdict(counter().__next__), [], 0
    for text in texts:
        words = WORD.findall((SPACE if text and vocab.add_space else "") + (text or "").replace(" ", SPACE))
        waiting.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
        held += len(text or "")
        if held > BATCH_CHARS:
            yield from _encode_together(vocab, list(number), waiting)
            number, waiting, held = defaultdict(counter().__next__), [], 0
    yield from _encode_together(vocab, list(number), waiting)


def _encode_together(vocab: Vocabulary, words: list[str], texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Encode texts given as places in ``words``, each word once."""
    size = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    bounds = np.unique(np.concatenate([[0], np.searchsorted(size, np.arange(CHARS, size[-1] if len(size) else 0, CHARS)) + 1, [len(words)]]))
    parts = [encode_words(vocab, words[a:b]) for a, b in zip(bounds, bounds[1:])]
    ids, counts = (np.concatenate([np.zeros(0, np.int32), *(p[i] for p in parts)]) for i in range(2))
    counts = counts.astype(np.int64)
    starts = np.cumsum(counts) - counts
    for own in texts:
        yield ids[gathered(starts[own], counts[own])]


def decode(vocab: Vocabulary, tokens: list[np.ndarray]) -> pa.Array:
    """The texts of lists of piece ids."""
    data, start = vocab.spelled
    ids = np.concatenate([*tokens, np.zeros(0, np.int32)])
    ends = np.cumsum([0, *map(len, tokens)])
    counts = np.diff(start)[ids]
    parts = (slice(at, at + SPELLED) for at in range(0, len(ids), SPELLED))
    spelled = b"".join(data[gathered(start[ids[p]], counts[p])].tobytes() for p in parts)
    bounds = np.concatenate([[0], np.cumsum(counts)])[ends].tolist()
    texts = (spelled[a + (vocab.add_space and b > a) : b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:]))
    return pa.array(texts, pa.string())


def tokenised(docs: DataFrame, model: bytes, text: str = "text", **kept: Column) -> DataFrame:
    """The columns ``kept``, ``tokens`` and ``restored`` of each row.

    ``tokens`` are the piece ids of the whole text; a null or empty text has none. ``restored`` tells
    whether they decode to the text again, character by character, a null text being empty. The
    one character that doesn't come back is U+2581, which pieces use for a space. An empty table gives an empty one.
    """
    rows = docs.select(*(c.alias(k) for k, c in kept.items()), F.col(text).alias("_text"))
    names = [*kept, "tokens", "restored"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                tokens = list(encode_texts(vocab, (body.as_py() for body in batch.columns[-1])))
                ends = pa.array(np.cumsum([0, *map(len, tokens)]), pa.int32())
                ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(tokens), pa.int32()))
                same = pc.equal(decode(vocab, tokens), pc.fill_null(batch.columns[-1], ""))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids, same], names)

    return rows.mapInArrow(run, rows.drop("_text").schema.add("tokens", T.ArrayType(T.IntegerType())).add("restored", "boolean"))


def restored_texts(docs: DataFrame, model: bytes, tokens: str = "tokens", **kept: Column) -> DataFrame:
    """The columns ``kept`` and ``text``, decoded from each row's piece ids; null tokens give an empty text."""
    rows = docs.select(*(c.alias(k) for k, c in kept.items()), F.coalesce(tokens, F.array().cast("array<int>")).alias("_tokens"))
    names = [*kept, "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        for batch in batches:
            texts = decode(vocab, [np.array(ids.as_py(), np.int32) for ids in batch.columns[-1]])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names)

    return rows.mapInArrow(run, rows.drop("_tokens").schema.add("text", "string"))
