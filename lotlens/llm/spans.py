"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Texts are joined with a line feed after each, so no word runs over two texts. All
word separators are single bytes in UTF-8. The hash of a span adds up one random 64-bit number for each
byte at each place, so swapped, shifted and repeated parts give other sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 2_000_000
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_STEP = 0x9E3779B97F4A7C15
#: Bytes of spans that are hashed at once.
PART = 2**20
#: Places with a number for each byte in a table; later places are worked out from these.
PLACES = 1024
_NUMBERS = np.random.default_rng(11).integers(0, 2**64, (PLACES, 256), dtype=np.uint64).ravel()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts:
    """A few texts: ``data`` holds their bytes, text i is ``data[first[i]:last[i]]``, ``data[last[i]]`` a line feed."""

    def __init__(self, column: pa.Array, lower: bool = False):
        nothing, line_end = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
        ended = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), nothing), nothing, line_end)
        bounds = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
        self.data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        if lower:
            self.data = LOWER[self.data]
        self.first, self.last = bounds[:-1] - bounds[0], bounds[1:] - bounds[0] - 1
        space = IS_SPACE[self.data]
        before = np.concatenate([[True], space[:-1]])
        self.start, self.end = np.flatnonzero(before & ~space), np.flatnonzero(space & ~before)
        #: Words of text i: words[i] up to words[i + 1].
        self.words = np.searchsorted(self.start, np.append(self.first, len(self.data)))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the spans ``data[start:end]``, none of them empty."""
        sums = np.zeros(len(start), np.uint64)
        # Long spans are cut, so that what is held at once stays small.
        cuts = (end - start - 1) // PART + 1
        of = np.repeat(np.arange(len(start)), cuts)
        begin = (np.arange(len(of)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * PART
        size = np.minimum((end - start)[of] - begin, PART)
        done, at = np.cumsum(size), 0
        while at < len(of):
            upto = max(at + 1, int(np.searchsorted(done, done[at] - size[at] + PART, "right")))
            n, first = size[at:upto], done[at:upto] - size[at:upto] - (done[at] - size[at])
            place = np.arange(n.sum()) + np.repeat(begin[at:upto] - first, n)
            code = self.data[place + np.repeat(start[of[at:upto]], n)]
            value = _NUMBERS[place % PLACES * 256 + code]
            late = np.flatnonzero(place >= PLACES)
            if len(late):
                value[late] = mixed(value[late] + (place[late] // PLACES).astype(np.uint64) * np.uint64(_STEP))
            np.add.at(sums, of[at:upto], np.add.reduceat(value, first))
            at = upto
        return mixed(sums)

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.start, self.end)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words, their first words, and for text i where its own runs start and end.

        A text with fewer words, but at least one, has one run of all its words.
        """
        word, count = self.word_hashes(), np.diff(self.words)
        of = np.repeat(np.arange(len(count)), np.maximum(count - n + 1, np.minimum(count, 1)))
        at = np.searchsorted(of, np.arange(len(count) + 1))
        begin = self.words[of] + np.arange(len(of)) - at[of]
        padded = np.concatenate([word, np.zeros(n, np.uint64)])
        value = np.zeros(len(word), np.uint64)
        for k in range(n):
            value = value * np.uint64(_STEP) + padded[k : k + len(word)]
        value = value[begin]
        for i in np.flatnonzero(count[of] < n):
            whole = 0
            for h in word[begin[i] : begin[i] + count[of[i]]].tolist():
                whole = (whole * _STEP + h + 1) % 2**64
            value[i] = whole
        value = mixed(value)
        return value, begin, at


def chunks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, Texts]]:
    """The column's texts in pieces of about ``CHUNK`` bytes (a longer text is a piece), each with its first row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        done = sizes[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(sizes, done + CHUNK)))
        yield at, Texts(column.slice(at, upto - at), lower)
        at = upto
