"""The pieces of a SentencePiece BPE model file, and which of them may stand side by side."""

from __future__ import annotations

from functools import cache

import numpy as np
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
_NORMAL, _BYTE = 1, 6


class Vocabulary:
    """Pieces by their text in UTF-8. Merging favours the piece with the higher score, then the one further left."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != 2 or proto.normalizer_spec.precompiled_charsmap:
            raise ValueError("only BPE models that leave characters as they are can be used")
        self.add_space = proto.normalizer_spec.add_dummy_prefix
        self.texts = [p.piece for p in proto.pieces]
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self._parts: dict[str, tuple[str, str] | None] = {}
        #: Pairs judged lately and the verdicts, each at a place its value gives.
        self._judged = np.full(2**21, -1), np.zeros(2**21, bool)
        lengths = np.array([len(p) for p in self.ids])
        #: The pieces' characters, one row each, their lengths and ids.
        self.codes = np.zeros((len(lengths), lengths.max()), np.uint32), lengths, np.array(list(self.ids.values()))
        for row, p in zip(self.codes[0], self.ids):
            row[: len(p)] = [ord(c) for c in p]
        spelled = [bytes([self.byte_of[i]]) if i in self.byte_of else p.replace(SPACE, " ").encode() for i, p in enumerate(self.texts)]
        #: What the pieces stand for, one after the other, and where each starts.
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)])

    def parts(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge gives this one; null if merging its characters gives anything else, or nothing."""
        if piece not in self._parts:
            held, last = list(piece), None
            while len(held) > 1:
                scores = [self.scores.get(a + b, -np.inf) for a, b in zip(held, held[1:])]
                best = max(range(len(scores)), key=lambda i: (scores[i], -i))
                if scores[best] == -np.inf:
                    last = None
                    break
                last = held[best], held[best + 1]
                held[best : best + 2] = [held[best] + held[best + 1]]
            self._parts[piece] = last
        return self._parts[piece]

    def _growth(self, piece: str, side: int) -> list[tuple[str, float]]:
        """How a piece grows at one end: each part that holds its last (1) or first (0) character, and the score of the next merge."""
        found, after = [], -np.inf
        while True:
            found.append((piece, after))
            if len(piece) == 1:
                return found[::-1]
            after = self.scores[piece]
            piece = self.parts(piece)[side]

    def _pair_fits(self, left: int, right: int) -> bool:
        a, b = self.texts[left] if left >= 0 else "", self.texts[right]
        if any(len(x) > 1 and self.parts(x) is None for x in (a, b)):
            return False
        if not a:
            return True
        grown, growing = self._growth(a, 1), self._growth(b, 0)
        i = j = 0
        while True:
            (x, next_x), (y, next_y) = grown[i], growing[j]
            across = self.scores.get(x + y, -np.inf)
            # Of equal merges the one further left comes first.
            if across > next_x and across >= next_y and across > -np.inf:
                return False
            if next_x == next_y == -np.inf:
                return True
            if next_x >= next_y:
                i += 1
            else:
                j += 1

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces gives these two again; -1 on the left stands for the start of a word."""
        pairs = left.astype(np.int64) << 20 | right
        judged, verdicts = self._judged
        place = ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)
        found, unknown = verdicts[place], np.flatnonzero(judged[place] != pairs)
        if len(unknown):
            new, at = np.unique(pairs[unknown], return_inverse=True)
            found[unknown] = np.fromiter((self._pair_fits(p >> 20, p & 0xFFFFF) for p in new.tolist()), bool, len(new))[at]
            judged[place[unknown]], verdicts[place[unknown]] = pairs[unknown], found[unknown]
        return found


@cache
def vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary for each model and process; what it has learned about pairs is kept."""
    return Vocabulary(model)
