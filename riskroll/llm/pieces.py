"""SentencePiece encoding and decoding by a streaming Viterbi pass.

In a pair-merge vocabulary, a sequence of pieces is the encoding of a text exactly if every two
neighbours are the encoding of their own concatenation.  So each position has one last piece, and
its backpointer leads to the position before that piece.  The pass keeps the backpointers of a
window a few times the longest piece.  As soon as the paths of all positions that a later piece can
start from meet in one boundary, the ids before it are final and leave the window.  A text of any
length is encoded in bounded memory, and the ids are those of the tokenizer itself.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskroll.session import ship_package

SPACE = "▁"
NO_PIECE = -1
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"


class PieceModel:
    """The pieces of a SentencePiece pair-merge model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
            raise ValueError("only pair-merge models with byte fallback are supported")
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("models that change the text before encoding it are not supported")
        self.ids = {p.piece: k for k, p in enumerate(model.pieces) if p.type == 1}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == 1}
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(model.pieces) if p.type == 6}
        self.spelled = [p.piece.replace(SPACE, " ").encode() if p.type == 1 else b"" for p in model.pieces]
        for value, k in self.bytes.items():
            self.spelled[k] = bytes([value])
        self.prefix = SPACE if model.normalizer_spec.add_dummy_prefix else ""
        self.longest = max(map(len, self.ids))
        # Paths always meet where no piece spans two characters: before a space, beside a line break,
        # and between a letter and a mark.  The stretches between can be encoded once and remembered.
        if any(SPACE in p.lstrip(SPACE) or "\n" in p and len(p) > 1 for p in self.ids):
            self.stretch = re.compile(".+", re.S)
        elif any(re.search(f"[{LETTERS}][^\\w]", p) for p in self.ids):
            self.stretch = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        else:
            self.stretch = re.compile(f"{SPACE}*\\w*[{LETTERS}](?!\\w)|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.names = {k: piece for piece, k in self.ids.items()}
        self.matcher = ahocorasick.Automaton()
        for piece, k in self.ids.items():
            self.matcher.add_word(piece, (k, len(piece)))
        self.matcher.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text: the pair with the best score is merged first, the leftmost of equals."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts
            parts[-best[1] : 2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]

    def fits(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces are the encoding of their own concatenation."""
        if len(self.pairs) > 400_000:
            self.pairs.clear()
        pieces = [self.names[left], self.names[right]]
        self.pairs[left << 20 | right] = found = self.merge("".join(pieces)) == pieces
        return found

    def stream(self, text: str):
        """The ids of text in order, in lists that are given out once their boundaries are final.

        A character that is no piece gives its bytes.
        """
        base, last, sizes = 0, [NO_PIECE], [0]  # the last piece of text[:base + k], and its length
        pairs, window = self.pairs, 8 * self.longest
        for end, (piece, size) in self.matcher.iter(text):
            place = end + 1 - base
            if place < len(last):
                continue  # the one piece that can end here is known
            while place > len(last):  # characters before this match that are no pieces
                last.append(NO_PIECE)
                sizes.append(1)
            left = last[place - size]
            if left >= 0:
                fits = pairs.get(left << 20 | piece)
                if not (self.fits(left, piece) if fits is None else fits):
                    continue
            last.append(piece)
            sizes.append(size)
            if place > window:
                meet = self._meet(sizes, place + 1 - self.longest)
                if meet:
                    yield self._path(text, base, last, sizes, meet)
                    base, last, sizes = base + meet, last[meet:], [0, *sizes[meet + 1 :]]
        missing = len(text) + 1 - base - len(last)
        yield self._path(text, base, last + [NO_PIECE] * missing, sizes + [1] * missing, len(text) - base)

    @staticmethod
    def _meet(sizes: list[int], first: int) -> int:
        """The highest boundary that the paths of all positions from first on have in common."""
        live = set(range(first, len(sizes)))
        while len(live) > 1:
            top = max(live)
            live.remove(top)
            live.add(top - sizes[top])
        return live.pop()

    def _path(self, text: str, base: int, last: list[int], sizes: list[int], end: int) -> list[int]:
        """The ids on the path from the window's start to a boundary."""
        found: list[int] = []
        while end > 0:
            if last[end] >= 0:
                found.append(last[end])
            else:
                found += [self.bytes[b] for b in reversed(text[base + end - 1].encode("utf-8", "replace"))]
            end -= sizes[end]
        return found[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for a text that is null or empty."""
        if not text:
            return np.empty(0, np.int32)
        known = self.known
        if len(known) > 250_000:
            known.clear()
        parts = []
        for part in self.stretch.findall(self.prefix + text.replace(" ", SPACE)):
            found = known.get(part)
            if found is None:
                found = b"".join(array("i", ids).tobytes() for ids in self.stream(part))
                if len(part) <= 64:
                    known[part] = found
            parts.append(found)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids.  The marker that stands for a space comes back as a space."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(2)
def _model(name: str) -> PieceModel:
    return PieceModel(SparkFiles.get(name))


def _shared(spark: SparkSession, path: str) -> str:
    """Send the model file to the executors; the name under which they find it."""
    ship_package(spark)
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode(spark: SparkSession, text: Column, model_path: str) -> Column:
    """The ids of a text under the SentencePiece model in model_path; null or empty texts give an empty array."""
    name = _shared(spark, model_path)

    def run(texts: pa.Array) -> pa.Array:
        model = _model(name)
        ids, offsets = bytearray(), [0]  # one buffer for the whole batch, so that its ids exist once
        for start in range(0, len(texts), 256):
            for text in texts.slice(start, 256).to_pylist():
                ids += model.encode(text).tobytes()
                offsets.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    return F.arrow_udf(run, "array<int>")(text)


def decode(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """The text of an array of ids; null stays null."""
    name = _shared(spark, model_path)

    def run(arrays: pa.Array) -> pa.Array:
        model = _model(name)
        return pa.array([None if not a.is_valid else model.decode(a.values.to_numpy().tolist()) for a in arrays], pa.string())

    return F.arrow_udf(run, "string")(ids)
