"""SentencePiece encoding by a streaming Viterbi search, and exact decoding.

The search keeps only the positions that a piece can still reach back to. As
soon as every surviving path runs through one boundary, the ids before it are
final and leave memory, so a text of any length needs a window of fixed size.
No piece runs on from a word into the next space, so paths also meet after every
word: a word with the spaces before it is searched once and remembered.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
END = "\0"
REMEMBERED = 400_000
STRIDE = 64
#: A word with the spaces before it, spaces that no word follows, or a character that stands alone.
STRETCH = re.compile(f" *[^ \n{SPACE}]+| +|[\n{SPACE}]")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and log-probabilities, and the ids of the 256 byte pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes_: tuple[int, ...]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model with byte pieces.

        A merge vocabulary scores its pieces by minus their rank; these become
        log-probabilities that fall with the logarithm of the rank. A piece with
        a space after another character would be left out, so that a path
        never runs on from a word into the next one; runs of spaces stay.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain, raw = {}, {}
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                raw[int(model.id_to_piece(i)[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if SPACE not in model.id_to_piece(i).lstrip(SPACE):
                    plain[model.id_to_piece(i)] = i
        if len(raw) < 256:
            raise ValueError("the vocabulary has no byte pieces, so it cannot spell every text")
        scores = {piece: model.get_score(i) for piece, i in plain.items()}
        if len(set(scores.values())) == len(scores) and all(s == int(s) for s in scores.values()):
            scores = {piece: -math.log(10 - s) for piece, s in scores.items()}
        # Scores of few binary places add up exactly, so equal paths stay equal wherever a window began.
        scores = {piece: round(s * 65536) / 65536 for piece, s in scores.items()}
        return cls(plain, scores, tuple(raw[b] for b in range(256)))

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids))

    @cached_property
    def starts(self) -> dict[str, float]:
        """Every beginning of a piece: the piece's score, or minus infinity if it is no piece yet."""
        found = dict.fromkeys((piece[:i] for piece in self.ids for i in range(1, len(piece))), -math.inf)
        return found | self.scores

    @cached_property
    def byte_score(self) -> float:
        return min(self.scores.values()) - 10

    @cached_property
    def spelled(self) -> dict[int, bytes]:
        """Bytes of each id, with spaces for the space mark."""
        text = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        return text | {i: bytes([b]) for b, i in enumerate(self.bytes_)}


def search(text: str, words: Vocabulary) -> list[int]:
    """Ids of the likeliest pieces of ``text``, in which ``SPACE`` stands for a space.

    A character at which no piece can end is spelled in bytes. Of equal paths,
    the one with the longer last piece wins.
    """
    score_of, ids, done, stride = words.starts.get, [], 0, STRIDE
    while done < len(text):
        # From a final boundary on: best score and last start of the paths to each boundary of the window.
        size = min(stride, len(text) - done)
        ahead = text[done:done + size + words.longest] + END
        best = [0.0] + [-math.inf] * len(ahead)
        back = [0] * len(best)
        for at in range(size):
            here, end = best[at], at + 1
            score = score_of(ahead[at])
            while score is not None:
                if here + score > best[end]:
                    best[end], back[end] = here + score, at
                end += 1
                score = score_of(ahead[at:end])
            if best[at + 1] == -math.inf:
                best[at + 1], back[at + 1] = here + words.byte_score, at
        end = size
        if done + size < len(text):
            # Later pieces go on from here or from a boundary that a piece has reached beyond: where do those paths meet?
            paths = {i for i in range(size, len(best)) if best[i] > -math.inf}
            while len(paths) > 1:
                last = max(paths)
                paths.remove(last)
                paths.add(back[last])
            end = paths.pop()
            stride = STRIDE if end else 2 * stride
        done += end
        steps = []
        while end:
            steps.append(ahead[back[end]:end])
            end = back[end]
        for piece in reversed(steps):
            known = words.ids.get(piece)
            ids.extend([known] if known is not None else map(words.bytes_.__getitem__, piece.encode()))
    return ids


class Stretches(dict):
    """Ids by stretch of text, searched when first asked for; a fixed number is remembered.

    A stretch follows a space, unless it begins with ``SPACE``; a second
    ``SPACE`` alone is that character itself, spelled in bytes. More spaces at
    the start of a stretch belong to the same run.
    """

    def __init__(self, words: Vocabulary) -> None:
        super().__init__()
        self.words = words

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        if stretch == SPACE + SPACE:
            ids = tuple(self.words.bytes_[b] for b in SPACE.encode())
        else:
            ids = tuple(search(stretch[1:] if stretch[:1] == SPACE else SPACE + stretch.replace(" ", SPACE), self.words))
        if len(stretch) <= STRIDE:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = ids
        return ids


def encode(text: str, stretches: Stretches) -> list[int]:
    """Ids of a text; none for an empty one. A space is put in front, as SentencePiece does."""
    if not text:
        return []
    if "  " in text or text[0] == " ":
        parts = STRETCH.findall(f" {text}")
        return list(chain.from_iterable(stretches[p[1:] if p[0] == " " else SPACE + p] for p in parts))
    if SPACE in text:
        text = text.replace(SPACE, f" {SPACE}{SPACE} {SPACE}")
    text = text.replace("\n", f" {SPACE}\n {SPACE}")
    return list(chain.from_iterable(map(stretches.__getitem__, text.split(" "))))


def decode(ids: list[int], words: Vocabulary) -> str:
    """The text that ``ids`` spell, without the space that encoding put in front."""
    return b"".join(map(words.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, n_ids, exact) for each row; ``exact``: decoding the ids gives the text back.

    ``vocabulary`` is the path of a SentencePiece model, read once by the
    caller's process. A null text is encoded like an empty one: no ids.
    """
    words = Vocabulary.load(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = Stretches(words)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [t.as_py() or "" for t in part.column("text")]
                ids = [encode(t, stretches) for t in texts]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, flat), pa.array(sizes),
                     pa.array([decode(i, words) == t for i, t in zip(ids, texts, strict=True)])],
                    ["doc_id", "ids", "n_ids", "exact"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, ids array<int>, n_ids bigint, exact boolean")
