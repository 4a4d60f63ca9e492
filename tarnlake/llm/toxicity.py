"""Toxicity: a support vector machine over a gapped subsequence kernel.

The kernel of two strings counts the four-letter subsequences they share, each
weighted down by the gaps in it, so an insult still matches with letters or
marks put in between. Nyström's method maps a sentence to its kernel values
with a few hundred landmark strings. A document scores like its worst sentence.

Since the landmarks are fixed after training, the whole machine is one weight
per subsequence, and scoring a text is a series of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnlake.llm.shared import stored
from tarnlake.llm.text import blocks

LETTERS = 4
SPAN = 7
FADE = 0.75
LANDMARK = 6
ROUNDS = 2
COST = 1.0
#: Offsets of a subsequence's letters from its first, and its weight.
SHAPES = [((0, *rest), FADE ** (rest[-1] + 1 - LETTERS)) for rest in combinations(range(1, SPAN), LETTERS - 1)]
TABLE = 1 << (5 * LETTERS)
PART = 48
SCORED_BYTES = 1 << 19

#: Byte to letter: a-z are 1 to 26, look-alike digits their letter, bytes of other scripts share 27 to 31,
#: anything else is 0, a gap. The first byte of a longer character is left out (255).
_LETTER = np.zeros(256, np.uint8)
_LETTER[65:91] = _LETTER[97:123] = np.arange(1, 27)
for _digit, _like in zip("013457", "oieast", strict=True):
    _LETTER[ord(_digit)] = ord(_like) - 96
_LETTER[128:192] = 27 + np.arange(64) % 5
_LETTER[192:] = 255
_STOP = np.isin(np.arange(256), list(b".!?;\n"))
_BLANK = np.isin(np.arange(256), list(b" \t\n\r"))


@dataclass(frozen=True)
class Machine:
    """Weight of every subsequence, the bias, and the line from margin to log-odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def chance(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50)))


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of a block with gaps between texts, where each sentence starts, and its row.

    A sentence ends at a stop before a blank. Long ones are cut between words
    into parts of similar length, or a text that repeats itself would add up.
    """
    if not len(data):
        return np.zeros(SPAN, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
    blank = np.flatnonzero(_BLANK[data[:-1]]) + 1
    stops = blank[_STOP[data[np.maximum(blank - 2, 0)]]]
    # In every stretch of fixed length the first word starts a new part, or the stretch itself without one.
    stretch, first = np.unique(blank // PART, return_index=True)
    wordless = np.setdiff1d(np.arange(len(data) // PART + 1), stretch) * PART
    starts = np.unique(np.concatenate((offsets[:-1][np.diff(offsets) > 0], stops, blank[first], wordless[wordless < len(data)])))
    row = np.searchsorted(offsets, starts, "right") - 1
    letters = _LETTER[data]
    kept = letters != 255
    before = np.concatenate(([0], np.cumsum(kept, dtype=np.int64)))
    codes = np.zeros(int(before[-1]) + SPAN * len(offsets), np.uint8)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[kept]
    codes[np.arange(before[-1]) + SPAN * text_of] = letters[kept]
    return codes, before[starts] + SPAN * row, row


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each shape, the subsequence that starts at every position, as a table index; 0 if it has a gap in it."""
    size = len(codes) - SPAN + 1
    digit = [codes.astype(np.int32) << (5 * k) for k in range(LETTERS)]
    gap = codes == 0
    for shape, weight in SHAPES:
        index = sum(digit[k][at:at + size] for k, at in enumerate(shape))
        index[np.logical_or.reduce([gap[at:at + size] for at in shape])] = 0
        yield index, weight


def margins(data: np.ndarray, offsets: np.ndarray, machine: Machine) -> np.ndarray:
    """Margin of each text's worst sentence; the bias alone for a text without sentences."""
    codes, starts, row = sentences(data, offsets)
    worst = np.full(len(offsets) - 1, machine.bias)
    if len(starts):
        total = np.zeros(len(codes) - SPAN + 1, np.float32)
        digit = [codes.astype(np.int32) << (5 * k) for k in range(LETTERS)]
        for shape, weight in SHAPES:
            index = sum(digit[k][at:at + len(total)] for k, at in enumerate(shape))
            total += np.float32(weight) * machine.weights[index]
        total = np.append(total, np.zeros(SPAN, np.float32))
        np.maximum.at(worst, row, np.add.reduceat(total.astype(np.float64), starts) + machine.bias)
    return worst


def _grams(codes: np.ndarray) -> np.ndarray:
    """Every run of letters and gaps as long as a landmark, with four letters in it at least, as one number."""
    size = len(codes) - LANDMARK + 1
    value = np.zeros(size, np.int64)
    for k in range(LANDMARK):
        value |= codes[k:k + size].astype(np.int64) << (5 * k)
    letters = np.add.reduce([codes[k:k + size] > 0 for k in range(LANDMARK)], 0, np.int8)
    return value[letters >= LETTERS]


def _landmark_features(landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subsequences of the landmarks (table indices) and the weight of each in each landmark."""
    found: list[dict[int, float]] = []
    for value in landmarks.tolist():
        codes = [(value >> (5 * k)) & 31 for k in range(LANDMARK)]
        own: dict[int, float] = {}
        for shape in combinations(range(LANDMARK), LETTERS):
            if all(codes[at] for at in shape):
                index = sum(codes[at] << (5 * k) for k, at in enumerate(shape))
                own[index] = own.get(index, 0.0) + FADE ** (shape[-1] - shape[0] + 1 - LETTERS)
        found.append(own)
    names = np.array(sorted({i for own in found for i in own}), np.int64)
    weights = np.zeros((len(found), len(names)))
    for row, own in zip(weights, found, strict=True):
        row[np.searchsorted(names, list(own))] = list(own.values())
    return names, weights


def _fit(points: np.ndarray, signs: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    rows = np.append(points, np.ones((len(points), 1)), 1)
    weights, ridge = np.zeros(rows.shape[1]), np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(25):
        inside = signs * (rows @ weights) < 1
        active, scale = rows[inside], cost[inside]
        new = np.linalg.solve(ridge + (active * scale[:, None]).T @ active, active.T @ (scale * signs[inside]))
        if np.allclose(new, weights, atol=1e-7):
            break
        weights = (new + weights) / 2 if _ > 10 else new
    return weights[:-1], float(weights[-1])


def train_on(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 3000, landmarks: int = 400) -> Machine:
    """A machine from at most ``sample`` documents of either label, the same ones at every run.

    Landmarks are the strings that tell the two labels apart most. Labels hold
    for documents, so each gives its worst sentence: first the nearest to the
    toxic landmarks, then, for ``ROUNDS`` rounds, the worst by the machine so
    far. A clean document keeps all it gave, a toxic one the last. With fewer
    than two labels every score is that of the one there is.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for side in (0, 1)]
    texts = stored(documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "label"))
    sizes = {r.label: r.n for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return Machine(np.zeros(TABLE, np.float32), 0.0, 1.0, 3.0 if 1 in sizes else -3.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch.column("label").to_numpy()
            for rows, data, offsets in blocks(batch, "text"):
                for i, side in enumerate(sides[rows]):
                    part = data[offsets[i]:offsets[i + 1]]
                    grams = np.unique(_grams(sentences(part, np.array([0, len(part)]))[0]))
                    yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(np.full(len(grams), side, np.int32))], ["gram", "label"])

    seen = texts.mapInArrow(count, "gram bigint, label int").groupBy("gram").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    share = F.col("toxic") / sizes[1] - F.col("clean") / sizes[0]
    pooled = (F.col("toxic") + F.col("clean") + 1) / (sizes[0] + sizes[1] + 2)
    marked = seen.where("toxic + clean > 1").select("gram", (share / F.sqrt(pooled * (1 - pooled))).alias("tells"))
    best = marked.orderBy(F.desc("tells"), "gram").limit(landmarks).collect()
    common = seen.orderBy(F.desc("clean"), "gram").limit(landmarks // 4).collect()
    chosen_grams = np.array(list(dict.fromkeys(r.gram for r in [*best, *common])), np.int64)
    names, weights = _landmark_features(chosen_grams)
    toxic = np.array([r.tells for r in best] + [0.0] * (len(chosen_grams) - len(best)))
    place = np.full(TABLE, -1, np.int32)
    place[names] = np.arange(len(names))

    def worst_sentences(direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Kernel values of the sentence of each document that goes furthest in a direction, and the labels."""
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = batch.column("label").to_numpy()
                for rows, data, offsets in blocks(batch, "text", SCORED_BYTES):
                    codes, starts, row = sentences(data, offsets)
                    if not len(starts):
                        continue
                    cells, parts = [], []
                    for index, weight in _subsequences(codes):
                        at = np.flatnonzero(place[index] >= 0)
                        cells.append((np.searchsorted(starts, at, "right") - 1) * len(names) + place[index[at]])
                        parts.append(np.full(len(at), weight))
                    cell, where = np.unique(np.concatenate(cells), return_inverse=True)
                    amount = np.bincount(where, np.concatenate(parts), len(cell))
                    sentence, name = np.divmod(cell, len(names))
                    value = np.bincount(sentence, amount * (weights.T @ direction)[name], len(starts))
                    order = np.lexsort((value, row))
                    last = order[np.flatnonzero(np.append(row[order][1:] != row[order][:-1], True))]
                    found = np.zeros((len(last), len(names)))
                    slot = np.full(len(starts), -1)
                    slot[last] = np.arange(len(last))
                    own = slot[sentence] >= 0
                    found[slot[sentence[own]], name[own]] = amount[own]
                    kernel = (found @ weights.T).astype(np.float32)
                    yield pa.RecordBatch.from_arrays([pa.array(list(kernel)), pa.array(sides[rows][row[last]])], ["kernel", "label"])

        table = texts.mapInArrow(compare, "kernel array<float>, label int").toArrow()
        kernel = table["kernel"].combine_chunks().flatten().to_numpy().reshape(-1, len(chosen_grams))
        side = table["label"].to_numpy()
        order = np.lexsort((*kernel.T[:8], side))
        return kernel[order].astype(float), 2.0 * side[order] - 1

    values, vectors = np.linalg.eigh(weights @ weights.T)
    solid = values > 1e-6 * values[-1]
    root = vectors[:, solid] / np.sqrt(values[solid])
    direction, clean = toxic, np.zeros((0, len(chosen_grams)))
    for _ in range(ROUNDS + 1):
        kernel, signs = worst_sentences(direction)
        clean = np.concatenate((clean, kernel[signs < 0]))
        rows = np.concatenate((kernel[signs > 0], clean))
        signs = np.where(np.arange(len(rows)) < (signs > 0).sum(), 1.0, -1.0)
        flat, bias = _fit(rows @ root, signs, np.full(len(rows), COST))
        direction = root @ flat
    whole = np.zeros(TABLE, np.float32)
    whole[names] = weights.T @ direction
    return Machine(whole, bias, 3.0, 0.0)


def score(documents: DataFrame, machine: Machine) -> DataFrame:
    """(doc_id, score, predicted) for each row; ``predicted`` is 1 from a score of 0.5 on.

    Only whole texts are read, never another column. Null and empty texts get
    the score of a sentence without any subsequence.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch, "text", SCORED_BYTES):
                chance = machine.chance(margins(data, offsets, machine))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, score double, predicted int")


def keep_clean(documents: DataFrame, machine: Machine) -> DataFrame:
    """``documents`` without the toxic ones; all columns stay."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch, "text", SCORED_BYTES):
                yield batch[rows].filter(pa.array(machine.chance(margins(data, offsets, machine)) < 0.5))

    return documents.mapInArrow(work, documents.schema)
