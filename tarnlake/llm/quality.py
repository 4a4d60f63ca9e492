"""Quality rules: fixed limits first, then boosted trees over text statistics.

One pass over whole texts gives the statistics; the trees are trained on a
bounded sample of labelled documents and shipped to the tasks as small arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnlake.llm import trees
from tarnlake.llm.text import blocks, count_in, mix, repeated, span_hashes, word_spans

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Further statistics of the trees and the way each may move the chance of being kept (0: either).
FEATURES = {
    "log_words": 0, "mean_word": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
    "upper_share": -1, "digit_share": -1, "mark_share": 0, "distinct_share": 1, "words_a_line": 0,
}
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _bytes_of(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _bytes_of("#*$%&|<>")
UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _bytes_of("0123456789")
MARKS = _bytes_of("!?;:\"'()[]{}/\\_=+~^@")


def statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts (a column per name in COUNTS) and features of each text of a block."""
    size = len(offsets) - 1
    starts, ends, row = word_spans(data, offsets)
    words = np.bincount(row, minlength=size)
    hashes = span_hashes(data, starts, ends)
    letters = (data & 0xC0) != 0x80
    before = np.concatenate(([0], np.cumsum(letters, dtype=np.int64)))
    chars = np.bincount(row, before[ends] - before[starts], size).astype(np.int64)
    symbols = count_in(SYMBOLS[data], offsets)
    salt = mix(row.astype(np.uint64) + np.uint64(1))
    distinct = size and np.bincount(row[_first_of(mix(hashes ^ salt))], minlength=size)

    again = np.zeros(len(row) + 1, np.int64)
    if len(row) >= WINDOW:
        total = np.zeros(len(row) - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(total)]
        within = np.flatnonzero(row[:len(total)] == row[WINDOW - 1:])
        found = within[repeated(mix(total[within] ^ salt[within]))]
        again[found] += 1
        again[found + WINDOW] -= 1
    repeats = np.bincount(row[np.cumsum(again)[:-1] > 0], minlength=size)

    breaks = np.flatnonzero(data == 10)
    first = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    first = first[first < len(data)]
    last = np.concatenate((first[1:], [len(data)]))[:len(first)]
    last = last - (data[last - 1] == 10)
    worded = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    first, last = first[worded], last[worded]
    line_row = np.searchsorted(offsets, first, "right") - 1
    lines = np.bincount(line_row, minlength=size)
    line_keys = mix(span_hashes(data, first, last) ^ mix(line_row.astype(np.uint64) + np.uint64(1)))
    fresh = np.bincount(line_row[_first_of(line_keys)], minlength=size)

    counts = np.stack([words, chars, symbols, lines - fresh, repeats], 1).astype(np.int64)
    per_word, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    features = np.stack([
        np.log1p(words), chars / per_word, symbols / per_char, (lines - fresh) / np.maximum(lines, 1),
        repeats / per_word, count_in(UPPER[data], offsets) / per_char, count_in(DIGITS[data], offsets) / per_char,
        count_in(MARKS[data], offsets) / per_char, distinct / per_word, words / np.maximum(lines, 1),
    ], 1)
    return counts, features


def _first_of(keys: np.ndarray) -> np.ndarray:
    """Position of one occurrence of every distinct key."""
    return np.unique(keys, return_index=True)[1]


def train_on(documents: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 20_000) -> trees.Forest:
    """Trees from at most ``sample`` labelled texts, the same ones at every run.

    Labels other than 0 and 1 and repeated document ids are ignored. The
    sample is the one place where rows are limited; its features, not its
    texts, reach the driver.
    """
    wanted = (labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    known = documents.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").select("text", "label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch, "text"):
                features = statistics(data, offsets)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(features)), batch.column("label")[rows].cast(pa.int32())], ["features", "label"])

    found = known.mapInArrow(measure, "features array<double>, label int").toArrow()
    rows = np.array(found["features"].to_pylist()).reshape(-1, len(FEATURES))
    target = found["label"].to_numpy().astype(float)
    order = np.lexsort((*rows.T, target))
    return trees.train(rows[order], target[order], np.array(list(FEATURES.values())))


def judge(documents: DataFrame, forest: trees.Forest, threshold: float = 0.5) -> DataFrame:
    """Each document's counts, whether a fixed limit fails it, its score and the verdict.

    Null and empty texts have zero words and fail the limits. One row comes
    back per row of the input; only ``doc_id`` and ``text`` are read.
    """
    names = [*COUNTS, "base_failed", "kept", "quality_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch, "text"):
                counts, features = statistics(data, offsets)
                failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
                chance = forest.score(features)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], *(pa.array(c) for c in counts.T), pa.array(failed),
                     pa.array(~failed & (chance >= threshold)), pa.array(chance)], ["doc_id", *names])

    schema = (f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
              + ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, kept boolean, quality_score double")
    return documents.select("doc_id", "text").mapInArrow(score, schema)
