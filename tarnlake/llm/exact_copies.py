"""Exact copies of texts, found by comparing lists of chunk identifiers.

Texts are cut where their own bytes say so, so equal texts fall into equal
chunks. A chunk gets a short identifier, verified to stand for one content
alone, and a text becomes the ordered list of its chunks' identifiers. Equal
lists are equal texts. Only lists and digests travel between tasks; the texts
themselves, however long, are read once and stay where they are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnlake.llm.shared import attach, stored
from tarnlake.llm.text import blocks

LEAST, MOST = 512, 1 << 16
ID_BYTES = 8
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_GEAR = np.random.default_rng(12).integers(0, 1 << 32, 256, dtype=np.uint32)


def marks(data: np.ndarray) -> np.ndarray:
    """Places where a text may be cut: on average every 4096th, each set by the 32 bytes before it."""
    rolling = _GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        before = rolling[:-reach] << np.uint32(reach)
        rolling = rolling.copy()
        rolling[reach:] += before
    return np.flatnonzero(rolling < 1 << 20) + 1


def chunk_digests(text: bytes, start: int, end: int, cuts: list[int]) -> bytes:
    """SHA-256 of each chunk of one text, one after the other.

    No chunk but the last is shorter than ``LEAST`` bytes, so what decides a cut lies within the text.
    """
    digests = []
    while start < end:
        at = bisect_left(cuts, start + LEAST)
        cut = min(cuts[at] if at < len(cuts) else end, start + MOST, end)
        digests.append(sha256(text[start:cut]).digest())
        start = cut
    return b"".join(digests)


def _recipes(documents: DataFrame) -> DataFrame:
    """(doc_id, whole, chunks): digest of each whole text with A-Z lower-cased, and the digests of its chunks."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch, "text"):
                text, places = data.tobytes().translate(_LOWER), offsets.tolist()
                cuts = marks(np.frombuffer(text, np.uint8)).tolist()
                spans = list(zip(places[:-1], places[1:], strict=True))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[rows], pa.array([sha256(text[i:j]).digest() for i, j in spans], pa.binary()),
                    pa.array([chunk_digests(text, i, j, cuts) for i, j in spans], pa.binary())], ["doc_id", "whole", "chunks"])

    return stored(documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, whole binary, chunks binary"))


def _clash(recipes: DataFrame, id_bytes: int) -> bool:
    """Whether some identifier of ``id_bytes`` bytes stands for chunks of different content."""
    places = F.sequence(F.lit(1), F.length("chunks"), F.lit(32))
    chunks = recipes.where(F.length("chunks") > 0).select(
        F.explode(F.transform(places, lambda at: F.substring("chunks", at, F.lit(32)))).alias("chunk")).distinct()
    return not chunks.groupBy(F.substring("chunk", 1, id_bytes)).count().where("count > 1").isEmpty()


def group_exact_copies(documents: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of ``documents``.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts the row with the largest ``doc_id`` stays. Rows
    without an id stay only if no copy has one, and repeated rows share one
    answer. An identifier is the head of its chunk's digest. Where one would
    stand for two contents, whole digests are used instead.
    """
    recipes = _recipes(documents)
    if _clash(recipes, id_bytes):
        recipe = F.col("chunks")
    else:
        places = F.sequence(F.lit(1), F.greatest(F.length("chunks"), F.lit(1)), F.lit(32))
        recipe = F.array_join(F.transform(places, lambda at: F.hex(F.substring("chunks", at, F.lit(id_bytes)))), "")
    listed = recipes.select("doc_id", "whole", recipe.alias("recipe"))
    groups = listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return attach(listed, groups, "recipe", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("whole")).alias("text_sha256"))
