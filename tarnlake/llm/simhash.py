"""SimHash near-duplicates: 64-bit fingerprints linked at three or fewer differing bits.

Fingerprints are cut into a ring of five segments. If two of them differ in at
most three bits, some segment starts a chain whose first ``l`` segments differ
in at most ``3 * l / 5`` bits, for every ``l``. So the first segment is equal,
and the next two differ in one bit at most, which leaves one of them equal
too: ten keys of two segments find every pair, and the rest of the chain
prunes candidates before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnlake.llm.components import connected, local_roots
from tarnlake.llm.shared import stored
from tarnlake.llm.text import blocks, word_spans

SHINGLE = 3
MAX_BITS = 3
SEED = 42
RING = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SimHash of each text of a block: a bit is set if over half the shingle hashes have it."""
    starts, ends, row = word_spans(data, offsets)
    lengths = ends - starts
    after = np.cumsum(lengths + 1)
    first, last = after - lengths - 1, after - 1
    joined = np.full(int(after[-1]) if len(after) else 0, 32, np.uint8)
    place = np.repeat(first - starts, lengths)
    inside = np.arange(len(place)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts, lengths)
    joined[inside + place] = _LOWER[data[inside]]

    reach = np.arange(len(row)) + SHINGLE - 1
    full = np.flatnonzero(row[np.minimum(reach, len(row) - 1)] == row) if len(row) else reach
    full = full[full + SHINGLE <= len(row)]
    words = np.bincount(row, minlength=len(offsets) - 1)
    short = np.flatnonzero((words > 0) & (words < SHINGLE))
    head = np.searchsorted(row, short)
    begin = np.concatenate((first[full], first[head]))
    end = np.concatenate((last[full + SHINGLE - 1], last[head + words[short] - 1]))
    owner = np.concatenate((row[full], short))

    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[i:j], SEED) for i, j in zip(begin.tolist(), end.tolist(), strict=True)),
                         np.uint64, len(begin))
    ones = np.zeros((len(offsets) - 1, 64), np.int64)
    for at in range(0, len(hashes), 1 << 17):
        part = owner[at:at + (1 << 17)]
        bits = np.unpackbits(hashes[at:at + (1 << 17)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        heads = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        ones[part[heads]] += np.add.reduceat(bits, heads, 0, np.int32)
    total = np.bincount(owner, minlength=len(ones))[:, None]
    return np.packbits(2 * ones > total, axis=1).view(">u8").ravel().astype(np.uint64)


def _mask(start: int, segments: int) -> int:
    return sum(((1 << size) - 1) << at for at, size in (RING[(start + k) % 5] for k in range(segments)))


#: By start of the chain, the bits of its first three and first four segments.
CHAIN = np.array([[_mask(start, 3), _mask(start, 4)] for start in range(5)], np.uint64)


def linked(a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether pairs pass the chain that begins at segment ``start`` and then the full comparison."""
    differ = a ^ b
    found = np.bitwise_count(differ & CHAIN[start, 0]) <= MAX_BITS * 3 // 5
    found &= np.bitwise_count(differ & CHAIN[start, 1]) <= MAX_BITS * 4 // 5
    return found & (np.bitwise_count(differ) <= MAX_BITS)


def link_crowd(prints: np.ndarray, start: int) -> np.ndarray:
    """Roots within one large bucket of sorted distinct fingerprints.

    Neighbours at one bit are found by look-up, which joins most of a group of
    near copies; only those left outside the largest part are compared with all.
    """
    a, b = [], []
    for bit in range(64):
        other = prints ^ np.uint64(1 << bit)
        at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
        hit = np.flatnonzero(prints[at] == other)
        a.append(hit)
        b.append(at[hit])
    roots = local_roots(len(prints), np.concatenate(a), np.concatenate(b))
    names, sizes = np.unique(roots, return_counts=True)
    outside = np.flatnonzero(roots != names[np.argmax(sizes)])
    step = max(1, (1 << 22) // len(prints))
    for at in range(0, len(outside), step):
        rows = outside[at:at + step]
        i, j = np.nonzero(linked(prints[rows][:, None], prints[None, :], np.int64(start)))
        a, b = np.concatenate((rows[i], np.arange(len(prints)))), np.concatenate((j, roots))
        roots = local_roots(len(prints), a, b)
    return roots


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each fingerprint to the root of its links in a bucket; rows come sorted by key."""
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in chain(batches, [None]):
        if batch is not None:
            keys = np.concatenate((keys, batch.column("key").to_numpy()))
            prints = np.concatenate((prints, batch.column("print").to_numpy().view(np.uint64)))
            ready = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        else:
            ready = len(keys)
        if ready:
            yield _edges(keys[:ready], prints[:ready])
            keys, prints = keys[ready:], prints[ready:]


def _edges(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    start = (keys >> 26) // 2
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.concatenate((heads, [len(keys)])))
    size_of = np.repeat(sizes, sizes)
    a, b = [], []
    for gap in range(1, 33):
        at = np.flatnonzero((keys[gap:] == keys[:-gap]) & (size_of[gap:] <= 33))
        if not len(at):
            break
        at = at[linked(prints[at], prints[at + gap], start[at])]
        a.append(at)
        b.append(at + gap)
    for head, size in zip(heads[sizes > 33], sizes[sizes > 33], strict=True):
        order = head + np.argsort(prints[head:head + size])
        a.append(order)
        b.append(order[link_crowd(prints[order], int(start[head]))])
    roots = local_roots(len(keys), np.concatenate(a or [heads[:0]]), np.concatenate(b or [heads[:0]]))
    moved = np.flatnonzero(prints[roots] != prints)
    return pa.RecordBatch.from_arrays(
        [pa.array(prints[moved].view(np.int64)), pa.array(prints[roots[moved]].view(np.int64))], ["a", "b"])


def _signed(documents: DataFrame) -> DataFrame:
    """(doc_id, copy, print): the id, a hash of the exact text and the fingerprint of each row."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch, "text"):
                prints = pa.array(fingerprints(data, offsets).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], batch.column("copy")[rows], prints], ["doc_id", "copy", "print"])

    return stored(documents.select("doc_id", F.xxhash64("text").alias("copy"), "text")
                  .mapInArrow(sign, f"doc_id {kind}, copy bigint, print bigint"))


def _grouped(signed: DataFrame, least: Column) -> tuple[DataFrame, DataFrame]:
    """(print, root) of every fingerprint, and (root, least): an aggregate over each group that combines by minimum."""
    nodes = stored(signed.groupBy("print").agg(least.alias("least")))
    part = [F.shiftrightunsigned("print", at).bitwiseAND((1 << size) - 1) for at, size in RING]
    keys = [F.lit((2 * i + k - 1) << 26) + F.shiftleft(part[i], 13) + part[(i + k) % 5] for i in range(5) for k in (1, 2)]
    keyed = nodes.select("print", F.explode(F.array(*keys)).alias("key"))
    edges = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_link_buckets, "a bigint, b bigint")
    rooted = (nodes.join(connected(edges).withColumnRenamed("node", "print"), "print", "left")
              .select("print", "least", F.coalesce("root", "print").alias("root")))
    return rooted.select("print", "root"), rooted.groupBy("root").agg(F.min("least").alias("least"))


def group_near_copies(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts
    without words, null or empty, have fingerprint zero and link like others.
    Exact copies share a fingerprint and are one node of the graph, however
    many they are; repeated rows each get their row back.
    """
    signed = _signed(documents)
    rooted, smallest = _grouped(signed, F.min("doc_id"))
    named = rooted.join(smallest, "root").select("print", F.col("least").alias("component_id"))
    return signed.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for each group: that with the smallest ``doc_id``.

    A row without an id stays only if its group has no row with one. Rows are
    told apart by id and text, so different texts under one id, or without
    any, each keep their own group's place. All columns stay, whatever their names.
    """
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "copy")
    chosen = _grouped(_signed(documents), F.min(row))[1].select(F.struct("least.doc_id", "least.copy").alias("key"))
    names = documents.columns
    doc_id, text = (F.col(f"c{names.index(c)}") for c in ("doc_id", "text"))
    # Both keys have one type, so that the join and the last step share one shuffle of the texts.
    keyed = documents.toDF(*(f"c{i}" for i in range(len(names)))).withColumn(
        "key", F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("copy")).cast(chosen.schema["key"].dataType))
    return keyed.join(chosen, "key", "left_semi").dropDuplicates(["key"]).drop("key").toDF(*names)
