"""Vectors compressed to short codes: each part is replaced by the number of its nearest codebook entry.

Codebooks are refined over several rounds in which every part looks for its
nearest entry. Most of that search is skipped: for each group of entries a part
remembers how near the nearest of them was, and in which round that was
measured. The codebooks of all rounds are kept, so a bound shrinks only by how
far an entry has truly moved since then, not by the sum of its steps, which may
have led it back. Only groups whose bound can no longer rule them out are
measured again. All arithmetic is on integers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnlake.llm.shared import attach, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
GROUP = 16
SCALE = 1024
#: Scaled components stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 28


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to each entry, all of whole numbers."""
    most = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * most * most * max(1, points.shape[1]) < 2**53 else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    return (points**2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(1)


def moved(history: list[np.ndarray]) -> np.ndarray:
    """By round and group of entries, the longest way from an entry's place in that round to its place now."""
    way = np.sqrt(np.array([((book - history[-1]).astype(np.float64)**2).sum(1) for book in history]))
    return np.maximum.reduceat(way, np.arange(0, way.shape[1], GROUP), 1)


def assign(points: np.ndarray, history: list[np.ndarray], bounds: np.ndarray, stamps: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry and squared distance of each point, and how many distances were measured.

    ``history`` has the codebook of every round so far, the current one last.
    ``bounds`` (the least distance to each group of entries) and ``stamps``
    (the round in which it was measured) are brought up to date. Ties go to the
    entry with the smaller number.
    """
    book, now = history[-1], len(history) - 1
    still = bounds - moved(history)[stamps, np.arange(bounds.shape[1])]
    best, code = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    measured = 0
    # The group with the lowest bound comes first for each point; what is found there rules out most others.
    first = np.argmin(still, 1)
    for turn in (True, False):
        for group in range(bounds.shape[1]):
            # A hair's breadth is left for rounding, so that an entry that ties is always measured.
            rows = np.flatnonzero(first == group if turn else (first != group) & (still[:, group] <= np.sqrt(best) * (1 + 1e-9) + 1e-3))
            if len(rows):
                away = distances(points[rows], book[group * GROUP:(group + 1) * GROUP]).astype(np.int64)
                nearest = away.argmin(1)
                least, at = away[np.arange(len(rows)), nearest], nearest + group * GROUP
                bounds[rows, group], stamps[rows, group] = np.sqrt(least) * (1 - 1e-9), now
                nearer = (least < best[rows]) | ((least == best[rows]) & (at < code[rows]))
                best[rows[nearer]], code[rows[nearer]] = least[nearer], at[nearer]
                measured += away.size
    return code, best, measured


def _scaled(vectors: pa.Array) -> np.ndarray:
    """Whole-number parts of a batch: row, part, component."""
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if np.abs(flat).max(initial=0) >= LARGEST:
        raise ValueError(f"a component is too large: {LARGEST // SCALE} is the limit")
    return flat.astype(np.int64).reshape(len(vectors), PARTS, -1)


def _packed(values: np.ndarray) -> pa.Array:
    """One binary value for each row of an array."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def _unpacked(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, PARTS, -1).copy()


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``state`` with codes, errors, bounds and stamps after a search in the last codebooks of ``history``.

    Bounds are kept in half precision, rounded down.
    """
    groups = -(-history[0].shape[1] // GROUP)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _scaled(batch.column("embedding"))
            if len(history) == 1:
                bounds, stamps = np.zeros((len(points), PARTS, groups), np.float16), np.zeros((len(points), PARTS, groups), np.uint8)
            else:
                bounds, stamps = (_unpacked(batch.column(c), kind, len(points)) for c, kind in (("bounds", np.float16), ("stamps", np.uint8)))
            codes, error = np.zeros((len(points), PARTS), np.uint8), np.zeros(len(points), np.int64)
            for part in range(PARTS):
                near, stamp = bounds[:, part].astype(np.float64), stamps[:, part]
                codes[:, part], away, _ = assign(points[:, part], [books[part] for books in history], near, stamp)
                bounds[:, part] = np.nextafter(np.minimum(near, 60000).astype(np.float16), np.float16(-1))
                error += away
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("embedding"), _packed(codes), pa.array(error), _packed(bounds), _packed(stamps)],
                ["vec_id", "label", "embedding", "codes", "error", "bounds", "stamps"])

    names = {f.name: f.dataType.simpleString() for f in state.schema if f.name in ("vec_id", "label", "embedding")}
    return stored(state.mapInArrow(search, ", ".join(f"{n} {t}" for n, t in names.items()) + ", codes binary, error bigint, bounds binary, stamps binary"))


def _refined(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts that chose them."""
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, size), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _scaled(batch.column("embedding")).reshape(-1, size)
                slot = (_unpacked(batch.column("codes"), np.uint8, batch.num_rows)[:, :, 0].astype(np.int64) + np.arange(parts) * entries).ravel()
                order = np.argsort(slot, kind="stable")
                used, heads = np.unique(slot[order], return_index=True)
                total[used] += np.add.reduceat(points[order], heads, 0)
                count += np.bincount(slot, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], ["slot", "n", "total"])

    sums = state.select("embedding", "codes").mapInArrow(add, "slot bigint, n bigint, total array<bigint>")
    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(size)]
    out = books.reshape(-1, size).copy()
    for row in sums.groupBy("slot").agg(F.sum("n").alias("n"), *exact).collect():  # a row for each entry at most
        out[row.slot] = [int(t) // row.n for t in row[2:]]
    return out.reshape(books.shape)


def compress(vectors: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for each row whose vector is complete.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Vectors that are
    null, or have null or infinite components, are left out. All others must
    have one length, a multiple of four, and components below 262,144; else
    the job stops. Codebooks start from the vectors with the smallest ids, nulls last;
    fewer vectors than entries make shorter codebooks. Repeated rows each get a code.
    """
    good = vectors.where(complete(F.col("embedding"))).select("vec_id", "label", "embedding")
    lengths = good.agg(F.min(F.size("embedding")).alias("least"), F.max(F.size("embedding")).alias("most")).first()
    if lengths.least != lengths.most or lengths.most == 0 or (lengths.most or 0) % PARTS:
        raise ValueError(f"vectors need one length, a multiple of {PARTS}; found {lengths.least} to {lengths.most}")
    first = good.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).select("embedding").collect()
    books = _scaled(pa.array([r.embedding for r in first], pa.list_(pa.float64()))).transpose(1, 0, 2) if first else np.zeros((PARTS, 1, 1), np.int64)
    history, state = [books], good
    for _ in range(ROUNDS):
        state = _assigned(state, history)
        history.append(_refined(state, history[-1]))
    state = _assigned(state, history)
    digest = sha256(",".join(map(str, history[-1].ravel().tolist())).encode()).hexdigest()
    coded = state.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("size"))
    return attach(coded, labels, "label", "size").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
