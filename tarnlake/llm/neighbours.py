"""Approximate nearest neighbours: a small-world graph per shard, results merged.

Vectors are dealt to shards of bounded size by the centre they are nearest to.
Each shard becomes a hierarchy of graphs kept as flat neighbour arrays: a search
walks down the sparse upper levels to a good entry and spreads out from there on
the lowest. A query visits only the cells whose centres lie nearest to it. How
many that takes is measured first, on a sample of queries answered in full:
grouped vectors need few, and vectors without any grouping need them all.
Nearness is the inner product; an extra coordinate that fills every vector of a
shard up to one length makes the largest product the shortest distance. Links
are chosen by distances in double precision, so one very long vector does not
blur the others. Where lengths vary, the answers are long vectors that lie far
from each other, so each node also links to those of the largest product with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnlake.llm.shared import stored

#: Rows of a shard at most, rows of a small table that stays whole, and cells at least and at most beyond that.
SHARD, WHOLE, CELLS = 16384, 2048, (4, 4096)
#: Queries that meet a copy of a shard.
QUERIES = 16384
#: Vectors from which the centres are fitted, queries answered in full, and the share of their neighbours to reach.
SAMPLE, TRIALS, REACHED = 20000, 200, 0.99
LINKS = 16
#: Links of a node in all: its own choice, links back, and those of the largest products.
ALL_LINKS = 3 * LINKS
WIDTH = 160
STEP_DOWN = 16
CANDIDATES = 64
#: Nodes from which the search goes on one level below; several, so that tight groups apart from each other are all found.
ENTRIES = 12


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _diverse(near: np.ndarray, close: np.ndarray, points: np.ndarray, half: np.ndarray, links: int) -> np.ndarray:
    """Of each node's candidates, nearest first, those not closer to one already chosen; -1 fills up."""
    chosen = np.full((len(near), links), -1, np.int32)
    used = np.zeros(len(near), np.int64)
    for k in range(near.shape[1]):
        at, valid = near[:, k], near[:, k] >= 0
        others = np.where(chosen >= 0, chosen, 0)
        between = np.einsum("nld,nd->nl", points[others], points[at]) - half[others] - half[at][:, None]
        open_ = valid & (used < links) & ~((between > close[:, k, None]) & (chosen >= 0)).any(1)
        chosen[open_, used[open_]] = at[open_]
        used += open_
    return chosen


def build(points: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of each level, lowest first; level ``l`` holds every 16**l-th node.

    Nodes come in random order, so a prefix by stride is a random sample. Each
    node picks diverse links among its nearest, and links back where there is room.
    Nearness is minus half the squared distance between rows that are filled up to
    one length. The nodes of the largest products with a node are linked as well.
    """
    filled, levels, step = _filled(points), [], 1
    while step == 1 or len(points) // step > 1:
        own = np.arange(0, len(points), step, dtype=np.int32)
        part, count = filled[own], min(CANDIDATES, len(own) - 1)
        half = (part**2).sum(1) / 2
        picked, slice_ = np.full((len(own), LINKS), -1, np.int32), max(1, (1 << 22) // len(own))
        strong, most = np.full_like(picked, -1), min(LINKS, count)
        for at in range(0, len(own) if count else 0, slice_):
            like = part[at:at + slice_] @ part.T - half[at:at + slice_, None] - half
            like[np.arange(len(like)), np.arange(at, at + len(like))] = -np.inf
            top = np.argpartition(-like, count - 1, 1)[:, :count]
            value = np.take_along_axis(like, top, 1)
            order = np.argsort(-value, 1)
            picked[at:at + slice_] = _diverse(np.take_along_axis(top, order, 1), np.take_along_axis(value, order, 1), part, half, LINKS)
            product = points[own[at:at + slice_]] @ points[own].T
            product[np.arange(len(like)), np.arange(at, at + len(like))] = -np.inf
            strong[at:at + slice_, :most] = np.argpartition(-product, most - 1, 1)[:, :most]
        both = np.concatenate((picked, np.full_like(picked, -1)), 1)
        room = (both >= 0).sum(1)
        both = np.take_along_axis(both, np.argsort(both < 0, 1, kind="stable"), 1)
        for node, links in enumerate(picked):
            for other in links[links >= 0]:
                if room[other] < 2 * LINKS and node not in both[other, :room[other]]:
                    both[other, room[other]] = node
                    room[other] += 1
        strong[(strong[:, :, None] == both[:, None]).any(2)] = -1
        both = np.concatenate((both, strong), 1)
        levels.append(np.where(both >= 0, own[both], -1))
        step *= STEP_DOWN
    return levels


def walk(points: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best nodes found for every query and their products; all queries step together."""
    everyone = np.arange(len(queries))
    entry = np.zeros((len(queries), 1), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        keep = width if level == 0 else ENTRIES
        links, step = levels[level], STEP_DOWN**level
        found = np.full((len(queries), keep), -1)
        found[:, :entry.shape[1]] = entry
        open_ = found >= 0
        value = np.full(found.shape, -np.inf)
        value[:, :entry.shape[1]] = np.where(entry >= 0, np.einsum("qed,qd->qe", points[entry], queries), -np.inf)
        seen = np.zeros((len(queries), len(points) // step + 1), bool)
        seen[everyone[:, None], np.where(entry >= 0, entry, entry[:, :1]) // step] = True
        busy = everyone
        while len(busy):
            pick = np.argmax(np.where(open_[busy], value[busy], -np.inf), 1)
            node = found[busy, pick]
            open_[busy, pick] = False
            new = links[node // step]
            fresh = (new >= 0) & ~seen[busy[:, None], new // step]
            seen[busy[:, None], np.where(new >= 0, new // step, node[:, None] // step)] = True
            like = np.einsum("qld,qd->ql", points[np.where(fresh, new, 0)], queries[busy])
            like = np.where(fresh, like, -np.inf)
            value_, found_ = np.concatenate((value[busy], like), 1), np.concatenate((found[busy], new), 1)
            state = np.concatenate((open_[busy], fresh), 1)
            best = np.argpartition(-value_, keep - 1, 1)[:, :keep]
            value[busy], found[busy] = np.take_along_axis(value_, best, 1), np.take_along_axis(found_, best, 1)
            open_[busy] = np.take_along_axis(state, best, 1) & (value[busy] > -np.inf)
            busy = busy[open_[busy].any(1)]
        order = np.argsort(-value, 1)[:, :ENTRIES]
        entry = np.where(np.take_along_axis(value, order, 1) > -np.inf, np.take_along_axis(found, order, 1), -1)
    return found, value


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _scaled(points: np.ndarray) -> np.ndarray:
    """The rows over their largest component, so that no square overflows."""
    return points / np.abs(points).max()


def _filled(points: np.ndarray) -> np.ndarray:
    """Rows with one coordinate more, in which distance falls as the inner product grows.

    The coordinate that fills a row up to the longest is counted from the length
    of the longest: distances stay the same, and short rows keep all their digits.
    """
    length = (points**2).sum(1)
    top = length.max()
    return np.append(points, -(length / (np.sqrt(np.maximum(top - length, 0)) + np.sqrt(top)))[:, None], 1)


def centres(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` centres of a sample of vectors, by a few rounds of k-means."""
    found = sample[np.linspace(0, len(sample) - 1, count).astype(int)]
    for _ in range(8):
        own = np.concatenate([np.argmax(part @ found.T - (found**2).sum(1) / 2, 1) for part in np.array_split(sample, 1 + len(sample) * count // (1 << 22))])
        size = np.bincount(own, minlength=count)
        total = np.zeros_like(found)
        np.add.at(total, own, sample)
        found = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], found)
    return found


def _cell_order(points: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """The cells of each query, from the most to the least promising."""
    return np.argsort(-(points @ middle.T), 1, kind="stable")


def _probes(good: DataFrame, middle: np.ndarray, k: int) -> int:
    """How many cells a query has to visit, measured on queries that are compared with all rows."""
    trials = good.where("asks").orderBy(F.xxhash64("vec_id", F.lit(1))).limit(TRIALS).select("vec_id", "embedding").collect()
    if len(middle) == 1 or not trials:
        return 1
    names, queries = np.array([r.vec_id for r in trials]), np.array([r.embedding for r in trials])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points, ids = _matrix(batch.column("embedding"), batch.num_rows), batch.column("vec_id").to_numpy()
                like = np.where(names[:, None] == ids, -np.inf, queries @ points.T)
                top = np.argpartition(-like, min(k, len(ids)) - 1, 1)[:, :k]
                cell = np.argmax(points @ middle.T - (middle**2).sum(1) / 2, 1)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(names)), top.shape[1])), pa.array(np.take_along_axis(like, top, 1).ravel()),
                                                  pa.array(cell[top].ravel())], ["trial", "score", "cell"])

    order = Window.partitionBy("trial").orderBy(F.desc("score"))
    true = (good.select("vec_id", "embedding").mapInArrow(best, "trial bigint, score double, cell bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).groupBy("trial", "cell").count().collect())
    turn = np.argsort(_cell_order(queries, middle), 1)
    reached = np.bincount([turn[r.trial, r.cell] for r in true], [r["count"] for r in true], len(middle)).cumsum()
    return int(np.searchsorted(reached, REACHED * reached[-1])) + 1


def _dealt(good: DataFrame, middle: np.ndarray, probes: int) -> DataFrame:
    """``good`` with the cell of each row, and for queries the cells to visit."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points, asks = _matrix(batch.column("embedding"), batch.num_rows), batch.column("asks").to_numpy(zero_copy_only=False)
                cell = np.argmax(points @ middle.T - (middle**2).sum(1) / 2, 1)
                visits = [own if ask else None for own, ask in zip(_cell_order(points, middle)[:, :probes], asks, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), pa.array(cell), pa.array(visits, pa.list_(pa.int64()))],
                                                 ["vec_id", "embedding", "cell", "visits"])

    return stored(good.mapInArrow(deal, "vec_id bigint, embedding array<double>, cell bigint, visits array<bigint>"))


def _index(table: pa.Table, k: int) -> pa.Table:
    """The graph of one shard, a row for each node."""
    points, ids = _matrix(table["embedding"], table.num_rows), table["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    _, first, of = np.unique(points[order], axis=0, return_index=True, return_inverse=True)
    members = np.argsort(of, kind="stable")
    starts = np.searchsorted(of[members], np.arange(len(first)))
    same = [ids[order[m[:k + 1]]] for m in np.split(members, starts[1:])]
    mixed = np.random.default_rng(1).permutation(len(first))
    nodes = points[order[first]][mixed]
    levels = build(_scaled(nodes))
    links = [[level[i // STEP_DOWN**n] for n, level in enumerate(levels) if i % STEP_DOWN**n == 0] for i in range(len(nodes))]
    place = {c: pa.array(np.full(len(nodes), table[c][0].as_py(), np.int64)) for c in ("cell", "shard")}
    return pa.table(place | {"node": pa.array(np.arange(len(nodes), dtype=np.int32)), "ids": pa.array([same[i] for i in mixed], pa.list_(pa.int64())),
                             "embedding": pa.array(list(nodes)), "links": pa.array([np.concatenate(own) for own in links], pa.list_(pa.int32()))})


def _search(nodes: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """The best rows of one shard for each query of a block."""
    nodes = nodes.sort_by("node")
    out = {"query_id": [], "vec_id": [], "score": []}
    if nodes.num_rows and block.num_rows:
        points, wanted = _matrix(nodes["embedding"], nodes.num_rows), _matrix(block["embedding"], block.num_rows)
        links, levels, n = nodes["links"].to_pylist(), [], 0
        while n == 0 or len(points) // STEP_DOWN**n > 1:
            levels.append(np.array([own[n * ALL_LINKS:(n + 1) * ALL_LINKS] for own in links[::STEP_DOWN**n]]))
            n += 1
        ids, names, near_to, scaled = nodes["ids"].to_pylist(), block["vec_id"].to_pylist(), _scaled(points), _scaled(wanted)
        step = max(1, (1 << 25) // len(points))
        for at in range(0, len(names), step):
            found, value = walk(near_to, levels, scaled[at:at + step])
            for name, query, near, like in zip(names[at:at + step], wanted[at:at + step], found, value, strict=True):
                near = near[like > -np.inf]
                scores = (points[near] * query).sum(1)
                rows = sorted((-s, i) for s, node in zip(scores.tolist(), near.tolist(), strict=True) for i in ids[node] if i != name)[:k]
                out["query_id"] += [name] * len(rows)
                out["vec_id"] += [i for _, i in rows]
                out["score"] += [-s for s, _ in rows]
    return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def _found(good: DataFrame, rows: int, k: int) -> DataFrame:
    """(query_id, vec_id, score): what the shards find for the queries among ``good``, all of one length."""
    count = 1 if rows <= WHOLE else min(max(CELLS[0], -(-rows // SHARD)), CELLS[1])
    sample = good.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").collect() if count > 1 else good.limit(1).select("embedding").collect()
    middle = centres(np.array([r.embedding for r in sample]), count)
    dealt = _dealt(good, middle, _probes(good, middle, k))
    sizes = dealt.groupBy("cell").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    visited = dealt.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / QUERIES).alias("blocks"))
    cells = F.broadcast(stored(sizes.join(visited, "cell")))  # a row for each cell
    graph = stored(dealt.join(cells, "cell").select("cell", F.pmod(F.xxhash64("vec_id"), "shards").alias("shard"), "vec_id", "embedding")
                   .groupBy("cell", "shard").applyInArrow(
        lambda table: _index(table, k), "cell bigint, shard bigint, node int, ids array<bigint>, embedding array<double>, links array<int>"))
    asked = (dealt.select("vec_id", "embedding", F.explode("visits").alias("cell")).join(cells, "cell")
             .select("cell", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                     F.pmod(F.xxhash64("vec_id", F.lit(2)), "blocks").alias("block"), "vec_id", "embedding"))
    spread = graph.join(cells, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    where = ["cell", "shard", "block"]
    return spread.drop("shards", "blocks").groupBy(*where).cogroup(asked.groupBy(*where)).applyInArrow(
        lambda nodes, block: _search(nodes, block, k), "query_id bigint, vec_id bigint, score double")


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of every row that ``queries`` marks.

    ``vectors`` has ``vec_id`` and ``embedding``. Scores are exact double
    products of the original vectors; ties go to the smaller id. Vectors that
    are null, zero or have null or infinite components take no part, nor do
    rows without an id. Equal vectors of a shard are one node of its graph,
    which stands for the ``k + 1`` smallest ids, as no answer can hold more.
    Vectors of different lengths have no product; each length is searched apart.

    A cell with more rows than a shard holds is split over several, all of
    which its queries visit. Queries meet a shard in blocks, and a task holds
    one shard and one block.
    """
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), F.coalesce(queries, F.lit(False)).alias("asks"))
    found = vectors.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, score double")
    for length in good.groupBy(F.size("embedding").alias("size")).count().orderBy("size").collect():
        found = found.union(_found(good.where(F.size("embedding") == length.size), length["count"], k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
