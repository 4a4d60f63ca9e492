"""Periodic runs of words: stretches in which the same few words come again and again.

A suffix automaton of the words has one node for all word sequences that end in
the same places, and its suffix links form a tree. After each word the path
from the node of the text so far up to the root takes that word's place as its
colour, as an access does in a link-cut tree. The path falls into segments that
had different colours before. Each tells the last place where its longest
sequence ended: when that lies no further back than the sequence is long, the
two make a square, and the longest such stretch that no neighbouring word
extends is a run. The automaton is complete before the first access, so the
preferred paths are kept as stacks along heavy paths, and no link is ever cut.

Most texts hold no run. A look at which word groups came again, and how soon,
leaves the stretches where one is possible; only those get an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnlake.llm.text import blocks, mix, span_hashes, word_spans

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
_ODD = np.uint64(0x9E3779B97F4A7C15)


def automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of all nodes, and the node of each prefix."""
    follow: list[dict[int, int]] = [{}]
    link, longest, prefix, last = [-1], [0], [], 0
    for word in words:
        node = len(follow)
        follow.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = node
            at = link[at]
        if at >= 0:
            other = follow[at][word]
            if longest[other] == longest[at] + 1:
                link[node] = other
            else:
                copy = len(follow)
                follow.append(dict(follow[other]))
                longest.append(longest[at] + 1)
                link.append(link[other])
                while at >= 0 and follow[at].get(word) == other:
                    follow[at][word] = copy
                    at = link[at]
                link[other] = link[node] = copy
        prefix.append(node)
        last = node
    return link, longest, prefix


def heavy_paths(link: list[int], longest: list[int]) -> list[int]:
    """The top node of the heavy path of each node: a way up to the root meets few paths."""
    order = np.argsort(-np.array(longest), kind="stable").tolist()[:-1]  # all but the root, children first
    weight, heavy = [1] * len(link), [-1] * len(link)
    for node in order:
        up = link[node]
        weight[up] += weight[node]
        if heavy[up] < 0 or weight[node] > weight[heavy[up]]:
            heavy[up] = node
    top = list(range(len(link)))
    for node in reversed(order):
        if heavy[link[node]] == node:
            top[node] = top[link[node]]
    return top


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, in order of start and period."""
    link, longest, prefix = automaton(words)
    top = heavy_paths(link, longest)
    #: By path, its segments from the lowest up to the top: length of the lowest node, and colour.
    paths: dict[int, list[tuple[int, int]]] = {}
    runs, count = [], len(words)
    for place, node in enumerate(prefix):
        found: dict[int, int] = {}
        while node > 0:
            head, size = top[node], longest[node]
            segments = paths.setdefault(head, [])
            while segments:
                lowest, colour = segments[-1]
                same = min(lowest, size)
                if same >= (LEAST_PERIODS - 1) * (place - colour) and same > found.get(colour, 0):
                    found[colour] = same
                if lowest > size:
                    break
                segments.pop()
                if lowest == size:
                    break
            segments.append((size, place))
            node = link[head]
        for colour, same in found.items():
            period = place - colour
            ends = place + 1 == count or words[place + 1] != words[place + 1 - period]
            if ends and same + period >= LEAST_WORDS:
                runs.append((place - same - period + 1, same + period, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def likely_stretches(keys: np.ndarray, row: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges outside which no run can be; ``keys`` are word hashes and ``row`` the text of each word.

    In a run of a period up to ``reach``, all groups of ``size`` words but the
    first few came before within ``reach`` words. Groups double in size with
    the period, and only those that came twice at all are looked at again.
    """
    total, found = len(keys), []
    if not total:
        return found
    longest = int(np.bincount(row).max())
    spare = np.uint64((1 << total.bit_length()) - 1)
    hashes = mix(keys + (row.astype(np.uint64) + np.uint64(1)) * _ODD)
    at, reach, size = np.arange(total), 1, 1
    while LEAST_PERIODS * (reach // 2 + 1) <= longest and len(at):
        ordered = np.sort((hashes[at] & ~spare) | at.astype(np.uint64))
        again = (ordered[1:] ^ ordered[:-1]) <= spare
        places = (ordered & spare).astype(np.int64)
        soon = np.sort(places[1:][again & (np.diff(places) <= reach)])
        if len(soon):
            cuts = np.flatnonzero(np.diff(soon) != 1) + 1
            first, last = soon[np.concatenate(([0], cuts))], soon[np.concatenate((cuts - 1, [len(soon) - 1]))]
            full = last - first + 1 >= reach + 4
            first, last = first[full], last[full]
            found += zip((first - reach - 1).tolist(), (last + size + 1).tolist(), first.tolist(), last.tolist(), strict=True)
        if reach > 1:
            twice = np.zeros(total + size, bool)
            twice[places[np.concatenate((again, [False])) | np.concatenate(([False], again))]] = True
            at = np.flatnonzero(twice[:total] & twice[size:])
            hashes[at] = mix(hashes[at] * _ODD + hashes[at + size])
            size *= 2
        reach *= 2
    edges = np.searchsorted(row, np.arange(row[-1] + 2)).tolist()
    apart: list[tuple[int, int]] = []
    for start, end in sorted((max(start, edges[row[first]]), min(end, edges[row[last] + 1])) for start, end, first, last in found):
        if apart and start < apart[-1][1]:
            apart[-1] = apart[-1][0], max(end, apart[-1][1])
        else:
            apart.append((start, end))
    return apart


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, texts: int) -> pa.Array:
    """The words at the given places, those of each text joined by single spaces."""
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    kept, out = np.cumsum(edge[:-1], dtype=np.int8).astype(bool), data.copy()
    more = np.flatnonzero(row[1:] == row[:-1])
    kept[ends[more]], out[ends[more]] = True, 32
    sizes = np.bincount(row, (ends - starts).astype(np.float64), texts).astype(np.int64) + np.bincount(row[more], minlength=texts)
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), texts, [None, pa.py_buffer(offsets), pa.py_buffer(out[kept].tobytes())])


def word_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``documents``.

    A run is a stretch of words with a smallest period ``q``, at least six words
    and ``4 * q`` of them, that no neighbouring word extends. ``runs`` has the
    start, length and period of each, by start, then period. ``collapsed`` is
    the text's words joined by single spaces, without those that only repeat:
    words that some run contains after its first period. Null texts count as
    empty and have no runs; repeated rows each get their answer. A stretch
    that may hold a run is held whole in memory, at about 600 bytes a word.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    shape = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch, "text"):
                starts, ends, row = word_spans(data, offsets)
                heads = np.searchsorted(row, np.arange(len(offsets) - 1))
                runs: list[list[tuple[int, int, int]]] = [[] for _ in heads]
                stay = np.ones(len(row), bool)
                for first, last in likely_stretches(span_hashes(data, starts, ends), row):
                    numbers: dict[bytes, int] = {}
                    text, origin = data[starts[first]:ends[last - 1]].tobytes(), starts[first]
                    spans = zip((starts[first:last] - origin).tolist(), (ends[first:last] - origin).tolist(), strict=True)
                    words = [numbers.setdefault(text[i:j], len(numbers)) for i, j in spans]
                    for start, length, period in find_runs(words):
                        stay[first + start + period:first + start + length] = False
                        runs[row[first]].append((int(first + start - heads[row[first]]), length, period))
                found = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs], shape)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], found, _collapsed(data, starts[stay], ends[stay], row[stay], len(heads))],
                                                 ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """The runs of each text in short: how many, the most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has most periods; ties go to the smaller start, then period.
    """
    def before(a: Column, b: Column) -> Column:
        here, there = a["length"] * b["period"], b["length"] * a["period"]
        ahead = (here > there) | ((here == there) & ((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))))
        return F.when(ahead, -1).otherwise(1)

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    most = F.get(F.array_sort("runs", before), F.lit(0))
    return word_runs(documents).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
