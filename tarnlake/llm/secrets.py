"""Secret scans: known credential patterns, then long tokens that look random.

A long token counts as a secret if two things hold. Its characters pass a
battery of randomness tests for the encoding it seems to be in: uniform use of
the alphabet (chi-squared), runs above and below the middle of the alphabet,
and correlation of neighbours. And its evidence against ordinary text, which
grows with its length, is strong enough to keep the expected share of false
finds over the whole corpus below a given rate.

A secret is often joined to a name or a path, as in ``NAME=secret``. So each
stretch between separators that reads less like text than its surroundings is
tested as a token of its own.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnlake.llm.text import blocks

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_LENGTH = 16
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_LENGTH)
#: What stands between equals signs; those that nothing follows are padding and belong to it.
VALUE = re.compile(r"([A-Za-z0-9+/_-]+)(?:=++(?![A-Za-z0-9+/_-]))?")
#: Parts of a value whose characters fit into one encoding.
PARTS = [re.compile("[A-Za-z0-9+/]+"), re.compile("[A-Za-z0-9_-]+")]
WORD = re.compile("[A-Za-z0-9]+")
#: First characters of words from which a long enough token can start.
START = re.compile("(?<![A-Za-z0-9])[A-Za-z0-9](?=[A-Za-z0-9+/_=-]{%d})" % (LEAST_LENGTH - 1))
KEYWORDS = [b"passw", b"secret", b"token", b"api"]

#: Alphabets in the order in which they are tried.
ENCODINGS = [
    "0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
]
_PLACE = [{c: i for i, c in enumerate(alphabet)} for alphabet in ENCODINGS]
#: Share of each kind of character in ordinary long words; words in capitals have the first two swapped.
ORDINARY = [("abcdefghijklmnopqrstuvwxyz", 0.9), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.05), ("0123456789", 0.03), ("+/-_", 0.02)]
_ORDINARY = {c: math.log10(share / len(group)) for group, share in ORDINARY for c in group}
LEAST_CHANCE = 0.01
MOST_EVIDENCE = 400
#: A stretch ends where what follows is likelier as text by this power of ten.
TEXT_AHEAD = 1.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TOKEN_BYTE = np.zeros(256, bool)
_TOKEN_BYTE[[c for c in range(128) if TOKEN.fullmatch(chr(c) * 16)]] = True


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> tuple[float, float]:
    """(chance that random characters look at least this odd, evidence against ordinary text).

    The chance joins the three tests of the battery by Fisher's method. The
    evidence is the base-10 logarithm of how much likelier the token is as
    random characters than as text: at most one ordinary token in
    ``10 ** evidence`` reaches it. Plain numbers and tokens of one repeated
    character are ordinary.
    """
    token = token.rstrip("=")
    place = next((p for p in _PLACE if all(c in p for c in token)), None)
    if place is None or token.isdigit() or len(set(token)) < 2:
        return 0.0, 0.0
    size, count = len(place), len(token)
    at = np.array([place[c] for c in token])
    bins = max(2, min(size, 8, count // 5))
    edges = np.linspace(0, size, bins + 1).round().astype(int)
    expected = np.diff(edges) * count / size
    seen = np.histogram(at, edges)[0]
    free = bins - 1
    cube = (((seen - expected) ** 2 / expected).sum() / free) ** (1 / 3)
    uniform = 0.5 * math.erfc((cube - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)) / math.sqrt(2))

    high = at >= size / 2
    above, below = int(high.sum()), int((~high).sum())
    if above and below:
        mean = 2 * above * below / count + 1
        spread = max((mean - 1) * (mean - 2) / (count - 1), 1e-9)
        runs = _normal_tail((1 + (high[1:] != high[:-1]).sum() - mean) / math.sqrt(spread))
    else:
        runs = 2.0 ** (1 - count)
    off = at - at.mean()
    serial = _normal_tail(((off[1:] * off[:-1]).sum() / max((off**2).sum(), 1e-9) + 1 / count) * math.sqrt(count))

    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs, serial))
    chance = math.exp(-half) * (1 + half + half * half / 2)
    ordinary = max(sum(_ORDINARY[c] for c in style) for style in (token, token.swapcase()))
    return chance, -count * math.log10(size) - ordinary


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every match of the credential patterns, in code points."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), m.end(), 2) for m in HEX.finditer(text)])


def _stretches(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Spans of words between separators, without the words at which ordinary text begins."""
    first, last, total, best = start, start, 0.0, 0.0
    for word in WORD.finditer(text, start, end):
        if first is None:
            first = word.start()
        ordinary = max(sum(_ORDINARY[c] for c in style) for style in (word[0], word[0].swapcase()))
        total -= len(word[0]) * math.log10(64) + ordinary
        if total < best - TEXT_AHEAD:
            yield first, last
            first, last, total, best = None, 0, 0.0, 0.0
        else:
            last, best = word.end(), max(best, total)
    if first is not None:
        yield first, end


def random_tokens(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, float]]:
    """(start, end, evidence) of long tokens outside known secrets that pass the battery.

    A part of a value that passes stays whole, so that no piece of a secret is
    left out, with the evidence of its strongest stretch. If it fails, its
    stretches count.
    """
    starts, reached = [a for a, *_ in known], [0, *accumulate((b for _, b, _ in known), max)]

    def passed(start: int, end: int, value: re.Match[str]) -> list[tuple[float, int, int]]:
        end = value.end() if end == value.end(1) else end
        if end - start < LEAST_LENGTH or reached[bisect_left(starts, end)] > start:
            return []
        chance, evidence = randomness(text[start:end])
        return [(min(evidence, MOST_EVIDENCE), start, end)] if chance >= LEAST_CHANCE and evidence > 0 else []

    for token in TOKEN.finditer(text):
        for value in VALUE.finditer(text, *token.span()):
            found = []
            one = any(kind.fullmatch(value[1]) for kind in PARTS)
            for part in [value.span(1)] if one else {m.span() for kind in PARTS for m in kind.finditer(text, *value.span(1))}:
                whole = passed(*part, value)
                pieces = [p for span in _stretches(text, *part) if span != part for p in passed(*span, value)]
                found += [(max(whole + pieces)[0], *whole[0][1:])] if whole else pieces
            taken: list[tuple[int, int, float]] = []
            for evidence, start, end in sorted(found, key=lambda f: (-f[0], f[2] - f[1], f[1])):
                at = bisect_left(taken, (start,))
                if (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or taken[at][0] >= end):
                    taken.insert(at, (start, end, evidence))
            yield from taken


def tested(text: str) -> int:
    """How many tokens of a text could have been found: one for each word that one can start at."""
    return sum(sum(1 for _ in START.finditer(text, *token.span())) for token in TOKEN.finditer(text))


def _suspects(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows of a block that hold a keyword or a run of 16 token characters; no other can match."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], _TOKEN_BYTE[data], [False]))))
    starts, ends = edges[::2], edges[1::2]
    long = np.flatnonzero(ends - starts >= 16)
    lowered = _LOWER[data].tobytes()
    words = [m.start() for word in KEYWORDS for m in re.finditer(word, lowered)]
    found = np.zeros(len(offsets), np.int64)
    np.add.at(found, np.searchsorted(offsets, np.array(words, np.int64), "right") - 1, 1)
    # A run may cross texts: mark every row from that of its first byte to that of its last.
    for first, last in zip(starts[long], ends[long], strict=True):
        a, b = np.searchsorted(offsets, [first, last - 1], "right") - 1
        found[a:b + 1] += 1
    return np.flatnonzero(found[:-1])


def _scan(batch: pa.RecordBatch) -> Iterator[tuple[slice, dict[int, str]]]:
    """Row ranges of a batch with the texts, by position, that may hold secrets."""
    for rows, data, offsets in blocks(batch, "text"):
        yield rows, {int(i): data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
                     for i in _suspects(data, offsets)}


def least_evidence(documents: DataFrame, rate: float = 0.01) -> float:
    """Evidence that a random-looking token needs for a false-discovery rate of ``rate``.

    Benjamini and Hochberg's step-up rule over every long token of every text;
    only counts by tenths of evidence, of bounded number, reach the driver.
    Infinite if no token is strong enough.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(10 * MOST_EVIDENCE + 1, np.int64)
        for batch in batches:
            for _, texts in _scan(batch):
                for text in texts.values():
                    known = known_secrets(text)
                    tokens = list(random_tokens(text, known))
                    np.add.at(counts, [int(10 * e) for *_, e in tokens], 1)
                    counts[0] += max(tested(text) - len(tokens), 0)
        level = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(counts[level])], ["level", "found"])

    levels = (documents.select("text").mapInArrow(measure, "level bigint, found bigint")
              .groupBy("level").agg(F.sum("found").alias("found")).collect())
    tests, passed, least = sum(r.found for r in levels), 0, math.inf
    for level, found in sorted(((r.level, r.found) for r in levels), reverse=True):
        passed += found
        if level and 10 ** (-level / 10) <= rate * passed / tests:
            least = level / 10
    return least


def find_secrets(documents: DataFrame, rate: float = 0.01) -> DataFrame:
    """Counts and spans of the secrets of each row of ``documents``.

    ``spans`` lists kind:start:end by start, then kind, in code points;
    ``base_sha256`` is the digest of the same list without random tokens. A
    null or empty text has no spans.
    """
    least = least_evidence(documents, rate)
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]

    def listed(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in sorted((a, k, b) for a, b, k in spans))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean = (0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0)
        for batch in batches:
            for rows, texts in _scan(batch):
                out = [clean] * (rows.stop - rows.start)
                for i, text in texts.items():
                    known = known_secrets(text)
                    more = [(a, b, 3) for a, b, e in random_tokens(text, known) if e >= least]
                    kinds = [sum(k == kind for *_, k in known) for kind in range(3)]
                    out[i] = (*kinds, hashlib.sha256(listed(known).encode()).hexdigest(), listed(known + more), len(more))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], *(pa.array(c) for c in zip(*out, strict=True))], ["doc_id", *names])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_random bigint")


def redact(documents: DataFrame, rate: float = 0.01, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    ``n_chars``, if there, is the length of the new text wherever that changed.
    """
    least = least_evidence(documents, rate)
    schema = documents.schema

    def clean(text: str) -> str:
        known = known_secrets(text)
        spans = sorted([(a, b) for a, b, _ in known] + [(a, b) for a, b, e in random_tokens(text, known) if e >= least])
        parts, at = [], 0
        for a, b in spans:
            if a >= at:
                parts += [text[at:a], mark]
            at = max(at, b)
        return "".join([*parts, text[at:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, size = batch.schema.get_field_index("text"), batch.schema.get_field_index("n_chars")
            for rows, texts in _scan(batch):
                part = batch[rows]
                changed = {i: new for i, text in texts.items() if (new := clean(text)) != text}
                if changed:
                    values = part.column(column).to_pylist()
                    for i, text in changed.items():
                        values[i] = text
                    part = part.set_column(column, part.schema.field(column), pa.array(values, part.schema.field(column).type))
                    if size >= 0:
                        lengths = part.column(size).to_pylist()
                        for i, text in changed.items():
                            lengths[i] = len(text)
                        part = part.set_column(size, part.schema.field(size), pa.array(lengths, part.schema.field(size).type))
                yield part

    return documents.mapInArrow(replace, schema)
