"""Exact copies, vector codes and periodic runs against plain versions, over small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from tarnlake.llm import exact_copies, vector_codes, word_runs

DOCUMENTS = "doc_id bigint, text string, keep_id string, runs int, recipe int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "extra", 1, 2) for i, t in enumerate(texts)], DOCUMENTS)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("id_bytes", [8, 1])  # with one byte, many identifiers stand for several contents at first
def test_exact_copies_equal_a_plain_grouping(spark, id_bytes):
    draw = random.Random(1)
    long = "".join(draw.choice("abcd efgh\nXYZ") for _ in range(200000))
    texts = [None, "", "A", "a", "Äb", "äb", long, long.upper(), long[:-1], long[7:], "x" * 150000, "X" * 150000, " a"] + ["often"] * 40
    got = {r.doc_id: tuple(r)[1:] for r in exact_copies.group_exact_copies(documents(spark, texts), id_bytes).collect()}
    for i, text in enumerate(map(lowered, texts)):
        same = [j for j, other in enumerate(texts) if lowered(other) == text]
        assert got[i] == (max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())
    assert exact_copies.group_exact_copies(documents(spark, ["a"]).limit(0), id_bytes).count() == 0


def test_copies_without_or_with_shared_ids(spark):
    rows = [(None, "one"), (3, "one"), (3, "one"), (None, "two"), (None, "two")]
    got = exact_copies.group_exact_copies(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True)]


def test_cuts_move_with_the_text():
    draw = np.random.default_rng(4)
    text = draw.integers(97, 123, 200000, dtype=np.uint8)
    later = np.concatenate((draw.integers(97, 123, 777, dtype=np.uint8), text))
    first, second = (exact_copies.chunk_digests(t.tobytes(), 0, len(t), exact_copies.marks(t).tolist()) for t in (text, later))
    chunks = [{d[i:i + 32] for i in range(0, len(d), 32)} for d in (first, second)]
    assert len(chunks[0]) > 20 and len(chunks[0] - chunks[1]) <= 3


def plain_codes(rows):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    parts = np.floor(1024 * np.array([r[1] for r in kept])).astype(np.int64).reshape(len(kept), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()
    for turn in range(5):
        away = np.array([((parts[:, p, None] - books[p]) ** 2).sum(2) for p in range(4)])
        code = away.argmin(2)
        for p, k in np.ndindex(4, books.shape[1] if turn < 4 else 0):
            own = parts[code[p] == k, p]
            if len(own):
                books[p, k] = own.sum(0) // len(own)
    error, labels = away.min(2).sum(0).tolist(), {}
    for (_, _, label), lost in zip(kept, error, strict=True):
        labels[label] = labels.get(label, 0) + lost
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return [(r[0], "".join(f"{c:02x}" for c in code[:, n]), error[n], labels[r[2]], digest) for n, r in enumerate(kept)]


@pytest.mark.parametrize(("count", "scale"), [(900, 1.0), (900, 9000.0), (100, 1.0)])
def test_vector_codes_equal_a_full_search(spark, count, scale):
    draw = np.random.default_rng(6)
    vectors = np.round(draw.normal(0, scale, (count, 8)), 2)
    vectors[50:90] = vectors[50]  # ties between equal entries
    rows = [(i, v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(vectors)]
    rows += [(-1, None, 1), (-2, [None] * 8, 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] + [0.0] * 7, 1), (count, [0.0] * 8, None)]
    frame = spark.createDataFrame([(*r, "extra", 1) for r in rows], "vec_id bigint, embedding array<double>, label int, code string, error int")
    assert sorted(tuple(r) for r in vector_codes.compress(frame).collect()) == plain_codes(rows)
    assert vector_codes.compress(frame.limit(0)).count() == 0


def test_bounds_spare_distances_and_change_nothing():
    draw = np.random.default_rng(8)
    points = draw.integers(-500, 500, (40, 4))[draw.integers(0, 40, 5000)] + draw.integers(-20, 20, (5000, 4))
    history, bounds, stamps = [points[:64].copy()], np.zeros((5000, 4)), np.zeros((5000, 4), np.uint8)
    shares = []
    for _ in range(6):
        code, error, measured = vector_codes.assign(points, history, bounds, stamps)
        away = vector_codes.distances(points, history[-1])
        assert (code == away.argmin(1)).all() and (error == away.min(1)).all()
        shares.append(measured / away.size)
        history.append(np.array([points[code == k].mean(0).astype(int) if (code == k).any() else history[-1][k] for k in range(64)]))
    assert shares[-1] < 0.7


def test_vectors_of_unequal_length_are_refused(spark):
    frame = spark.createDataFrame([(1, [1.0] * 4, 1), (2, [1.0] * 8, 1)], "vec_id bigint, embedding array<double>, label int")
    with pytest.raises(ValueError, match="4 to 8"):
        vector_codes.compress(frame)


def plain_runs(words):
    """Every stretch of each period by direct comparison, without those that have a smaller period too."""
    runs, count = [], len(words)
    for period in range(1, count // 4 + 1):
        start = 0
        while start + period < count:
            end = start
            while end + period < count and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def periodic_texts(count):
    draw = random.Random(3)
    for _ in range(count):
        letters = "abcdefghijkl"[:draw.choice([1, 2, 3, 12])]
        words = [draw.choice(letters) for _ in range(draw.randrange(120))]
        piece = [draw.choice(letters) for _ in range(draw.randrange(1, 20))]
        at = draw.randrange(len(words) + 1)
        words[at:at] = (piece * 12)[:draw.randrange(160)]
        yield words


def test_runs_equal_direct_comparison():
    for words in periodic_texts(600):
        assert word_runs.find_runs(words) == plain_runs(words)


def test_collapsed_texts_and_reports(spark):
    texts = [None, "", " \n", "one", "no no no no no no", "a b " * 9 + "c", "x\ty\n" * 5000 + "end"] + [draw_gap(w) for w in periodic_texts(80)]
    frame = documents(spark, texts + texts[:7])
    got = {r.doc_id: r for r in word_runs.word_runs(frame).collect()}
    reports = {r.doc_id: r for r in word_runs.run_report(frame).collect()}
    for i, text in enumerate(texts + texts[:7]):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 10000, 2)]
        drop = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in drop)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert tuple(reports[i])[1:6] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None)
        assert reports[i].runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
    assert word_runs.run_report(frame.limit(0)).count() == 0


def draw_gap(words):
    """Words with uneven white space between them."""
    return " " + "".join(w + [" ", "\n", " \t "][k % 3] for k, w in enumerate(words))
