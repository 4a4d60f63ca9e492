"""Operators on documents against brute-force versions, over small made-up texts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tarnlake.llm import mixing, pieces, quality, secrets, simhash, toxicity, trees

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, n_chars int, row string"
LINE = "one two three four five six seven eight nine ten"
#: Made-up texts: null, empty, blank, very short, repeated, very long, and with odd white space.
TEXTS = [None, "", " \n\t ", "word", "Ünï cödé   x", f"{LINE}\n{LINE}\n\n{LINE}", "a b\n a b\na b", "x " * 3000,
         "#$% <tag> | & *", "long" * 5000, f"{LINE} {LINE}"]


def documents(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], 7, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def labels(spark, name, values):
    return spark.createDataFrame(list(enumerate(values)), f"doc_id bigint, {name} int")


def counts_of(text):
    words, seen, copies = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(covered)


def test_quality_counts_equal_a_plain_count(spark):
    forest = quality.train_on(documents(spark, TEXTS), labels(spark, "quality", [1] * len(TEXTS)))
    got = {r.doc_id: r for r in quality.judge(documents(spark, TEXTS), forest).collect()}
    for i, text in enumerate(TEXTS):
        expected = counts_of(text)
        assert tuple(got[i][1:6]) == expected
        assert got[i].base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (got[i].base_failed and got[i].kept)
    assert quality.judge(documents(spark, TEXTS).limit(0), forest).count() == 0


def test_trees_learn_and_keep_their_direction():
    draw = np.random.default_rng(5)
    rows = draw.random((3000, 3))
    target = ((rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + draw.normal(0, 0.1, 3000)) > 0.6).astype(float)
    forest = trees.train(rows[:2000], target[:2000], np.array([1, 0, -1]))
    assert ((forest.score(rows[2000:]) > 0.5) == target[2000:]).mean() > 0.9
    line = np.repeat(rows[:50], 20, 0)
    for feature, sign in ((0, 1), (2, -1)):
        line_ = line.copy()
        line_[:, feature] = np.tile(np.linspace(0, 1, 20), 50)
        steps = np.diff(forest.score(line_).reshape(50, 20), axis=1)
        assert (sign * steps >= -1e-12).all()


def simhash_of(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_all_pairs(spark):
    draw = random.Random(4)
    base = [draw.choice("abcdefgh") * draw.randint(1, 4) for _ in range(400)]
    near = []
    for _ in range(60):
        copy = list(base)
        copy[draw.randrange(400)] = "changed"
        near.append(" ".join(copy))
    texts = TEXTS + near + near[:5] + [" ".join(base).upper()]
    frame = documents(spark, texts)
    got = simhash.group_near_copies(frame).collect()
    prints = [simhash_of(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    kept = simhash.keep_one_of_each(frame.union(frame))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_one_of_each_group_stays_without_or_with_shared_ids(spark):
    texts = ["a first text about bees and what they do all day", "quite another one on ships that cross the sea", "nothing in common with the rest of them here"]
    rows = [(None, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (None, None), (None, "")]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id bigint, text string, key int, c0 int")
    kept = simhash.keep_one_of_each(frame)
    assert kept.columns == frame.columns
    got = [(r.doc_id, r.text or "") for r in kept.collect()]
    assert sorted(got, key=str) == sorted([(7, texts[0]), (None, texts[1]), (7, texts[2]), (None, "")], key=str)
    assert simhash.keep_one_of_each(frame.limit(0)).count() == 0


def test_crowded_buckets_link_like_small_ones():
    draw = np.random.default_rng(2)
    flips = np.uint64(1) << draw.integers(0, 64, (3000, 6)).astype(np.uint64)
    crowd = np.unique(np.bitwise_xor.reduce(np.where(draw.random((3000, 6)) < 0.4, flips, 0), 1).astype(np.uint64))
    near = np.bitwise_count(crowd[:, None] ^ crowd[None, :]) <= 3
    for start in range(5):
        passed = simhash.linked(crowd[:, None], crowd[None, :], np.int64(start))
        assert not (passed & ~near).any()
        near_left = passed if start == 0 else near_left | passed
    assert (near_left == near).all()


def test_secrets_are_found_counted_and_hidden(spark):
    # Made-up credentials, for this test only.
    draw = random.Random(9)
    key = "".join(draw.choice(secrets.ENCODINGS[3][:62]) for _ in range(44))
    texts = [None, "", f'é api_key = "{"ab12" * 5}" and more', "AKIA" + "Q7" * 9, "x " + "0f" * 14, "password: short", f"see {key} here",
             "THEINTERNATIONALIZATION of someVeryLongNameForThings", "4556" * 4]
    got = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert [(got[i].n_assign, got[i].n_access, got[i].n_hex, got[i].n_random) for i in range(len(texts))] == [
        (0, 0, 0, 0), (0, 0, 0, 0), (1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert got[2].spans == "assign:2:33" and got[2].base_sha256 == hashlib.sha256(b"assign:2:33").hexdigest()
    hidden = {r.doc_id: r for r in secrets.redact(documents(spark, texts)).collect()}
    assert hidden[6].text == "see [secret] here" and hidden[6].n_chars == 17
    assert hidden[2].text == 'é [secret]" and more' and hidden[7].text == texts[7] and hidden[7].n_chars == 7
    assert len(hidden) == len(texts)


def test_random_tokens_inside_known_secrets_are_not_found_again():
    draw = random.Random(9)
    # Made-up credentials for the test.
    tokens = ["".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40)) for _ in range(300)]
    text = " ".join(f"token={t}" if i % 2 else t for i, t in enumerate(tokens))
    known = secrets.known_secrets(text)
    found = [text[a:b] for a, b, _ in secrets.random_tokens(text, known)]
    assert len(known) == 150 and set(found) <= set(tokens[::2]) and len(found) > 130


def test_random_secrets_are_found_beside_names_and_paths(spark):
    # Made-up credentials for the test.
    draw = random.Random(12)
    plain, mixed = secrets.ENCODINGS[3][:62], secrets.ENCODINGS[3]
    keys = ["".join(draw.choices(plain, k=40)) for _ in range(5)] + ["".join(draw.choices(mixed, k=43)) + "="]
    forms = ["AWS_SECRET_ACCESS_KEY={}", "?sig={}&x=1", "/srv/my-files/some_folder/{}/index", "see a_long-name/{}.", "user-name={} and more", "SIGNING_KEY={}\n"]
    texts = [form.format(key) for form, key in zip(forms, keys, strict=True)] + ["/srv/my-files/some_folder/of-other/things=and_more-names/here"]
    hidden = {r.doc_id: r.text for r in secrets.redact(documents(spark, texts)).collect()}
    assert [hidden[i] for i in range(len(texts))] == [form.format("[secret]") for form in forms] + texts[-1:]
    short = "".join(draw.choices(plain, k=14)) + "=="
    assert [(a, b) for a, b, _ in secrets.random_tokens(f"see {short} here", [])] == [(4, 20)]


def test_mix_meets_its_targets_and_reruns_agree(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(0, 30), source, 1, "r") for i, source in enumerate(["a"] * 2000 + ["b"] * 500 + [None] * 40)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_report(frame).collect()
    assert got and len(got) == len(rows)
    sizes, targets, taken = Counter(), {}, Counter()
    for r in got:
        source = rows[r.doc_id][2]
        sizes[source] += r.size
        targets[source] = r.target
        taken[source] += r.taken
        assert r.size == rows[r.doc_id][1].count("w") and r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    total = sum(sizes.values())
    full = {s: 3 * sizes[s] for s in (None, "b") if 3 * sizes[s] < total}
    rest = total - sum(full.values())
    assert targets == pytest.approx({**full, "a": rest} if len(full) == 2 else {None: full[None], "a": (total - full[None]) / 3, "b": (total - full[None]) * 2 / 3})
    assert all(abs(taken[s] - targets[s]) <= 30 for s in targets)
    assert sorted(got) == sorted(mixing.mix_report(frame.repartition(7)).collect())
    mixed = mixing.mix(frame)
    assert mixed.columns == frame.columns
    assert mixed.groupBy("source").agg(F.sum(mixing.words_in(F.col("text"))).alias("n")).where("source = 'a'").first().n == taken["a"]
    assert mixing.mix_report(frame.limit(0)).count() == 0


def test_long_documents_are_likelier_to_be_taken(spark):
    # Source b is small, so a fills most of the mix but not all of it.
    rows = [(i, "w " * (5 if i % 2 else 50), "a", 1, "r") for i in range(3000)] + [(9000 + i, "w " * 20, "b", 1, "r") for i in range(600)]
    taken = {r.doc_id: r.taken > 0 for r in mixing.mix_report(spark.createDataFrame(rows, SCHEMA)).where("doc_id < 3000").collect()}
    long, short = (np.mean([taken[i] for i in range(start, 3000, 2)]) for start in (0, 1))
    assert 0 < short < 0.5 < long < 1
    # Pareto order: random odds over inclusion odds, cut where the target is met.
    drawn = {r.doc_id: r.u for r in spark.range(3000).select(F.col("id").alias("doc_id"), mixing.draw(F.col("id")).alias("u")).collect()}
    rank = {i: u / (1 - u) / (5 if i % 2 else 50) for i, u in drawn.items()}
    assert max(rank[i] for i in rank if taken[i]) <= min(rank[i] for i in rank if not taken[i])


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def likeliest(text, words):
    """Ids of the best path over all pieces of the vocabulary, found by trying every piece at every place."""
    best = [(0.0, [])]
    for end in range(1, len(text) + 1):
        ways = [(best[s][0] + words.scores[text[s:end]], end - s, [*best[s][1], words.ids[text[s:end]]])
                for s in range(max(0, end - words.longest), end) if text[s:end] in words.ids]
        if not ways:
            ways = [(best[-1][0] + words.byte_score, 1, [*best[-1][1], *(words.bytes_[b] for b in text[end - 1].encode())])]
        top = max(ways, key=lambda w: w[:2])
        best.append((top[0], top[2]))
    return best[-1][1]


def test_piece_search_finds_the_best_path(vocabulary):
    words = pieces.Vocabulary.load(vocabulary)
    stretches, draw = pieces.Stretches(words), random.Random(8)
    for _ in range(40):
        text = "".join(draw.choice(["the", "ing", "a", "x", "ß", "漢", "er", "qu", "aaaa"]) for _ in range(draw.randint(1, 90)))
        assert pieces.search(text, words) == likeliest(text, words)
    for _ in range(60):
        text = "".join(draw.choice(["the", "if", "x", "漢", "\n", " ", " ", " " * 7, " " * 40]) for _ in range(draw.randint(1, 30)))
        assert pieces.encode(text, stretches) == likeliest("▁" + text.replace(" ", "▁"), words)
    assert len(pieces.encode("x\n" + " " * 16 + "x", stretches)) == 4


def test_piece_ids_spell_every_text(spark, vocabulary):
    import sentencepiece

    texts = [*TEXTS, "a▁b ▁", "\r\n\n x", "漢字 😀", "  two  spaces ", " ", "   ", "a  ▁▁  \n   b", "▁  x"]
    got = {r.doc_id: r for r in pieces.encode_documents(documents(spark, texts), vocabulary).collect()}
    assert all(got[i].exact and got[i].n_ids == len(got[i].ids) for i in range(len(texts)))
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    assert [model.decode(got[i].ids) for i in range(len(texts))] == [t or "" for t in texts]


def test_toxicity_on_held_out_texts_and_gaps(spark):
    # Made-up sentences in which one invented insult marks the toxic ones.
    draw = random.Random(3)
    plain = ["river", "stone", "market", "window", "garden", "letter", "winter", "bridge", "candle", "forest"]

    def text(toxic, insult="grobnik"):
        words = [draw.choice(plain) for _ in range(60)]
        if toxic:
            words[draw.randrange(60)] = insult
        return " ".join(words) + "."

    marks = [i % 2 for i in range(300)]
    machine = toxicity.train_on(documents(spark, [text(m) for m in marks]), labels(spark, "toxic", marks))
    fresh = [text(m) for m in marks] + [text(1, "grob-nik"), text(1, "grxobnik"), None, ""]
    got = {r.doc_id: r for r in toxicity.score(documents(spark, fresh), machine).collect()}
    assert [got[i].predicted for i in range(len(fresh))] == [*marks, 1, 1, 0, 0]
    kept = toxicity.keep_clean(documents(spark, fresh), machine)
    assert kept.count() == 152 and kept.columns == documents(spark, []).columns
    one = toxicity.train_on(documents(spark, fresh), labels(spark, "toxic", [0] * 9))
    assert toxicity.score(documents(spark, fresh), one).agg(F.max("predicted")).first()[0] == 0
