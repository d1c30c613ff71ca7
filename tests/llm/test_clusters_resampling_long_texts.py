"""Centroid clustering, resampling towards a target and encoding in parts, each against a brute-force version."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailgraph.llm import centroids, resampling, tree_bpe
from mailgraph.llm.word_ids import word_ids

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, n_words string"  # ``n_words`` clashes with a column that operators make
ODD = [None, "", " ", "\n\n a  b \t", "it's 'll <|endoftext|>", "é Ñandú 漢字 😀", "x" * 500, "tie tie tie", "tie tie tie"]


def invented(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


VECTORS = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(vectors, k, rounds, dims, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors if v and len(v) == dims and None not in v and np.isfinite(v).all()]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    middles = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middles))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        middles = [[sum(c) // len(groups[n]) for c in zip(*groups[n])] if n in groups else old for n, old in enumerate(middles)]
    found = [(i, *nearest(v)) for i, v in kept]
    spent = Counter()
    for _, distance, n in found:
        spent[n] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middles]
    return [(i, n, distance, spent[n], sum(spent.values()), digests[n]) for i, distance, n in found]


@pytest.mark.parametrize(("scale", "k"), [(256, 12), (1 << 23, 5), (1, 1)])
def test_clusters_equal_full_scans(spark, scale, k):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(12, 6))
    vectors = [(i, (middles[i % 12] + 0.3 * rng.normal(size=6)).tolist()) for i in range(600)]
    vectors += [(5, vectors[5][1]), (5, vectors[5][1]), (None, vectors[6][1]), (700, [0.0] * 6), (701, [0.5] * 6)]
    vectors += [(800 + i, v) for i, v in enumerate([None, [], [1.0], [None] * 6, [math.nan] * 6, [math.inf] * 6])]
    rows = spark.createDataFrame([(*v, "x") for v in vectors], VECTORS).repartition(3)
    found = centroids.cluster_vectors(rows, clusters=k, rounds=5, dims=6, scale=scale).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_clusters(vectors, k, 5, 6, scale)))


def test_clusters_of_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [3.0, 4.0], "x")], VECTORS)
    assert {r.distance for r in centroids.cluster_vectors(rows, dims=2).collect()} == {0}
    assert centroids.cluster_vectors(rows.limit(0), dims=2).count() == 0
    with pytest.raises(ValueError, match="components"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e30, 2.0], "x")], VECTORS), dims=2)


def test_moved_centroids_come_no_nearer_than_geometry_says():
    rng = np.random.default_rng(5)
    before = rng.integers(-500, 500, (8, 4))
    after = before + rng.integers(-60, 60, (8, 4))
    after[3] = before[3]
    radius = rng.uniform(1, 300, 8)
    most = centroids.approach(before, after, radius)
    drift = np.linalg.norm(after - before, axis=1)
    for own in range(8):
        inside = rng.normal(size=(4000, 4))
        inside = before[own] + inside / np.linalg.norm(inside, axis=1)[:, None] * radius[own] * rng.uniform(0, 1, (4000, 1)) ** 0.25
        gained = [np.linalg.norm(inside - before[j], axis=1) - np.linalg.norm(inside - after[j], axis=1) for j in range(8) if j != own]
        assert np.max(gained) <= most[own] <= np.delete(drift, own).max() + 1e-3
    small = centroids.approach(before, after, np.full(8, 1.0))
    assert small.mean() < 0.8 * np.mean([np.delete(drift, own).max() for own in range(8)])


def test_sure_vectors_are_not_scanned_again():
    rng = np.random.default_rng(6)
    middles = rng.integers(-2000, 2000, (10, 8))
    vectors = np.repeat(middles, 100, 0) + rng.integers(-200, 200, (1000, 8))
    own, distance, lower, scanned = centroids.Step(middles).settle(vectors, None, None)
    assert len(scanned) == 1000
    moved = middles + rng.integers(-40, 40, middles.shape)
    radius = np.array([np.sqrt(distance[own == c].max()) for c in range(10)])
    *_, scanned = centroids.Step(moved, centroids.approach(middles, moved, radius)).settle(vectors, own, lower)
    assert len(scanned) < 100


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 100 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_resampling_equals_text_by_text(spark):
    rng = random.Random(1)
    texts = ODD + [invented(rng, rng.randrange(1, 60), 30) + rng.choice(["", ". Ü-bung", " A1b!"]) for _ in range(300)]
    target = [invented(rng, 50, 8), None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(20, texts[20], "x")], DOCS).repartition(4)
    rows = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=100).collect()
    texts_by_row = [*enumerate(texts), (20, texts[20])]
    source = Counter(b for _, t in texts_by_row for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    n, m = sum(source.values()) + 100, sum(wanted.values()) + 100
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((source[b] + 1) * m))) for b in range(100)]
    want, eligible = [], []
    for i, text in texts_by_row:
        words, own = features(text)
        weight = sum(gain[b] for b in own) // max(1, len(own))
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((i, len(own), weight, score))
        if len(words) >= 20:
            eligible.append((-score, i))
    assert sorted(tuple(r)[:4] for r in rows) == sorted(want)
    drawn = sorted(eligible)[: len(eligible) // 4]
    assert len(drawn) > 20
    assert sorted((r.rank, -r.score, r.doc_id) for r in rows if r.rank) == [(n + 1, *d) for n, d in enumerate(drawn)]


def test_resampling_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert resampling.resample(none, none).count() == 0
    some = spark.createDataFrame([(None, "a b", "x"), (1, None, "x")], DOCS)
    assert [(r.doc_id, r.weight, r.rank) for r in resampling.resample(some, none).orderBy("doc_id").collect()][1][1:] == (0, None)


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_word_runs_cross_stretches_but_not_documents(stretch):
    texts = [b"a b c d", None, b"", b"e", b" F g-h ", b"long" * 20]
    found = Counter()
    for document, bucket, _ in resampling.word_runs(texts, 3, 1 << 32, stretch):
        found.update(zip(document.tolist(), bucket.tolist()))
    want = Counter()
    for i, text in enumerate(texts):
        words = re.findall(rb"\w+", (text or b"").lower())
        want.update((i, zlib.crc32(b" ".join(words[a : a + n]))) for n in (1, 2, 3) for a in range(len(words) - n + 1))
    assert found == want


def test_encoding_in_parts_equals_whole_texts(spark):
    rng = random.Random(2)
    alphabets = ["ab", "aeinrst ", " \n\t'sRLL.", "éñ😀漢é", "a1'", "abcdefghij"]
    texts = ODD + [invented(rng, rng.randrange(1, 100)) for _ in range(20)]
    texts += ["".join(rng.choices(a, k=rng.randrange(1, 200))) for a in alphabets for _ in range(15)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a null id " * 9, "x")], DOCS)
    known = Tokenizer.from_file(WORD_BPE)
    known.encode_special_tokens = True
    for part_chars in (7, 64, tree_bpe.PART_CHARS):
        rows = tree_bpe.decode(tree_bpe.encode(docs, WORD_BPE, part_chars), WORD_BPE).collect()
        assert sorted(map(str, tree_bpe.encode(docs, WORD_BPE, part_chars, decoded=True).collect())) == sorted(map(str, rows))
        assert len(rows) == len(texts) + 1
        for r in rows:
            ids = known.encode("a null id " * 9 if r.doc_id is None else texts[r.doc_id] or "", add_special_tokens=False).ids
            assert r.ids == ids
            assert r.text == known.decode(ids, skip_special_tokens=False)
    assert tree_bpe.decode(tree_bpe.encode(docs.where(F.lit(False)), WORD_BPE), WORD_BPE).count() == 0


def test_windows_grow_until_both_sides_agree():
    encoder = word_ids(WORD_BPE, blank_leads=False)
    for text in ("un" * 40 + "breakable " + "parts", "a" * 300, "one two three"):
        for cut in range(len(text) + 1):
            left, right = (np.frombuffer(encoder.encode(t), "<i4") for t in (text[:cut], text[cut:]))
            assert tree_bpe.join_parts(text, cut, left, right, encoder, window=1).tobytes() == encoder.encode(text)
