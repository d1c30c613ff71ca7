"""Each corpus operator against a brute-force version, a round trip or held-out accuracy, on rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mailgraph.llm import language_model, license_scan, near_copies, packing, quality, token_store, top_k, toxicity
from mailgraph.llm import transducer, vector_links
from mailgraph.llm.components import connected_components
from mailgraph.session import new_scratch

FOLDER = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, length string"  # ``length`` clashes with a column that operators make
ODD = [None, "", " ", "\n\n a  b \t", "it's 'll <|endoftext|>", "é́ Ñandú 漢字 😀", "x" * 5000, "tie tie tie", "tie tie tie"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)


def invented(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return ODD + [invented(rng, rng.randrange(1, 900)) for _ in range(40)]


def test_token_store_round_trip(spark, texts):
    path = new_scratch(spark, "store")
    file = os.path.join(FOLDER, "word_bpe_49k.json")
    token_store.write_store(documents(spark, texts), path, file)
    rows = token_store.read_store(spark, path).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = new_scratch(spark, "store")
    token_store.write_store(documents(spark, []), empty, file)
    assert token_store.read_store(spark, empty).count() == 0


def test_grammar_reads_any_range():
    ids = np.array([1, 2, 1, 2, 3, 3, 3, 3, 3] * 300, "<u4")
    rules, symbols = token_store.compress(ids, 10)
    assert len(symbols) < len(ids) / 4
    shard = {
        "alphabet": 10, "rules": rules.astype("<u4").tobytes(), "width": 4, "symbols": symbols.astype("<u4").tobytes(),
        "lengths": token_store.expansion_lengths(rules, 10).astype("<u4").tobytes(),
    }
    for a, b in ((0, len(ids)), (0, 1), (7, 95), (len(ids) - 1, len(ids))):
        assert (token_store.read_range(shard, a, b) == ids[a:b]).all()


def test_packing_places_every_id_once(spark, texts):
    file = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = packing.pack(documents(spark, texts), file, longest=64).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    joined = {i: b"" for i in range(len(texts))}
    for r in rows:
        assert r.start * 4 == len(joined[r.doc_id]) and r.length == len(r.ids) // 4 <= 64
        assert r.length & (r.length - 1) == 0 and r.offset == 0
        joined[r.doc_id] += bytes(r.ids)
    for i, text in enumerate(texts):
        assert np.frombuffer(joined[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_transducer_equals_reference_encoding(spark, texts):
    ranks = transducer.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=transducer.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = transducer.BytePairTransducer(ranks)
    rng = random.Random(2)
    strings = [t or "" for t in texts] + ["".join(rng.choices(a, k=30)) for a in ("ab", "aeinrst ", " \n\t\x85a.", "éñ😀漢") for _ in range(200)]
    for text in strings:
        ids = own.encode(text)
        assert ids.tolist() == known.encode_ordinary(text)
        assert "".join(own.decode(ids, at_once=1)) == text
    assert transducer.round_trip(documents(spark, texts), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == len(texts)


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("node_rows", [4096, 8])
def test_near_copies_equal_all_pairs(spark, node_rows):
    rng = random.Random(8)
    texts = [*ODD]
    for _ in range(6):
        words = invented(rng, 150, 5000).split()
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 5):
            copy = list(words)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = "edited"
            texts.append(" ".join(copy))
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_copies.near_copies(documents(spark, texts), node_rows=node_rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_copies.near_copies(documents(spark, [])).count() == 0


def test_training_data_keeps_one_of_looser_copies(spark):
    words = invented(random.Random(3), 204, 5000).split()
    copy = list(words)
    for at in (20, 60, 100, 140):  # each edit changes 5 of 200 shingles: a similarity of 180 / 220
        copy[at] = "edited"
    docs = documents(spark, [" ".join(words), " ".join(copy), invented(random.Random(4), 204, 5000)])
    assert {r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()} == {0, 2}
    assert near_copies.keep_one_of_each(docs, percent=85).count() == 3


def test_components_of_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 51), (None, 3)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    rows = [(i, (base[i % 30] + rng.normal(size=16) * rng.choice([0, 0.2, 0.4])).tolist(), int(i % 2)) for i in range(300)]
    odd = [None, [0.0] * 16, [None] * 16, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0], []]
    return rows + [(300 + i, v, 1) for i, v in enumerate(odd)] + [(350, rows[0][1], None), (351, rows[0][1], 0)]


VECTORS = "vec_id long, embedding array<double>, label int"


def test_vector_links_equal_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE_ROWS", 20)
    found = {r.vec_id: r for r in vector_links.vector_links(spark.createDataFrame(vectors, VECTORS)).collect()}
    usable = [(i, np.array(v), y) for i, v, y in vectors if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v) and y is not None]
    links = {i: {j for j, w, z in usable if j != i and z == y and v @ w / math.sqrt(v @ v) / math.sqrt(w @ w) >= 0.93} for i, v, y in usable}
    assert sum(map(len, links.values())) > 200
    for i, *_ in vectors:
        reached, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(links.get(i, ())), min(reached), min(reached) == i)


def test_top_k_equals_full_ranking(spark, vectors, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 50)
    rows = top_k.top_k(spark.createDataFrame(vectors, VECTORS), F.col("vec_id") % 50 == 0).collect()
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in vectors if v and None not in v and np.isfinite(v).all()]
    want = set()
    for i, q in usable:
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in usable if j != i and len(v) == len(q))
            want |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:5])}
    assert {tuple(r) for r in rows} == want


def test_search_answers_with_each_repeated_row(spark):
    rows = [(0, [1.0, 0.5], 1), (0, [1.0, 0.5], 1), (3, [2.0, 1.0], 1), (3, [2.0, 1.0], 1), (4, [1.0, 0.0], 1)]
    found = top_k.top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0, k=2).collect()
    assert {tuple(r) for r in found} == {(0, 1, 3, 163840), (0, 2, 3, 163840)}
    assert top_k.top_k(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0).count() == 0
    with pytest.raises(Exception, match="beyond"):
        top_k.top_k(spark.createDataFrame([(0, [1e9], 1)], VECTORS), F.col("vec_id") == 0).count()


def test_search_sends_no_vectors_through_the_driver(spark, vectors, capsys):
    top_k.top_k(spark.createDataFrame(vectors, VECTORS), F.col("vec_id") % 50 == 0).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_search_resolves_only_what_can_reach_the_cutoff():
    rng = np.random.default_rng(4)
    rows = np.floor(rng.normal(0, 256, (2000, 64)))
    queries = rows[:20] + np.floor(rng.normal(0, 20, (20, 64)))
    scores = (queries @ rows.T).astype(np.int64)
    cutoff = scores.max(1)  # each query has one close row
    own = np.zeros(scores.shape, bool)
    q, r, known, done = top_k.still_open(queries, rows, own, cutoff)
    assert done < 64 and len(q) < scores.size / 16
    assert set(zip(*np.nonzero(scores >= cutoff[:, None]))) <= set(zip(q, r))
    assert (known == (queries[q, :done] * rows[r, :done]).sum(1)).all()


def test_language_model(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(f"{kind}{rng.randrange(60)}" for _ in range(80)) for kind in "ab" * 60]
    held_out = F.col("doc_id") % 5 == 0
    rows = language_model.score_texts(documents(spark, texts), held_out).collect()
    tokens = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [b""] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 5 for w in own)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    unseen = [r for r in rows if r.held_out and r.doc_id >= len(ODD)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 10 * len(unseen)


def test_rare_words_tell_the_state(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 20)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 3000)
    rng = random.Random(5)  # ten frequent words of each kind, then many rare ones that occur with them only
    texts = [" ".join(f"{kind}{rng.randrange(10) if rng.random() < 0.5 else rng.randrange(10, 200)}" for _ in range(80)) for kind in "ab" * 100]
    texts += [" ".join(f"{kind}{rng.randrange(10, 200)}" for _ in range(80)) for kind in "ab" * 10]
    rows = language_model.score_texts(documents(spark, texts), F.col("doc_id") >= 200).where("held_out").collect()
    assert len(rows) == 20
    assert sum(r.score - r.base_score for r in rows) > 10 * len(rows)


def test_blocks_share_what_states_emit(spark, monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(f"{kind}{int(rng.paretovariate(0.5)) % 900}" for _ in range(60)) for kind in "ab" * 60]
    scores = []
    for block_tokens in (500, 1_000_000):
        monkeypatch.setattr(language_model, "FREQUENT", 30)
        monkeypatch.setattr(language_model, "BLOCK_TOKENS", block_tokens)
        rows = language_model.score_texts(documents(spark, texts).coalesce(1), F.col("doc_id") % 7 == 2).collect()
        scores.append([r.score for r in sorted(rows, key=lambda r: r.doc_id)])
    assert scores[0] == pytest.approx(scores[1], rel=1e-3)


def test_baum_welch_counts_sum_all_paths():
    rng = np.random.default_rng(1)
    model = language_model.HiddenMarkov(np.array([0.3, 0.7]), rng.dirichlet(np.ones(2), 2), rng.uniform(0.5, 2, (4, 2)))
    texts = [np.array([0, 3, 1, 3]), np.array([2]), np.array([1, 1])]
    starts, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for text in texts:
        paths = list(np.ndindex(*[2] * len(text)))
        chances = np.array([
            model.start[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])]) * np.prod([model.shift[w, s] for w, s in zip(text, p)])
            for p in paths
        ])
        for path, chance in zip(paths, chances / chances.sum()):
            starts[path[0]] += chance
            for a, b in zip(path, path[1:]):
                moves[a, b] += chance
            for w, s in zip(text, path):
                emitted[w, s] += chance
    for found, wanted in zip(language_model.expected_counts(model, texts), (starts, moves, emitted)):
        assert found == pytest.approx(wanted)


def test_forward_recursion_sums_all_paths():
    rng = np.random.default_rng(0)
    move = rng.dirichlet(np.ones(2), 2)
    model = language_model.HiddenMarkov(np.array([0.3, 0.7]), move, rng.uniform(0.5, 2, (4, 2)))
    text = np.array([0, 3, 1, 2])
    paths = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        chance = model.start[path[0]] * model.shift[text[0], path[0]]
        for t in range(1, 4):
            chance *= move[path[t - 1], path[t]] * model.shift[text[t], path[t]]
        paths += chance
    assert language_model.log_shift(model, [text, text[:0]]) == pytest.approx([math.log(paths), 0])


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(6)  # made-up texts: bad ones stutter, toxic ones hold made-up insults, partly disguised
    texts, labels = list(ODD[:-2]), []
    for i in range(len(texts), 400):
        words = invented(rng, 60).split()
        bad, toxic = i % 4 == 0, i % 4 == 1
        if bad:
            words = [w for w in words[:20] for _ in range(3)]
        if toxic:
            for insult in ("grumbolt", "gruмb0lt", "snarfle"):
                words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
        labels.append((i, int(not bad), int(toxic)))
    docs, marks = documents(spark, texts), spark.createDataFrame(labels + [(3, None, None)], "doc_id long, quality int, toxic int")
    good = quality.quality_score(F.col("text"), quality.train_quality(docs, marks))
    bad = toxicity.toxicity_score(F.col("text"), toxicity.train_toxicity(docs, marks))
    rows = {r.doc_id: r for r in docs.select("doc_id", good.alias("good"), bad.alias("bad")).collect()}
    assert all(0 <= r.good <= 1 and 0 <= r.bad <= 1 for r in rows.values())
    unseen = [m for m in labels if zlib.crc32(str(m[0]).encode()) % 5 == 0]
    assert sum((rows[i].good >= 0.3) == q for i, q, _ in unseen) >= 0.95 * len(unseen)
    assert sum((rows[i].bad >= 0.5) == t for i, _, t in unseen) >= 0.95 * len(unseen)
    none = marks.limit(0)
    assert quality.keep_good(docs, none).count() == len(texts)
    assert quality.keep_good(docs, marks).columns == docs.columns


def test_toxicity_learns_from_few_toxic_documents(spark):
    rng = random.Random(7)  # made-up texts; "grumbolt" is a made-up insult
    harmless = [invented(rng, 40, 5000) for _ in range(60)]
    toxic = [f"{invented(rng, 20, 5000)} {'grumbolt' if i < 4 else ''} {invented(rng, 20, 5000)}" for i in range(10)]
    labels = [0] * len(harmless) + [1] * len(toxic)
    unseen = documents(spark, [invented(rng, 40, 5000), f"{invented(rng, 20, 5000)} grumbolt {invented(rng, 20, 5000)}"])

    def scores(texts):
        score = toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(texts, labels))
        return [r.score for r in unseen.orderBy("doc_id").select(score.alias("score")).collect()]

    clean, insulting = scores(harmless + toxic)
    assert clean < 0.5 <= insulting
    nothing_shared = [" ".join(chr(97 + i // 26) * 3 + chr(97 + i % 26) * 3 for _ in range(9)) for i in range(len(labels))]
    assert scores(nothing_shared) == pytest.approx([11 / 72] * 2)


def test_license_scan(spark):
    filler = invented(random.Random(9), 300)
    texts = [*ODD, filler, f"{filler} Released under the MIT License. {filler}", f"licensed under the apache license version 2.0\n{filler}"]
    rows = license_scan.scan_licenses(documents(spark, texts)).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(len(ODD) + 1, "MIT"), (len(ODD) + 2, "Apache-2.0")}


def test_everyday_license_notices():
    finder = license_scan.NoticeFinder(license_scan.NOTICES, 0.8, license_scan.SHORT_NOTICES)
    wanted = {
        "// SPDX-License-Identifier: MIT": "MIT", "It is licensed under the MIT License": "MIT", "MIT License\n\nCopyright (c) 2020": "MIT",
        "This tool is licensed under GPLv3.": "GPL-3.0", "BSD 3-Clause License": "BSD-3-Clause", "Apache 2.0 license": "Apache-2.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA-4.0", "free under the GNU LGPL v2.1 or later": "LGPL-2.1",
    }
    # Made-up texts without a notice; the last two hold one only when read as a single text.
    clean = ["she studied at MIT and has a license to teach", "apache 2", None, "", "we are under the", "MIT License"]
    texts = [*wanted, *clean]
    assert [(texts[i], name) for i, name, *_ in finder.find(texts)] == list(wanted.items())
    assert finder.find([]) == []
    place = finder.find(["a b c licensed under GPLv3"])
    assert [(word, share) for *_, word, share in place] == [(3, 1.0)]


def test_license_variants_are_told_apart():
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution. "
    )
    gnu = "it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License"
    texts = {
        "BSD-2-Clause": bsd + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS",
        "BSD-3-Clause": bsd + "3. Neither the name of the copyright holder nor the names of its contributors may be used",
        "BSD-2-Clause OR BSD-3-Clause": bsd[:150],
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "GPL-3.0": gnu.format("General", 3),
        "LGPL-2.1": gnu.format("Lesser General", 2.1),
        "LGPL-3.0": gnu.format("Lesser General", 3),
        "AGPL-3.0": gnu.format("Affero General", 3),
        "CC-BY-SA-4.0": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    finder = license_scan.NoticeFinder(license_scan.NOTICES, 0.8)
    found = finder.find([f"some words before {t} and some behind" for t in texts.values()])
    assert [(text, name) for text, name, *_ in found] == list(enumerate(texts))
