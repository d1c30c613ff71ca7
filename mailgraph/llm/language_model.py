"""A hidden Markov language model trained by Baum-Welch over all training texts.

Words have smoothed base probabilities from corpus-wide counts. Hidden states
shift the probability of every word of the training texts. Texts lie in blocks
with a word list each. What the states emit of the most frequent words, a fixed
number, travels with the tasks; of words that one block alone holds it stays
with that block; of all others it is a table keyed by word, which every round joins to the
lists. So no task and no driver holds the whole vocabulary. A text's
probability is its base probability times the forward recursion over the shifts.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.llm.shingles import words
from mailgraph.session import materialize, new_scratch, remove_own_folder

STATES = 8
STATE_NAMES = [f"s{s}" for s in range(STATES)]
FREQUENT = 65_535
LONGEST_FREQUENT_WORD = 64
STARTS_ID, KEPT_ID = -1 - STATES, -2 - STATES  # ids of the rows of starts and of what the blocks' own words take
FIRST_FREQUENT_ID = KEPT_ID - 1
END = b" end"  # no word has a blank
COUNTER_WORDS = 400_000
SEGMENT, SEGMENTS_AT_ONCE = 512, 1000
BLOCK_TOKENS = 2_000_000
PRIOR = 200.0
FIRST_TEXTS, FIRST_SEGMENTS, FIRST_ROUNDS, ROUNDS = 1000, 2000, 25, 3


@dataclass
class HiddenMarkov:
    """``start`` (K), ``move`` (K x K), and ``shift`` (groups x K): a group's probability in a state over its base."""

    start: np.ndarray
    move: np.ndarray
    shift: np.ndarray


def log_shift(model: HiddenMarkov, texts: list[np.ndarray]) -> np.ndarray:
    """The natural logarithm of each text's likelihood over its base probability, by the scaled forward recursion."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    total = np.zeros(len(texts))
    if not lengths.sum():
        return total
    flat = np.concatenate([texts[i] for i in order])
    first = np.cumsum(lengths) - lengths
    still = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # texts longer than t
    state = None
    for t, n in enumerate(still.tolist()):
        state = (np.tile(model.start, (n, 1)) if state is None else state[:n] @ model.move) * model.shift[flat[first[:n] + t]]
        scale = state.sum(1)
        total[:n] += np.log(scale)
        state /= scale[:, None]
    out = np.empty(len(texts))
    out[order] = total
    return out


def expected_counts(model: HiddenMarkov, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, moves and (group, state) over segments of up to ``SEGMENT`` words of the texts."""
    groups, k = model.shift.shape
    starts, moves, emitted = np.zeros(k), np.zeros((k, k)), np.zeros((groups, k))
    parts = sorted((t[a : a + SEGMENT] for t in texts for a in range(0, len(t), SEGMENT)), key=len, reverse=True)
    for at in range(0, len(parts), SEGMENTS_AT_ONCE):
        own = parts[at : at + SEGMENTS_AT_ONCE]
        lengths = np.array([len(p) for p in own])
        tokens = np.zeros((lengths[0], len(own)), np.int64)
        for i, p in enumerate(own):
            tokens[: len(p), i] = p
        still = np.searchsorted(-lengths, -np.arange(lengths[0]), "left").tolist()
        ahead = np.zeros((*tokens.shape, k))
        for t, n in enumerate(still):
            state = (np.tile(model.start, (n, 1)) if not t else ahead[t - 1, :n] @ model.move) * model.shift[tokens[t, :n]]
            ahead[t, :n] = state / state.sum(1, keepdims=True)
        behind = np.ones((len(own), k))
        for t in range(len(still) - 1, -1, -1):
            n = still[t]
            here = ahead[t, :n] * behind[:n]
            here /= here.sum(1, keepdims=True)
            if t:
                seen = behind[:n] * model.shift[tokens[t, :n]]
                before = ahead[t - 1, :n]
                reach = before @ model.move
                moves += model.move * (before.T @ (seen / (reach * seen).sum(1, keepdims=True)))
                back = seen @ model.move.T
                behind[:n] = back / back.sum(1, keepdims=True)
            else:
                starts += here.sum(0)
            ahead[t, :n] = here
        used = np.arange(len(still))[:, None] < lengths
        for s in range(k):
            emitted[:, s] += np.bincount(tokens[used], ahead[..., s][used], groups)
    return starts, moves, emitted


def updated(counts: tuple[np.ndarray, np.ndarray, np.ndarray], base: np.ndarray) -> HiddenMarkov:
    """The model of the next round; each state's word counts are smoothed towards the base probabilities."""
    starts, moves, emitted = counts
    chance = (emitted + PRIOR * base[:, None]) / (emitted.sum(0) + PRIOR)
    moves = moves + 0.1
    return HiddenMarkov((starts + 1) / (starts + 1).sum(), moves / moves.sum(1, keepdims=True), chance / base[:, None])


def first_model(texts: list[np.ndarray], base: np.ndarray, seed: int = 3) -> HiddenMarkov:
    """Rounds over a small sample from random, slowly changing states: where training on all texts starts."""
    rng = np.random.default_rng(seed)
    shift = rng.uniform(0.5, 1.5, (len(base), STATES))
    shift /= base @ shift
    move = np.full((STATES, STATES), 0.02 / (STATES - 1))
    np.fill_diagonal(move, 0.98)
    model = HiddenMarkov(np.full(STATES, 1 / STATES), move, shift)
    for _ in range(FIRST_ROUNDS):
        model = updated(expected_counts(model, texts), base)
    return model


def _word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts and their ends; tasks count before anything is shuffled."""

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(words(text.as_py()))
                counts[END] += 1
                if len(counts) > COUNTER_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts = Counter()
        if counts:
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _first_texts(training: DataFrame, frequent: dict[bytes, int]) -> list[np.ndarray]:
    """A repeatable sample of segments of texts as numbers of frequent words; all other words have one number."""

    def run(batches):
        for batch in batches:
            for text in batch.column("text"):
                tokens = [*words(text.as_py()), END]
                ids = np.fromiter(map(frequent.get, tokens, repeat(len(frequent))), np.uint16, len(tokens))
                parts = [ids[a : a + SEGMENT].tobytes() for a in range(0, len(ids), SEGMENT)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["ids"])

    sample = training.orderBy(F.xxhash64("doc_id", "text")).limit(FIRST_TEXTS).select("text")
    segments = sample.mapInArrow(run, "ids binary").orderBy(F.xxhash64("ids"), "ids").limit(FIRST_SEGMENTS)
    return [np.frombuffer(r.ids, np.uint16) for r in segments.collect()]


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _blocks(docs: DataFrame, frequent: dict[bytes, int]) -> DataFrame:
    """Rows of many texts each: their words as numbers in the block's own list, and each listed word's number in ``frequent``.

    ``words`` spells out only those that aren't in ``frequent``.
    """

    def run(batches):
        listed, texts, size = {}, [], 0
        for batch in batches:
            for doc_id, held_out, text in zip(*(batch.column(c) for c in ("doc_id", "held_out", "text"))):
                tokens = [*words(text.as_py()), END]
                ids = np.fromiter((listed.setdefault(w, len(listed)) for w in tokens), np.uint32, len(tokens))
                texts.append((doc_id.as_py(), held_out.as_py(), len(tokens), ids))
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield block(listed, texts)
                    listed, texts, size = {}, [], 0
        if texts:
            yield block(listed, texts)

    def block(listed: dict[bytes, int], texts: list[tuple]) -> pa.RecordBatch:
        doc_ids, held_out, lengths, ids = zip(*texts)
        groups = np.fromiter((frequent.get(w, len(frequent)) for w in listed), np.uint16, len(listed))
        values = [[w if w not in frequent else None for w in listed], packed(groups), doc_ids, held_out, lengths, packed(np.concatenate(ids))]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    names = ["words", "groups", "doc_ids", "held_out", "lengths", "ids"]
    kinds = [pa.list_(pa.binary()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary()]
    schema = "words array<binary>, groups binary, doc_ids array<long>, held_out array<boolean>, lengths array<long>, ids binary"
    return docs.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())


@dataclass
class Training:
    """What tasks need besides the tables.

    ``seen`` has the frequent words' training counts and ``common`` what the
    states emit of them, ``total`` each state's emissions of all words, ``first`` the
    shifts before any were counted.
    """

    start: np.ndarray
    move: np.ndarray
    all_tokens: int
    seen: np.ndarray
    common: np.ndarray | None = None
    total: np.ndarray | None = None
    first: np.ndarray | None = None

    def of_block(self, block: dict, told: pa.Table) -> BlockModel:
        """The model over a block's word list. ``told`` has the words it shares with other blocks and what it kept of its own."""
        groups, n = unpacked(block["groups"], np.uint16), unpacked(block["seen"], np.int64).copy()
        shared = told.filter(told["at"].is_valid())
        at, word_id = shared["at"].to_numpy(), np.zeros(len(groups), np.int64)
        usual = np.flatnonzero(groups < len(self.seen))
        n[usual], word_id[usual], word_id[at] = self.seen[groups[usual]], FIRST_FREQUENT_ID - groups[usual].astype(np.int64), shared["word_id"].to_numpy()
        own = n > 0
        own[usual] = own[at] = False
        own = np.flatnonzero(own)
        if self.total is None:
            shift = self.first[groups]
        else:
            base = ((n + 1) / self.all_tokens)[:, None]
            emitted = np.zeros((len(groups), STATES))
            emitted[usual] = self.common[groups[usual]]
            emitted[at] = np.stack([shared[s].to_numpy() for s in STATE_NAMES], 1)
            for kept in told["kept"].drop_null().to_pylist():
                emitted[own] = unpacked(kept, np.float16).reshape(-1, STATES) * n[own, None].astype(float)
            shift = (emitted + PRIOR * base) / (self.total + PRIOR) / base
        texts = np.split(unpacked(block["ids"], np.uint32), np.cumsum(block["lengths"])[:-1])
        return BlockModel(HiddenMarkov(self.start, self.move, shift), n, word_id, own, texts)


@dataclass
class BlockModel:
    """A block's texts and, for each word of its list, the model, training count and id; ``own`` are words no other block holds."""

    hidden: HiddenMarkov
    seen: np.ndarray
    word_id: np.ndarray
    own: np.ndarray
    texts: list[np.ndarray]


def _with_counts(blocks: DataFrame, counts: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """The blocks with their words' training counts, and (block, at, word_id) of rarer words that several blocks hold."""
    listed = blocks.select("block", F.posexplode("words").alias("at", "word")).where("word is not null").join(counts, "word")
    holders = F.count("*").over(Window.partitionBy("word"))
    listed = materialize(listed.select("block", "at", "n", F.when(holders > 1, F.col("word_id")).alias("word_id")), f"{scratch}/listed")

    def run(block: pa.Table, own: pa.Table) -> pa.Table:
        seen = np.zeros(len(unpacked(block["groups"][0].as_py(), np.uint16)), np.int64)
        seen[own["at"].to_numpy()] = own["n"].to_numpy()
        return block.append_column("seen", pa.array([packed(seen)], pa.binary()))

    rows = blocks.drop("words")
    schema = ", ".join(f"{name} {kind}" for name, kind in [*rows.dtypes, ("seen", "binary")])
    counted = rows.groupBy("block").cogroup(listed.select("block", "at", "n").groupBy("block")).applyInArrow(run, schema)
    return materialize(counted, f"{scratch}/counted"), listed.where("word_id is not null").select("block", "at", "word_id")


def _with_words(blocks: DataFrame, shared: DataFrame, emitted: DataFrame | None, kept: DataFrame | None, run, schema: str) -> DataFrame:
    """Call ``run`` on each block and what the states emit of its rarer words."""
    if emitted is None:
        told = shared.withColumn("kept", F.lit(None).cast("binary"))
    else:
        told = shared.join(emitted, "word_id", "left").fillna(0.0, STATE_NAMES).unionByName(kept, allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(run, schema)


def _counted(
    blocks: DataFrame, shared: DataFrame, emitted: DataFrame | None, kept: DataFrame | None, model: Training, path: str
) -> tuple[DataFrame, DataFrame, Training]:
    """One round of Baum-Welch over all training texts: what the states emit by word and by block, and the next model."""

    def run(block: pa.Table, told: pa.Table) -> pa.Table:
        block = block.to_pylist()[0]
        part = model.of_block(block, told)
        starts, moves, emissions = expected_counts(part.hidden, [t for t, out in zip(part.texts, block["held_out"]) if not out])
        # Shares of a word's count fit half precision; the sums are those of the rounded shares.
        shares = (emissions[part.own] / part.seen[part.own, None]).astype(np.float16)
        takes = part.seen[part.own].astype(float) @ shares.astype(float)
        emissions[part.own] = 0
        used = np.flatnonzero(emissions.any(1))
        rows = np.concatenate([emissions[used], moves, starts[None], takes[None]]).astype(np.float32)
        ids = np.concatenate([part.word_id[used], -1 - np.arange(STATES), [STARTS_ID, KEPT_ID]])
        nothing = pa.nulls(len(ids), pa.binary())
        sums = pa.table([pa.array(ids, pa.int64()), *(pa.array(c) for c in rows.T), pa.nulls(len(ids), pa.int64()), nothing], names)
        own = [pa.nulls(1, pa.int64()), *[pa.nulls(1, pa.float32())] * STATES, pa.array([block["block"]]), pa.array([packed(shares)])]
        return pa.concat_tables([sums, pa.table(own, names)])

    names = ["word_id", *STATE_NAMES, "block", "kept"]
    schema = ", ".join(["word_id long", *(f"{s} float" for s in STATE_NAMES), "block long", "kept binary"])
    parts = materialize(_with_words(blocks, shared, emitted, kept, run, schema), f"{path}/parts")
    sums = parts.where("word_id is not null").groupBy("word_id").agg(*(F.sum(s).cast("float").alias(s) for s in STATE_NAMES))
    sums = materialize(sums, f"{path}/sums")
    fixed = sums.where("word_id < 0").toPandas().to_numpy(float)  # starts, moves, own words' sums and frequent words
    rows = np.zeros((STATES + 2 + len(model.seen), STATES))
    rows[-1 - fixed[:, 0].astype(int)] = fixed[:, 1:]
    emitted, common = sums.where("word_id >= 0"), rows[STATES + 2 :]
    total = np.array(emitted.agg(*(F.coalesce(F.sum(s), F.lit(0.0)) for s in STATE_NAMES)).first(), float)
    total += common.sum(0) + rows[STATES + 1]
    starts, moves = rows[STATES] + 1, rows[:STATES] + 0.1
    moved = Training(starts / starts.sum(), moves / moves.sum(1, keepdims=True), model.all_tokens, model.seen, common, total)
    return emitted, parts.where("kept is not null").select("block", "kept"), moved


def score_texts(docs: DataFrame, held_out: Column, rounds: int = ROUNDS) -> DataFrame:
    """Train on the rows where ``held_out`` is not true and score all of them.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score (log10 probabilities). A text is its words and one end; a null text
    is just the end. With N training tokens of V kinds, a word seen c times has
    the base probability (c + 1) / (N + V + 1), an unseen one that with c = 0.
    Every row of ``docs`` comes back, repeated ones too.
    """
    scratch = new_scratch(docs.sparkSession, "language-model")
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string")
    )
    training = rows.where("not held_out")
    counts = materialize(_word_counts(training).withColumn("word_id", F.monotonically_increasing_id()), f"{scratch}/counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.octet_length("word") <= LONGEST_FREQUENT_WORD).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = {bytes(r.word): i for i, r in enumerate(top)}
    base = np.array([r.n + 1 for r in top] + [1], float) / (n + v + 1)
    base[-1] = max(1 - base[:-1].sum(), 1 / (n + v + 1))
    first = first_model(_first_texts(training, frequent), base)

    blocks, shared = _with_counts(materialize(_blocks(rows, frequent), f"{scratch}/blocks"), counts, scratch)
    for done in ("blocks", "counts"):
        remove_own_folder(docs.sparkSession, f"{scratch}/{done}")
    emitted, kept, model = None, None, Training(first.start, first.move, n + v + 1, np.array([r.n for r in top], np.int64), first=first.shift)
    for i in range(rounds):
        emitted, kept, model = _counted(blocks, shared, emitted, kept, model, f"{scratch}/round-{i}")
        if i:
            remove_own_folder(docs.sparkSession, f"{scratch}/round-{i - 1}")

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        block = block.to_pylist()[0]
        part = model.of_block(block, told)
        logs = np.log10((part.seen + 1) / model.all_tokens)
        sums = np.array([logs[t].sum() for t in part.texts])
        known = [int((part.seen[t] > 0).sum()) for t in part.texts]
        scores = sums + log_shift(part.hidden, part.texts) / math.log(10)
        columns = [block["doc_ids"], block["held_out"], block["lengths"], known, [n] * len(sums), sums, scores]
        kinds = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _with_words(blocks, shared, emitted, kept, score, schema)
