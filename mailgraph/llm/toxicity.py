"""Toxicity from a weighted lexicon found by Aho-Corasick matching.

Texts are folded first: accents and look-alike letters become plain Latin
letters, digits and signs that stand for letters become those letters, and
everything else becomes a blank. Lexicon entries are whole words or word
beginnings; their weights are log odds learnt from labelled documents. An
exception phrase (an entry together with a neighbouring word, met only in
harmless documents) takes its entry's weight back. The sum of weights is
divided by a power of the text's length and turned into a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgraph.llm.labelled import train_on_sample

# Cyrillic and Greek letters that look like a Latin letter, each followed by that letter.
LOOK_ALIKES = "аa еe оo рp сc уy хx іi јj ѕs һh ԁd кk мm тt вb нh αa οo εe ρp τt υu νv κk ιi χx βb ηn"
# Digits and signs written in place of a letter, each followed by that letter. i, l and 1 are one letter.
STAND_INS = "0o 1i 3e 4a 5s 7t 8b @a $s li |i"
LENGTH_POWER = 0.25
PREFIX_LENGTHS = range(4, 9)
NEARLY = 0.7

_NOT_ASCII = re.compile(r"[^\x00-\x7f]")
_BLANK_ASCII = {c: " " for c in range(128) if not chr(c).isalpha()} | {ord(p[0]): p[1] for p in STAND_INS.split()}


class _Folded(dict):
    def __missing__(self, char: str) -> str:
        base = unicodedata.normalize("NFKD", char)[0].lower()
        self[char] = base = base if base.isalpha() else " "
        return base


_FOLDED = _Folded((p[0], p[1]) for p in LOOK_ALIKES.split())


def fold(text: str) -> str:
    """Lower-case letters and blanks only, with a blank at both ends."""
    text = text.lower()
    if not text.isascii():
        text = _NOT_ASCII.sub(lambda m: _FOLDED[m[0]], text)
    return f" {text.translate(_BLANK_ASCII)} "


@dataclass
class ToxicityModel:
    """``entries``: folded entry with its leading blank -> weight. ``exceptions``: folded phrase -> weight taken back."""

    entries: dict[str, float] = field(default_factory=dict)
    exceptions: dict[str, float] = field(default_factory=dict)
    slope: float = 0.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase, weight in [*self.entries.items(), *((p, -w) for p, w in self.exceptions.items())]:
            found.add_word(phrase, weight)
        if len(found):
            found.make_automaton()
        return found


def intensity(folded: str, automaton: ahocorasick.Automaton) -> float:
    """The summed weights of all matches over the text's length to the power ``LENGTH_POWER``."""
    if not len(automaton):
        return 0.0
    total = sum(weight for _, weight in automaton.iter(folded))
    return max(0.0, total) / len(folded) ** LENGTH_POWER


def _candidates(word: str) -> list[str]:
    """A word's beginnings and, marked by a blank behind it, the whole word."""
    return [f" {word[:n]}" for n in PREFIX_LENGTHS if n < len(word)] + [f" {word} "]


def fit_toxicity(texts: list[str], labels: list[int], contexts: int = 6, odds: float = 3.0) -> ToxicityModel:
    """Learn entries, exception phrases and the final logistic step.

    An entry must occur in at least ``contexts`` toxic documents and with as
    many different pairs of neighbouring words, so copies of one text cannot put its
    ordinary words on the list, and be at least e**``odds`` times likelier in
    toxic documents. Where toxic documents are few, the square root of their
    number is enough, but never less than two. A word beginning gives way to a
    longer entry that covers nearly as many contexts; of other nested entries the
    shortest stays. Without documents of both labels, or without any entry, every
    text gets the smoothed share of label 1.
    """
    ones = sum(labels)
    share = (ones + 1) / (len(labels) + 2)
    constant = ToxicityModel(offset=math.log(share / (1 - share)))
    if not 0 < ones < len(labels):
        return constant
    contexts = min(contexts, max(2, math.ceil(math.sqrt(ones))))
    folded = [fold(t) for t in texts]
    around: dict[str, set[int]] = defaultdict(set)
    in_toxic: Counter = Counter()
    for text, label in zip(folded, labels):
        if label:
            words = ["", *text.split(), ""]
            for before, word, after in zip(words, words[1:], words[2:]):
                around[word].add(hash((before, after)))
            in_toxic.update({c for w in set(words[1:-1]) for c in _candidates(w)})
    seen: Counter = Counter()
    for word, pairs in around.items():
        for c in _candidates(word):
            seen[c] += len(pairs)
    chosen = {c for c, n in seen.items() if n >= contexts and in_toxic[c] >= contexts}
    in_clean: Counter = Counter()
    for text, label in zip(folded, labels):
        if not label:
            in_clean.update({c for w in set(text.split()) for c in _candidates(w)} & chosen)
    covered = {c[:n] for c in chosen for n in range(2, len(c)) if seen[c] >= NEARLY * seen[c[:n]]}
    entries: dict[str, float] = {}
    for c in sorted(chosen - covered, key=lambda c: (len(c), c)):
        weight = math.log((in_toxic[c] + 0.5) / (ones + 1) * (len(labels) - ones + 1) / (in_clean[c] + 0.5))
        if weight >= odds and not any(c[:n] in entries for n in range(2, len(c))):
            entries[c] = weight
    if not entries:
        return constant
    model = ToxicityModel(entries)
    model.exceptions = _exceptions(folded, labels, model)
    _fit_logistic(model, folded, labels)
    return model


def _exceptions(folded: list[str], labels: list[int], model: ToxicityModel) -> dict[str, float]:
    """Two-word phrases around an entry that at least two harmless documents and no toxic one contain."""
    phrases = (Counter(), Counter())
    weight: dict[str, float] = {}
    entry = model.automaton()
    for text, label in zip(folded, labels):
        own = set()
        words = text.split()
        hits = {w: sum(v for _, v in entry.iter(f" {w} ")) for w in set(words)}
        for before, after in zip(words, words[1:]):
            if hits[before] or hits[after]:
                own.add(phrase := f" {before} {after} ")
                weight[phrase] = hits[before] + hits[after]
        phrases[label].update(own)
    return {p: weight[p] for p, n in phrases[0].items() if n >= 2 and not phrases[1][p]}


def _fit_logistic(model: ToxicityModel, folded: list[str], labels: list[int], rounds: int = 25) -> None:
    """Newton steps on one feature, both classes weighing the same, with a small penalty on the slope."""
    entry = model.automaton()
    x = np.stack([np.array([intensity(t, entry) for t in folded]), np.ones(len(folded))], 1)
    y = np.array(labels, float)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    theta = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + [0.01 * theta[0], 0]
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([0.01, 1e-6])
        theta -= np.linalg.solve(curve, gradient)
    model.slope, model.offset = map(float, theta)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a document is toxic; null text scores as empty text. Whole texts are read."""
    built: list[ahocorasick.Automaton] = []

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if not built:
            built.append(model.automaton())
        x = np.array([intensity(fold(value.as_py() or ""), built[0]) for value in column], float)
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -500, 500))))

    return score(text)


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each label; see ``train_on_sample``."""
    return train_on_sample(docs, labels, "toxic", per_class, fit_toxicity)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, all their columns unchanged."""
    return docs.where(toxicity_score(F.col("text"), train_toxicity(docs, labels)) < threshold)
