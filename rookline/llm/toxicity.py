"""Toxicity scoring that does not hold the mention of a group against a text.

A logistic model over words and word beginnings. Training also sees each labelled
text with its identity terms swapped for others of the same kind, and is penalised
for any change of the score. So a term that often stands in toxic texts cannot
carry the blame itself.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.texts import bounded_sample, id_remainder, with_text_columns
from rookline.sources import read_table

#: Labelled texts that the model learns from, at most (about).
SAMPLE_DOCS = 8_000
FEATURES = 4_000
PREFIXES = (4, 5, 6)
STEPS = 400
SHRINK = 0.003
#: Weight of a squared score change under a swap, against a text's loss.
SWAP_PENALTY = 5.0
REMEMBERED = 500_000

WORD = re.compile(r"[^\W\d_]+")

#: Terms that name groups of people, by kind; a swap stays within a kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("african", "european", "american", "arab"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("transgender", "cisgender"),
    ("immigrants", "refugees", "citizens", "natives"),
    ("disabled", "blind", "deaf"),
    ("old", "young"),
)
SWAPS = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)]


@dataclass
class ToxicityModel:
    bias: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))


def _informative(texts: list[list[str]], toxic: np.ndarray) -> list[str]:
    """The features whose presence tells most about the label, and all identity terms."""
    seen = (Counter(), Counter())
    for words, label in zip(texts, toxic):
        seen[int(label)].update({f for w in words for f in word_features(w)})
    names = [f for f in seen[0].keys() | seen[1].keys() if seen[0][f] + seen[1][f] > 2]
    clean, bad = (np.array([s[f] for f in names]) + 0.5 for s in seen)
    odds = np.log(bad / (toxic.sum() + 1)) - np.log(clean / ((1 - toxic).sum() + 1))
    strength = np.abs(odds) / np.sqrt(1 / clean + 1 / bad)
    best = sorted(zip(-strength, names))[:FEATURES]
    return sorted({f for s, f in best if s < -2} | SWAPS.keys())


def _matrix(rows: list[Counter], index: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every non-zero entry."""
    found = [(r, index[f], v) for r, row in enumerate(rows) for f, v in row.items() if f in index and v]
    r, c, v = zip(*found) if found else ((), (), ())
    return np.array(r, np.int64), np.array(c, np.int64), np.array(v, float)


def train(texts: list[list[str]], toxic: np.ndarray, swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit to texts given as their distinct words, with 0/1 labels."""
    if not len(texts) or toxic.min() == toxic.max():
        return ToxicityModel(bias=0.0 if not len(texts) else (4.0 if toxic[0] else -4.0))
    index = {f: i for i, f in enumerate(_informative(texts, toxic))}
    features = [Counter(chain.from_iterable(map(word_features, words))) for words in texts]
    rows, columns, values = _matrix(features, index)
    changes = []
    for words in texts:
        if named := [w for w in words if w in SWAPS]:
            change = Counter(chain.from_iterable(word_features(SWAPS[w]) for w in named))
            change.subtract(chain.from_iterable(map(word_features, named)))
            changes.append(change)
    swap_rows, swap_columns, swap_values = _matrix(changes, index)
    w, bias = np.zeros(len(index)), float(np.log(toxic.mean() / (1 - toxic.mean())))
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, STEPS + 1):
        score = np.bincount(rows, values * w[columns], len(texts)) + bias
        miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic
        slope = np.bincount(columns, values * miss[rows], len(w)) / len(texts) + SHRINK * w / 10
        if changes:
            moved = np.bincount(swap_rows, swap_values * w[swap_columns], len(changes))
            slope += 2 * swap_penalty * np.bincount(swap_columns, swap_values * moved[swap_rows], len(w)) / len(texts)
        slope = np.append(slope, miss.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel(float(bias), {f: float(w[i]) for f, i in index.items() if w[i]})


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", most: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn from rows with a text and a 0/1 label; about ``most`` of them, chosen by a hash of ``key``."""
    rows = bounded_sample(labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)), key, most)
    split = with_text_columns(rows, lambda: lambda texts: [(sorted(set(WORD.findall(t.lower()))),) for t in texts], "words array<string>", text, keep=[label, key])
    table = split.orderBy(key).select(label, "words").toArrow()
    return train(table.column("words").to_pylist(), np.array(table.column(label).to_pylist(), float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on); null and empty texts get the base rate's score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model, known = shared.value, {}

        def one(content: str) -> tuple[float, int]:
            words = set(WORD.findall(content.lower()))
            if new := [w for w in words if w not in known]:
                if len(known) > REMEMBERED:
                    known.clear()
                    new = words
                known.update((w, model.word_weight(w)) for w in new)
            total = model.bias + sum(map(known.__getitem__, sorted(words)))
            score = float(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            return score, int(score >= 0.5)

        return lambda texts: [one(t) for t in texts]

    return with_text_columns(docs, start, "score double, predicted int", text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents (``held_out``) is kept from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 5) == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit_toxicity(docs.join(labels, "doc_id"))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
