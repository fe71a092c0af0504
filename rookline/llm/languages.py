"""Language identification by word frequencies with a character n-gram backoff.

A known word adds its log frequency in every language. An unseen word falls back
to the longest length at which any of its character n-grams is known, and adds
their mean. The language with the best total wins.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.texts import id_remainder, with_text_columns
from rookline.sources import read_table

UNDETERMINED = "und"
#: Labelled documents that the model learns from (about), shared out evenly between the languages.
SAMPLE_DOCS = 3_000
#: A language's share of them is never smaller than this, however many languages there are.
LEAST_DOCS = 50
#: Occurrences added to every entry in every language. They are part of the language's total as
#: well, so that a language with little text gives no entry more than an even share.
ADDED = 0.5
#: Words and n-grams of each length that the model keeps: the most frequent ones.
MODEL_WORDS = 50_000
MODEL_GRAMS = 20_000
LONGEST_GRAM = 5
#: A longer run of letters, as in scripts without spaces, is scored in slices of this many.
LONGEST_WORD = 200
#: Unseen words that are scored at once, so that working memory stays small.
LEARNED = 1_000
#: Unseen words whose scores a task remembers before it starts anew.
REMEMBERED = 300_000

WORD = re.compile(r"[^\W\d_]+")
HASHES = 1 << 40


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters; slices of a long run overlap, so that no n-gram of it is lost."""
    runs = WORD.findall(text.lower())
    if max(map(len, runs), default=0) <= LONGEST_WORD:
        return runs
    overlap = LONGEST_GRAM - 1
    return [r[i : i + LONGEST_WORD] for r in runs for i in range(0, max(1, len(r) - overlap), LONGEST_WORD - overlap)]


@dataclass
class LanguageModel:
    """Rows of ``scores`` hold natural-log frequencies, one column per language.

    ``words`` and ``grams[n]`` (n-grams of length n) give an entry's row.
    """

    languages: list[str]
    words: dict[str, int]
    grams: list[dict[str, int]]
    scores: np.ndarray

    def rows_of(self, word: str) -> list[int]:
        """The word's row, or those of its known n-grams of the longest length that has any."""
        if (known := self.words.get(word)) is not None:
            return [known]
        padded = f" {word} "
        for n in range(len(self.grams) - 1, 0, -1):
            if found := [r for i in range(len(padded) - n + 1) if (r := self.grams[n].get(padded[i : i + n])) is not None]:
                return found
        return []


def _add_entries(model: LanguageModel, counts: dict[str, Counter], most: int) -> dict[str, int]:
    """Rows for the ``most`` frequent entries, each ranked by the language where it is most frequent."""
    share: dict[str, float] = {}
    for c in counts.values():
        total = sum(c.values())
        for k, n in c.items():
            share[k] = max(share.get(k, 0), n / total)
    kept = sorted(share, key=lambda k: (-share[k], k))[:most]
    table = np.array([[counts[x][k] for x in model.languages] for k in kept], np.float32).reshape(len(kept), len(model.languages)) + np.float32(ADDED)
    first = len(model.scores)
    model.scores = np.concatenate([model.scores, np.log(table / table.sum(axis=0))])
    return {k: first + i for i, k in enumerate(kept)}


def sample_per_language(labelled: DataFrame, lang: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``: as many of each language, or all that it has."""
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    quota, left = 0, most
    for i, n in enumerate(sorted(sizes.values())):
        quota = left / (len(sizes) - i)  # what smaller languages leave over goes to the larger ones
        left -= min(n, quota)
    quota = max(quota, LEAST_DOCS)
    large = {x: int(HASHES * quota / n) for x, n in sizes.items() if n > quota}
    if not large:
        return labelled
    limit = F.create_map(*[F.lit(v) for pair in large.items() for v in pair])[F.col(lang)]
    return labelled.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(HASHES)) < F.coalesce(limit, F.lit(HASHES)))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", most: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from rows with a text and a language; about ``most`` of them, spread over the languages.

    Words are counted on the executors; only the sample's word counts reach the driver.
    """
    rows = sample_per_language(labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()), lang, key, most)

    def start():
        return lambda texts: [(list(c), list(c.values())) for c in (Counter(words_of(t)) for t in texts)]

    counted = with_text_columns(rows, start, "words array<string>, times array<long>", text, keep=[lang])
    table = (
        counted.select(F.col(lang).alias("lang"), F.explode(F.arrays_zip("words", "times")).alias("w"))
        .groupBy("lang", F.col("w.words").alias("word"))
        .agg(F.sum("w.times").alias("n"))
        .toArrow()
    )
    words: dict[str, Counter] = defaultdict(Counter)
    for name, word, n in zip(*(table.column(i).to_pylist() for i in range(3))):
        words[name][word] = n
    languages = sorted(words)
    model = LanguageModel(languages, {}, [{}], np.zeros((0, len(languages)), np.float32))
    if not languages:
        return model
    # Words seen once say less than their n-grams.
    model.words = _add_entries(model, {x: Counter({w: n for w, n in c.items() if n > 1}) for x, c in words.items()}, MODEL_WORDS)
    for size in range(1, LONGEST_GRAM + 1):
        found = {x: Counter() for x in languages}
        for x in languages:
            for word, n in words[x].items():
                padded = f" {word} "
                for i in range(len(padded) - size + 1):
                    found[x][padded[i : i + size]] += n
        model.grams.append(_add_entries(model, found, MODEL_GRAMS))
    model.grams[1].pop(" ")  # the edge of a word alone says nothing
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the likelihood that it holds (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if the model knows no language. Letters that the model never saw get the first
    language with an even share. Ties go to the first language by name.
    """

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        table = np.vstack([model.scores, np.zeros(len(model.languages), np.float32)])  # the last row: nothing known
        memory: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)), np.float32)

        def learn(words: list[str]) -> None:
            nonlocal scores
            memory.update(zip(words, range(len(scores), len(scores) + len(words))))
            means = [scores]
            for at in range(0, len(words), LEARNED):
                rows = [model.rows_of(w) or [-1] for w in words[at : at + LEARNED]]
                sizes = np.fromiter(map(len, rows), np.int64, len(rows))
                sums = np.add.reduceat(table[list(chain.from_iterable(rows))], np.cumsum(sizes) - sizes)
                means.append((sums / sizes[:, None]).astype(np.float32))
            scores = np.concatenate(means)

        def compute(texts: list[str]) -> list[tuple[str, float]]:
            nonlocal scores
            if len(memory) > REMEMBERED:
                memory.clear()
                scores = scores[:0]
            words = [words_of(t) for t in texts]
            if new := [w for w in set(chain.from_iterable(words)) if w not in memory]:
                learn(new)
            rows = np.fromiter(map(memory.__getitem__, chain.from_iterable(words)), np.int64)
            ends = np.cumsum([len(w) for w in words])
            out = []
            for found, end in zip(words, ends):
                if not model.languages or not any(c.isalpha() for w in found for c in w):
                    out.append((UNDETERMINED, 0.0))
                    continue
                total = scores[rows[end - len(found) : end]].sum(axis=0, dtype=float)
                best = int(total.argmax())
                out.append((model.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())))
            return out

        return compute

    return with_text_columns(docs, start, "lang_pred string, score double", text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the documents (``held_out``) is kept from training."""
    docs = read_table(spark, root, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = fit_languages(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
