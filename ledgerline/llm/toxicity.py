"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after another. Each model sees the words of a text and the probabilities
of the categories before it. In training, these probabilities come from models that haven't seen the text
(out of fold), so later models learn how far the earlier ones can be trusted. The models are fitted on the
driver to a bounded sample of labelled documents; whole texts are scored where they lie.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import utf8, with_columns

FOLDS = 3
# Labelled documents used for training at most: those with the smallest hashes of their ids.
MOST_EXAMPLES = 4_000
# Words of a model at most: those whose documents differ most in the category from the others.
VOCABULARY = 1_000
RAREST = 4
# Bytes of a word's beginning.
STEM = 4
LASSO = 0.0002
STEPS = 200

_SPACES = bytes.maketrans(*(x.encode() for x in (string.punctuation + string.digits, " " * 42)))


def words_of(text: bytes | None) -> frozenset[bytes]:
    """The distinct words of a text in lower case, without ASCII punctuation and digits, and their beginnings.

    A beginning, the first ``STEM`` bytes and a hyphen, stands for all forms of a word.
    """
    words = frozenset((text or b"").decode("utf-8", "replace").lower().encode().translate(_SPACES).split())
    return words | {word[:STEM] + b"-" for word in words}


@dataclass
class Model:
    """Weights of a logistic regression on words and on earlier probabilities."""

    words: dict[bytes, float]
    earlier: list[float]
    intercept: float

    def probability(self, words: frozenset[bytes], earlier: list[float]) -> float:
        # Summed in a fixed order: equal texts get equal results.
        total = math.fsum(self.words[w] for w in words & self.words.keys())
        total += self.intercept + sum(w * p for w, p in zip(self.earlier, earlier, strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


@dataclass
class Words:
    """Which of ``names`` each text has: pairs of a text's number and a word's number, ordered by text."""

    names: list[bytes]
    text: np.ndarray
    word: np.ndarray


def common_words(texts: list[bytes | None]) -> tuple[Words, list[frozenset[bytes]]]:
    """The words found in at least ``RAREST`` of the texts, and which of them each text has.

    Most words of a corpus are rare. They are dropped text by text, so the driver never holds them all as sets.
    """
    times: Counter[bytes] = Counter()
    for text in texts:
        times.update(words_of(text))
    names = sorted(word for word, n in times.items() if n >= RAREST)
    del times
    shared = {word: word for word in names}
    own = [frozenset(shared[w] for w in words_of(text) & shared.keys()) for text in texts]
    number = {word: i for i, word in enumerate(names)}
    counts = np.array(list(map(len, own)), np.int64)
    found = np.fromiter((number[w] for words in own for w in sorted(words)), np.int64, int(counts.sum()))
    return Words(names, np.repeat(np.arange(len(texts)), counts), found), own


def fit(words: Words, earlier: np.ndarray, labels: np.ndarray, used: np.ndarray) -> Model:
    """A logistic regression with a lasso penalty on the words, fitted to the texts for which ``used`` is true.

    ``earlier`` has a row of probabilities for each text. With one class only, the model gives the share
    of that class, drawn slightly towards one half.
    """
    n = max(1, int(used.sum()))
    truth = np.where(used, labels, 0.0)
    rate = (truth.sum() + 0.5) / (n + 1)
    size = len(words.names)
    pairs = used[words.text]
    times = np.bincount(words.word[pairs], minlength=size)
    excess = np.bincount(words.word[pairs], labels[words.text[pairs]] - truth.sum() / n, size)
    score = np.abs(excess) / np.sqrt(np.maximum(times, 1))
    selected = np.sort(np.argsort(-score, kind="stable")[:VOCABULARY])
    place = np.full(size, -1)
    place[selected] = np.arange(len(selected))
    pairs &= place[words.word] >= 0
    # One sparse matrix: the words, the earlier probabilities, and a constant.
    texts, n_words, n_dense = np.flatnonzero(used), len(selected), earlier.shape[1] + 1
    dense = np.hstack([earlier[texts], np.ones((len(texts), 1))])
    rows = np.concatenate([words.text[pairs], np.repeat(texts, n_dense)])
    columns = np.concatenate([place[words.word[pairs]], np.tile(np.arange(n_words, n_words + n_dense), len(texts))])
    values = np.concatenate([np.ones(pairs.sum()), dense.ravel()])
    # Step of each weight: a diagonal bound of the loss's curvature.
    row_sums = np.bincount(rows, values, len(labels))
    step = 4 * n / np.maximum(np.bincount(columns, values * row_sums[rows], n_words + n_dense), 1e-9)
    lasso = np.where(np.arange(n_words + n_dense) < n_words, LASSO, 0.0)
    weights = np.zeros(n_words + n_dense)
    weights[-1] = math.log(rate / (1 - rate))
    ahead, momentum = weights, 1.0
    for _ in range(STEPS if 0 < truth.sum() < n else 0):
        margin = np.bincount(rows, values * ahead[columns], len(labels))
        error = 1 / (1 + np.exp(-margin)) - truth
        moved = ahead - step * np.bincount(columns, values * error[rows], len(weights)) / n
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * lasso, 0)
        faster = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - weights)
        weights, momentum = new, faster
    found = {words.names[j]: float(w) for j, w in zip(selected, weights, strict=False) if w}
    return Model(found, [float(w) for w in weights[n_words:-1]], float(weights[-1]))


def fit_chain(texts: list[bytes | None], labels: dict[str, list[int]], folds: int = FOLDS) -> dict[str, Model]:
    """A model for each category, in the order of ``labels``, from texts and their labels of 0 and 1.

    Equal texts are in the same fold, so none is predicted by a model that has seen its copy.
    """
    words, own = common_words(texts)
    groups: dict[frozenset[bytes], int] = {}
    fold = np.array([groups.setdefault(w, len(groups)) % folds for w in own], int)
    earlier = np.empty((len(texts), 0))
    models = {}
    for category, given in labels.items():
        truth = np.array(given, float)
        models[category] = fit(words, earlier, truth, fold >= 0)
        unseen = np.zeros(len(texts))
        for k in range(folds) if category != [*labels][-1] else ():
            model = fit(words, earlier, truth, fold != k)
            for i in np.flatnonzero(fold == k):
                unseen[i] = model.probability(own[i], list(earlier[i]))
        earlier = np.column_stack([earlier, unseen])
    return models


def examples(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], most: int = MOST_EXAMPLES) -> DataFrame:
    """``text`` and a column for each of ``categories`` of at most ``most`` labelled documents.

    A category is an expression on ``labels``. Documents are chosen by a hash of their id, which is a random
    sample and the same in every run. Rows with a missing id or label are left out.
    """
    judged = labels.select("doc_id", *[c.cast("int").alias(name) for name, c in categories.items()]).dropna()
    chosen = judged.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(most).drop("doc_id")


def scored(docs: DataFrame, models: dict[str, Model]) -> DataFrame:
    """``docs`` without ``text``, plus ``p_CATEGORY`` for each model of the chain. A null text has no words."""

    def score(text: bytes | None) -> tuple[float, ...]:
        words, found = words_of(text), []
        for model in models.values():
            found.append(model.probability(words, found))
        return tuple(found)

    def compute(batch: pa.RecordBatch):
        return map(score, utf8(batch.column("text")))

    return with_columns(docs, ", ".join(f"`p_{name}` double" for name in models), compute, drop=("text",))
