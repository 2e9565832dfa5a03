"""A text classifier with learned word and character n-gram vectors.

Words and the n-grams in them are hashed to rows of a vector table. A document is the mean of its
vectors, and a softmax over that mean gives its class. Vectors and weights are trained together by
stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodcast.llm.text import in_chunks, mixed, window_hashes, word_hashes, words_of

#: Labelled documents that a model is fitted on at most; they are gathered on the driver.
TRAINING_ROWS = 3000
ROWS = 1 << 17
DIMENSIONS = 8
NGRAM_BYTES = (3, 4)
#: Counts as a word where a word equals the one before it.
AGAIN = b"<again>"
KNOWN_WORDS = 400_000
#: Words whose n-grams are hashed at once.
STEP_WORDS = 10_000


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Vector-table rows of the words and their n-grams, and the word that each belongs to."""
    marked = [b"<" + word + b">" for word in words]
    letters = np.frombuffer(b"".join(marked), dtype=np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(m) for m in marked])
    hashes, owners = [word_hashes(words)], [np.arange(len(words))]
    for width in NGRAM_BYTES:
        rolled = window_hashes(letters, width)
        inside = owner[: len(rolled)] == owner[width - 1 : width - 1 + len(rolled)]
        hashes.append(rolled[inside] + np.uint64(width))
        owners.append(owner[: len(rolled)][inside])
    return (mixed(np.concatenate(hashes)) % np.uint64(ROWS)).astype(np.int64), np.concatenate(owners)


def marked_words(text: str | None) -> list[bytes]:
    """The words of a text, with ``AGAIN`` after each that repeats the one before it."""
    words = words_of(text)
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return words + [AGAIN] * again


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()


@dataclass
class Model:
    """Vector table, output weights and biases of two classes."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def row_scores(self) -> np.ndarray:
        """What each row adds to the margin of class 1 over class 0, before the mean is taken."""
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0])


def train(texts: list[str | None], labels: list[int], epochs: int = 5, rate: float = 0.5, seed: int = 7) -> Model:
    """Fit a model on labelled texts (labels 0 and 1); without any, every text scores one half."""
    random = np.random.default_rng(seed)
    model = Model(
        random.normal(0, 0.1, (ROWS, DIMENSIONS)).astype(np.float32),
        random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32),
        np.zeros(2, dtype=np.float32),
    )
    bags = []
    for text in texts:
        rows, counts = np.unique(word_features(marked_words(text))[0], return_counts=True)
        bags.append((rows, (counts / max(1, counts.sum())).astype(np.float32)))
    steps = epochs * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = random.permutation(len(bags))
        document = order[step % len(bags)]
        rows, shares = bags[document]
        mean = shares @ model.vectors[rows]
        error = _softmax(mean @ model.weights + model.bias)
        error[labels[document]] -= 1
        pace = rate * (1 - step / steps)
        to_vectors = model.weights @ error
        model.weights -= pace * np.outer(mean, error)
        model.bias -= pace * 0.1 * error
        # shares sum to one over many rows; their own scale keeps the steps from vanishing
        scale = shares / np.sqrt((shares**2).sum() + 1e-12)
        model.vectors[rows] -= pace * scale[:, None] * to_vectors
    return model


def fit(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id", rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on at most ``rows`` labelled documents, chosen by a hash of their keys.

    Whole texts are used. Rows with a null label or text are left out.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    sample = usable.select(text, F.col(label).cast("int").alias("label")).orderBy(F.xxhash64(key)).limit(rows).toPandas()
    return train(sample[text].tolist(), sample["label"].tolist())


def score(documents: DataFrame, model: Model, text: str = "text", to: str = "score") -> DataFrame:
    """Add the probability of class 1 for each whole text; a null text scores as an empty one."""
    row_scores, bias = model.row_scores(), float(model.bias[1] - model.bias[0])
    kept = documents.drop(to)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, complex] = {}  # of each word: its rows' scores and, as imaginary part, their number
        for batch in in_chunks(batches, text):
            split = [marked_words(value) for value in batch[text]]
            wanted = {word for words in split for word in words}
            missing = list(wanted.difference(known))
            if len(known) + len(missing) > KNOWN_WORDS:
                known = {word: known[word] for word in wanted.difference(missing)}
            for start in range(0, len(missing), STEP_WORDS):
                new = missing[start : start + STEP_WORDS]
                rows, owner = word_features(new)
                sums = np.bincount(owner, row_scores[rows], len(new)) + 1j * np.bincount(owner, minlength=len(new))
                known.update(zip(new, sums.tolist(), strict=True))
            totals = np.array([sum(map(known.__getitem__, words)) for words in split], dtype=complex)
            margin = totals.real / np.maximum(totals.imag, 1) + bias
            yield batch.assign(**{to: 1 / (1 + np.exp(-margin))})

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(scored, f"{fields}, `{to}` double")
