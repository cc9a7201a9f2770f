"""Toxicity scores: subword-bag embeddings averaged into a linear softmax.

Every character n-gram has an embedding. A passage of a few words is the mean of its
n-grams' embeddings, and a linear softmax turns that mean into a probability. Both
layers are trained together in numpy. A misspelt or newly inflected insult shares most of
its n-grams with those seen in training. A document is as toxic as its worst passage, so
a few insults count in long texts too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bounded_sample
from .ngrams import SPACE, Grams, chunks


def passages(grams: Grams, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each passage starts in ``grams.letters``, and the text it belongs to.

    A passage has ``words`` words; the last one of a text also takes the rest.
    """
    letter = grams.letters != SPACE
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    places = np.flatnonzero(begins)
    first = np.searchsorted(places, grams.starts)
    counts = np.diff(np.append(first, len(places)))
    n = np.maximum(1, counts // words)
    text = np.repeat(np.arange(len(n)), n)
    k = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    starts = grams.starts[text].copy()
    later = k > 0
    starts[later] = places[first[text[later]] + k[later] * words]
    return starts, text


@dataclass(frozen=True)
class ToxicityModel:
    embeddings: np.ndarray  # bucket x dimension; the last row, of invalid n-grams, is 0
    output: np.ndarray  # dimension x 2
    bias: np.ndarray  # 2
    sizes: tuple[int, ...]
    bits: int
    words: int

    def score(self, texts) -> np.ndarray:
        """Probability of the toxic class for each text; its worst passage decides."""
        weight = self.embeddings @ (self.output[:, 1] - self.output[:, 0])  # both layers are linear
        worst = np.full(len(texts), -np.inf)
        for rows, parts in chunks(texts):
            grams = Grams.of(parts, self.bits)
            starts, text = passages(grams, self.words)
            total, count = np.zeros(len(starts)), np.zeros(len(starts))
            for n in self.sizes:
                buckets = grams.buckets(n)
                total += np.add.reduceat(weight[buckets], starts)
                count += np.add.reduceat((buckets < 1 << self.bits).astype(np.int64), starts)
            np.maximum.at(worst, rows[text], total / np.maximum(1, count) + self.bias[1] - self.bias[0])
        return 1 / (1 + np.exp(-np.clip(worst, -500, 500)))


def train_toxicity_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", clean_rows: int = 5000, toxic_rows: int = 1500,
                         **options) -> ToxicityModel:
    """Fit the model on a bounded sample: about ``clean_rows`` and ``toxic_rows`` texts.

    Each sampled text is learnt from as a whole, however long. Rows with a null text or label teach nothing. Without both labels the
    model scores every text 0. ``options`` go to ``fit``.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    rows = rows.where("text is not null and label in (0, 1)")
    picked = [bounded_sample(rows.where(F.col("label") == k), n, "id")
              .select("label", "text").toPandas()
              for k, n in enumerate((clean_rows, toxic_rows))]
    sample = pd.concat(picked).sort_values(["label", "text"])  # so that a rerun fits the same model
    return fit(sample["text"].tolist(), sample["label"].to_numpy(int), **options)


def fit(texts: list[str], labels: np.ndarray, sizes: tuple[int, ...] = (4, 5), bits: int = 17,
        dimension: int = 8, words: int = 5, epochs: int = 5, rate: float = 2.0, patience: float = 3e-7, keep: float = 0.5, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax by Adagrad over passages.

    ``patience`` is where Adagrad's sums of squares begin: n-grams that are seen rarely
    stay near their first values.

    A label holds for a text, not for each of its passages. After the first epochs, a
    passage of a toxic text counts only if the model gives it a chance of ``keep``.
    """
    random = np.random.default_rng(seed)
    n_buckets = 1 << bits
    embeddings = random.normal(0, 0.1, (n_buckets + 1, dimension))
    embeddings[-1] = 0
    output = random.normal(0, 0.5, (dimension, 2))
    bias = np.zeros(2)
    if len(set(labels)) < 2:
        return ToxicityModel(embeddings * 0, output, np.array([500.0, -500.0]), sizes, bits, words)

    order = random.permutation(len(texts))
    labels, batches = labels[order], []
    for rows, parts in chunks([texts[k] for k in order], size=60_000):
        batches.append((parts, labels[rows]))

    def features(parts: list[str]) -> tuple[np.ndarray, ...]:
        """Used buckets, each n-gram's place among them, its passage, and each passage's text."""
        grams = Grams.of(parts, bits)
        starts, text = passages(grams, words)
        where = np.zeros(len(grams.letters), dtype=np.int32)
        where[starts[1:]] = 1
        where = np.cumsum(where, dtype=np.int32)
        found = [(b[ok := b < n_buckets], where[ok]) for b in map(grams.buckets, sizes)]
        used, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        return used, at, np.concatenate([f[1] for f in found]), text

    squares = [np.full_like(x, patience) for x in (embeddings, output, bias)]

    def step(value, gradient, square):
        square += gradient * gradient
        value -= rate * gradient / np.sqrt(square)

    for epoch in range(epochs):
        for k in random.permutation(len(batches)):
            used, at, passage, text = features(batches[k][0])  # anew each time, to keep the driver small
            target = batches[k][1][text]
            size = np.maximum(1, np.bincount(passage, minlength=len(target)))
            own = embeddings[used]
            mean = np.stack([np.bincount(passage, own[at, d], len(target)) for d in range(dimension)], 1) / size[:, None]
            logits = mean @ output + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            weight = np.ones(len(target))
            if epoch >= 2:
                weight[(target == 1) & (chance[:, 1] < keep)] = 0
            chance[np.arange(len(target)), target] -= 1
            chance *= (weight / weight.sum())[:, None]
            back = (chance @ output.T) / size[:, None]
            gradient = np.stack([np.bincount(at, back[passage, d], len(used)) for d in range(dimension)], 1)
            step(output, mean.T @ chance, squares[1])
            step(bias, chance.sum(axis=0), squares[2])
            square = squares[0][used]
            step(own, gradient, square)
            embeddings[used], squares[0][used] = own, square
    return ToxicityModel(embeddings, output, bias, sizes, bits, words)


def toxicity_of(model: ToxicityModel, spark, text: Column) -> Column:
    """Column with the probability that a text is toxic; null and empty texts have one too."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.7) -> DataFrame:
    """(id, score, predicted) of every row of ``docs``; predicted is 1 from ``threshold`` on."""
    scored = (docs.select(F.col(id_col), F.col(text_col).alias("text"))
              .select(F.col(id_col), toxicity_of(model, docs.sparkSession, F.col("text")).alias("score")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
