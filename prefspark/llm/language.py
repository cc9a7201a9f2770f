"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one row per language. It is fitted on a
bounded sample of labelled texts: tasks count n-grams, Spark adds the counts up, and the
driver receives one number per language and bucket. Scoring reads every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bounded_sample
from .ngrams import SPACE, Grams, chunks

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    priors: np.ndarray  # per language
    weights: np.ndarray  # language x bucket; the last bucket, of invalid n-grams, is 0
    sizes: tuple[int, ...]
    bits: int

    def predict(self, texts) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        total = np.zeros((len(texts), len(self.languages)))
        lettered = np.zeros(len(texts), dtype=bool)
        for rows, parts in chunks(texts):
            grams = Grams.of(parts, self.bits)
            np.logical_or.at(lettered, rows, np.logical_or.reduceat(grams.letters != SPACE, grams.starts))
            for n in self.sizes:
                buckets = grams.buckets(n)
                for k, row in enumerate(self.weights):
                    np.add.at(total[:, k], rows, np.add.reduceat(row[buckets], grams.starts))
        total += self.priors
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        return names, np.where(lettered, score, 0.0)


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", sample_rows: int = 20_000,
                         sizes: tuple[int, ...] = (1, 2, 3), bits: int = 16,
                         smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on about ``sample_rows`` rows that have a language.

    Rows with null text or language teach nothing. Without any row left the model knows
    no language and predicts ``und`` for every text.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = bounded_sample(rows.where("text is not null and lang is not null"), sample_rows, "id")

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            langs, contents = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for lang in dict.fromkeys(langs):
                own = [t for t, x in zip(contents, langs) if x == lang]
                texts[lang] = texts.get(lang, 0) + len(own)
                into = sums.setdefault(lang, np.zeros((1 << bits) + 1, dtype=np.int64))
                for _, parts in chunks(own):
                    grams = Grams.of(parts, bits)
                    for n in sizes:
                        into += np.bincount(grams.buckets(n), minlength=len(into))
        for lang, into in sums.items():
            into[-1] = texts[lang]  # the place of invalid n-grams carries the number of texts
            used = np.flatnonzero(into)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(into[used])], ["lang", "bucket", "n"])

    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), (1 << bits) + 1))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["bucket"].astype(int)] = counts["n"]
    texts = table[:, -1].copy()
    table += smoothing
    table[:, -1] = 0
    weights = np.log(table / table.sum(axis=1, keepdims=True), where=table > 0, out=np.zeros_like(table))
    return LanguageModel(languages, np.log(texts / max(1, texts.sum())), weights, sizes, bits)


def language_of(model: LanguageModel, spark, text: Column) -> Column:
    """Column of (lang_pred, score) for a text column.

    ``und`` with score 0 marks null texts and texts without any letter. The score of the
    others is the posterior probability of the predicted language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, score = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": score})

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)  # accents alone are no letters


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row of ``docs``."""
    found = language_of(model, docs.sparkSession, F.col("text"))
    return (docs.select(F.col(id_col), F.col(text_col).alias("text"))
            .select(F.col(id_col), found.alias("found")).select(id_col, "found.lang_pred", "found.score"))


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    min_score: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose language is recognised, with their own columns.

    Rows that go: null texts, texts without letters, and texts whose likeliest language
    has a posterior under ``min_score``.
    """
    found = language_of(model, docs.sparkSession, F.col(text_col))
    name = "__language_found"
    return (docs.withColumn(name, found)
            .where((F.col(f"{name}.lang_pred") != UNDETERMINED) & (F.col(f"{name}.score") >= min_score)).drop(name))
