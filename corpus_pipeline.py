"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before has kept and the folder with the other tables. All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefspark.llm.common import read_table
from prefspark.llm.decontamination import remove_contaminated
from prefspark.llm.jobs import tokenizer_file
from prefspark.llm.language import keep_identified, train_language_model
from prefspark.llm.packing import pack_documents
from prefspark.llm.secrets import redact_secrets
from prefspark.llm.simhash import keep_one_of_each_group
from prefspark.session import checkpoint_root


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_identified(docs, train_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace live-looking secrets in the texts."""
    hidden = redact_secrets(docs)
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written before the next one reads it."""
    work = f"{checkpoint_root(spark)}/prefspark/pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
