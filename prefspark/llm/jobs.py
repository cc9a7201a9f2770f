"""Runnable corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``<name>.parquet``. Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .alignment import align_tokenizers
from .common import fold, read_table
from .decontamination import find_benchmark_passages
from .divergence import audit_sources
from .language import predict_languages, train_language_model
from .mixing import mix_documents
from .neighbours import nearest_neighbours
from .packing import pack_documents
from .repeats import remove_repeats
from .secrets import find_secrets, listed, text_key
from .sharding import shard_documents
from .simhash import near_duplicates
from .token_counts import count_tokens
from .toxicity import score_toxicity, train_toxicity_model


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. Documents of fold 1 of 3 are held out of training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    learn = (docs.select("doc_id", "text").where(fold("doc_id", 3) != 1)
             .join(labels.select("doc_id", "toxic").where(fold("doc_id", 3) != 1), "doc_id"))
    scored = score_toxicity(docs, train_toxicity_model(learn))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. Documents of fold 0 of 5 are held out of training."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(fold("doc_id", 5) != 0))
    return (predict_languages(docs, model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into 4096-token sequences, with a checksum of each piece's ids."""
    docs = read_table(spark, folder, "documents")
    packed = pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and its similarity."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts; equal texts share a shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = shard_documents(read_table(spark, folder, "documents"), F.xxhash64(text), 16, carry={
        "size": (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long"), "text_crc32": F.crc32(text)})
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, positions, and how many look live."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    told = found.select("text_key", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), F.size("live").cast("long").alias("n_live"))
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(told, "text_key").drop("text_key")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur twice are gone."""
    done = remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th embedding, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    found = align_tokenizers(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                             tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's wording lies from the other sources of its language, and by which terms."""
    return audit_sources(read_table(spark, folder, "documents"))


def curriculum(sources: DataFrame) -> DataFrame:
    """Weight schedules of ``sources`` by name, null last: falling, level and rising, with areas 3, 1 and 2."""
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) % 3
    shape = lambda start, end: F.array(F.lit(float(start)), F.lit(float(end)))
    return sources.select("source", F.when(order == 1, shape(4, 2)).when(order == 2, shape(1, 1))
                          .otherwise(shape(1, 3)).alias("weights"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix of half as many words again as all documents have, none used more than twice."""
    docs = read_table(spark, folder, "documents")
    return mix_documents(docs, curriculum(docs.select("source").distinct()), share=1.5, most=2.0)
