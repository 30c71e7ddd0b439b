"""Jobs that run the corpus operators over a folder of tables, with their production settings.

Each takes (spark, folder); the folder holds ``documents.parquet`` and, where used, ``labels.parquet``,
``benchmark.parquet`` and ``pages.parquet``. All return one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import personal_data, secrets
from vitrine.llm.collocations import collocations
from vitrine.llm.decontaminate import benchmark_hits, is_contaminated
from vitrine.llm.mixing import by_order, mix_sources
from vitrine.llm.ngram_join import near_duplicates
from vitrine.llm.quality_model import score_quality, train_quality_model
from vitrine.llm.quality_rules import quality_rules
from vitrine.llm.search import search
from vitrine.llm.tables import new_folder
from vitrine.llm.token_files import token_positions, write_token_ids
from vitrine.llm.tokens import token_counts
from vitrine.llm.toxicity import score_severity, train_severity
from vitrine.llm.warc import read_captures, write_warc

#: Least quality score of a document worth keeping.
LEAST_QUALITY = 0.3
SOURCE_WEIGHTS = [3, 1, 2]
TOKENIZER = "byte_bpe_50k.json"
#: The tokenizer of training files, and the id that ends each document there.
TRAINING_TOKENIZER, END_ID = "word_bpe_49k.json", 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure accuracy: one in five by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality from its lines, learned from labelled documents that aren't held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    keep = {"doc_id": F.col("doc_id"), "held_out": held_out(F.col("doc_id"))}
    return score_quality(docs, model, keep, F.col("text")).withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by 90 % similar sets of three-word shingles."""
    found = near_duplicates(table(spark, folder, "documents"), shingle_words=3, min_percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document; a document is a repository and its source the owner."""
    found = secrets.find_secrets(table(spark, folder, "documents"), F.col("doc_id"), F.col("source"))
    counts = [secrets.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind, *_ in secrets.PATTERNS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(secrets.as_text(F.col("base")), 256).alias("base_sha256"),
                        secrets.as_text(F.col("spans")).alias("spans"), secrets.as_text(F.col("live")).alias("live"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, and whether fixed limits and its language and source keep it."""
    return quality_rules(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected toxicity severity, learned from labelled documents that aren't held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train_severity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_severity(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out(F.col("doc_id"))}, F.col("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and network addresses, card and phone numbers and further personal data in each document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    strict = F.filter("spans", lambda s: s["place"] < len(personal_data.STRICT))
    counts = [secrets.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.STRICT]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(secrets.as_text(strict), 256).alias("base_sha256"),
                        secrets.as_text(F.col("spans")).alias("spans"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, by weighted sources."""
    pieces = mix_sources(table(spark, folder, "documents"), by_order(SOURCE_WEIGHTS))
    return pieces.groupBy("row", F.col("id").alias("doc_id"), "size", "source_size", "target").agg(
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("long").alias("taken")).drop("row")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark passages of 13 words or more, and of which items."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and read their captures back."""
    path = new_folder(spark, "warc")
    write_warc(table(spark, folder, "pages"), path)
    field = F.col("metadata")
    return read_captures(spark, path, with_payload=False).select(
        field["page-id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), field["revisit-of"].cast("long").alias("refers_to"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of ``limit`` tokens.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = token_counts(table(spark, folder, "documents"), file, {"doc_id": F.col("doc_id")}, F.col("text"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases of two to five words that stand together most beyond chance."""
    return collocations(table(spark, folder, "documents"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_id_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to ORC files in the shared folder; return where each stands in them.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    path = new_folder(spark, "token-ids")
    write_token_ids(table(spark, folder, "documents"), path, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TRAINING_TOKENIZER), END_ID)
    return token_positions(spark, path)
