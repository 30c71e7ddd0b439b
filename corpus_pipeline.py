"""The corpus pipeline: from raw documents to a mix of clean, distinct ones.

``STAGES`` lists (name, function). Each function takes (spark, docs, folder), works on all documents
that the stage before it kept, and returns them with the same columns; the last one returns the mix.
``folder`` holds the labels and the benchmark. Rows with a null id or text are documents like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import jobs
from vitrine.llm.decontaminate import benchmark_hits, is_contaminated
from vitrine.llm.mixing import by_order, mix_sources
from vitrine.llm.ngram_join import near_duplicates
from vitrine.llm.quality_model import score_quality, train_quality_model
from vitrine.llm.secrets import find_secrets, mask
from vitrine.llm.tables import saved, small_side, text_id


def _same_document(docs: DataFrame, keys: DataFrame) -> Column:
    """Join condition between documents and rows (id, text_id); equal ids with different texts differ."""
    return docs["doc_id"].eqNullSafe(keys["id"]) & (text_id(docs["text"]) == keys["text_id"])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines score as low quality; those without words go too."""
    labels = jobs.table(spark, folder, "labels")
    model = train_quality_model(docs, labels.where(~jobs.held_out(F.col("doc_id"))))
    scored = score_quality(docs, model, {c: F.col(f"`{c}`") for c in docs.columns}, F.col("text"), "quality of the lines")
    return scored.where(F.col("quality of the lines") >= jobs.LEAST_QUALITY).drop("quality of the lines")


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates (five words, 80 %)."""
    linked = near_duplicates(docs).where("n_links > 0").groupBy("group", "id", "text_id").count()
    best = linked.groupBy("group").agg(F.min(F.struct("id", "text_id")).alias("best"))
    judged = linked.join(best, "group").withColumn("stays", F.struct("id", "text_id").eqNullSafe(F.col("best")))
    judged = saved(judged.where("count > 1 or not stays").select("id", "text_id", "stays"), "copies")
    repeated = judged.where("stays")  # the same row several times: one of them stays
    judged, repeated = small_side(judged), small_side(repeated)
    return docs.join(judged, _same_document(docs, judged), "left_anti").unionByName(
        docs.join(repeated, _same_document(docs, repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    hits = benchmark_hits(docs, jobs.table(spark, folder, "benchmark"))
    found = saved(hits.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("id", "text_id"), "contaminated")
    found = small_side(found)
    return docs.join(found, _same_document(docs, found), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace live-looking credentials in texts; widely copied examples stay. ``n_chars``, where there is one, follows the text."""
    found = find_secrets(docs, F.col("doc_id"), F.col("source")).where(F.size("live") > 0)
    found = saved(found.select("id", "text_id", "live").dropDuplicates(["id", "text_id"]), "live")
    text = F.when(found["live"].isNull(), docs["text"]).otherwise(mask(docs["text"], found["live"]))
    masked = docs.join(found, _same_document(docs, found), "left")
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(found["live"].isNull(), docs["n_chars"]).otherwise(F.length(text).cast("long"))
    return masked.select(*(changed.get(c, docs[f"`{c}`"]).alias(c) for c in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document it uses, with ``pieces`` (slot, first_word, n_words) in order.

    Slots order the whole mix. Repeated rows each get the pieces of all of them.
    """
    pieces = mix_sources(docs, by_order(jobs.SOURCE_WEIGHTS)).where("slot is not null").groupBy("id", "text_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", "first_word", "n_words"))).alias("pieces"))
    return docs.join(pieces, _same_document(docs, pieces)).select(*(docs[f"`{c}`"] for c in docs.columns), pieces["pieces"])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_distinct_documents),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written and read again."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
