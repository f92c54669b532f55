"""Corpus jobs as functions of (spark, data_dir), each over whole tables.

`data_dir` holds `documents`, `labels`, `pages`, `benchmark` and `embeddings` as Parquet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontamination,
    jaccard_join,
    language_model,
    licenses,
    line_quality,
    packing,
    personal_data,
    rules,
    toxicity,
    vector_codes,
    warc,
    whitening,
)
from shelfwise.llm.samples import fold


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judged(scores: DataFrame, held_out, score: str) -> DataFrame:
    """Scores with whether the document was held out of training, and the predicted label."""
    return scores.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"),
                         (F.col(score) >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.train_toxicity(docs.where(~held_out), labels)
    return judged(toxicity.score_toxicity(docs, model), held_out, "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a field that learned from two thirds of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    field = line_quality.train_quality(docs.where(~held_out), labels)
    return judged(line_quality.score_quality(docs.select("doc_id", "text"), field), held_out, "quality_score")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements, failure bits and the verdict of the current policy for every document."""
    return rules.quality_verdicts(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or by way of others."""
    return jaccard_join.similar_documents(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in a benchmark passage, and a digest of the items concerned."""
    found = decontamination.contaminated_words(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hit = decontamination.covered("spans").cast("bigint")
    return found.select("doc_id", F.col("n_words").cast("bigint").alias("n_words"), hit.alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and statements of every document, with their places."""
    found = licenses.license_statements(table(spark, data_dir, "documents"))
    phrases = F.filter("found", lambda f: f["phrase"])
    label = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda f: f["label"]))), ",")
    at = F.transform(phrases, lambda f: f["at"].cast("bigint"))
    return found.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        label(phrases).alias("base_labels"), label(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of several permitted lengths, packed from all documents."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them; a null id is written as an empty one."""
    pages = table(spark, data_dir, "pages")
    own_id = lambda c: F.nullif(F.col(c), F.lit("")).cast(pages.schema["page_id"].dataType).alias
    return (warc.read_archives(warc.archive_pages(pages).repartition(64)).where("problem is null")
            .select(own_id("record_id")("page_id"), "payload_bytes", "payload_digest", "record_type", own_id("refers_to")("refers_to")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, by a model that learned from six sevenths of them."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    scores = language_model.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the known formats' spans, and all spans."""
    found = personal_data.personal_data(table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["known"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight entry numbers, with its error, its label's error and a digest of the codebooks."""
    codes, books = vector_codes.compress(table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("l")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("l")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 main directions of all of them, one row for each direction."""
    rows, found = whitening.whiten(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    explained = F.array(*(F.lit(float(e)) for e in found.explained)).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.element_at(explained, F.col("at") + 1).alias("explained"),
                    F.lit(found.identity_error).alias("identity_error")))
