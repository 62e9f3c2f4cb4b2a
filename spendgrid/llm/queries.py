"""The operators over the whole tables of a folder, with production parameters.

Each function takes a session and the folder that holds ``<table>.parquet`` and returns one row
per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.llm import bpe, decontaminate, labels, language, line_dedup, main_text, mixing, quality, simhash
from spendgrid.llm import token_counts, toxicity, whitening
from spendgrid.session import materialize
from spendgrid.sources.tables import table_path

TOXIC_FROM = 0.7
TOKEN_LIMIT = 512
#: Runs of anything but ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def held_out() -> Column:
    """A third of all documents, by checksum of the id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, known: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity classifier of the labels outside the held-out third."""
    sample = labels.labelled_sample(docs, known.where(~held_out()), "toxic")
    return toxicity.fit_toxicity(sample)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity by a classifier learned from ``labels``."""
    docs = _read(spark, source_dir, "documents")
    model = fit_toxicity(docs, _read(spark, source_dir, "labels"))
    return (toxicity.with_toxicity(docs, model)
            .select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with passages that an earlier one has already taken out."""
    docs = _read(spark, source_dir, "documents")
    return (line_dedup.remove_repeated_passages(docs)
            .select("doc_id", "text", F.coalesce(F.size("removed_windows"), F.lit(0)).alias("n_removed_windows"),
                    (F.col("n_chars") - F.length("text")).alias("n_removed_chars")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return (main_text.extract_main_text(_read(spark, source_dir, "pages"))
            .select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and learned rules keep it."""
    docs = _read(spark, source_dir, "documents")
    rules = quality.fit_decision_list(labels.labelled_sample(docs, _read(spark, source_dir, "labels"), "quality"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (quality.with_statistics(docs.select("doc_id", "text"))
            .select("doc_id", *quality.STATISTICS, base_failed.alias("base_failed"),
                    F.when(base_failed, 0).otherwise(quality.rejecting_rule(rules)).alias("rule"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_json: str | None = None) -> DataFrame:
    """Exact token counts, by default of ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    path = tokenizer_json or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.with_token_counts(_read(spark, source_dir, "documents"), path, TOKEN_LIMIT)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fitting_chars")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language by profiles of the documents outside the held-out third."""
    docs = _read(spark, source_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out()))
    return language.predict_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, or a whole shorter one."""
    found = decontaminate.benchmark_overlap(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash and near-duplicate group, at three bits of distance."""
    groups = simhash.near_duplicate_groups(_read(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def with_size(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    docs = with_size(_read(spark, source_dir, "documents")).select("doc_id", "source", "size")
    return mixing.curriculum(materialize(docs, "sizes")).select(
        "doc_id", "size", "source_size", "target", "taken", "positions", "progress")


def encoded_documents(spark: SparkSession, source_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, by default with
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    decoded = bpe.with_decoded_text(bpe.with_token_ids(docs, path).drop("text"), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the four leading whitened components."""
    return whitening.whitened(_read(spark, source_dir, "embeddings"))
