"""Each operator of this package over the whole tables of a lake folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    alignment,
    decontaminate,
    filter_audit,
    language_model,
    main_text,
    mixing,
    near_copies,
    quality,
    sharding,
    spans,
    substrings,
    toxicity,
)
from paddock.session import join_path, stored

SHARDS = 24


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(sf_dir, f"{name}.parquet"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard if one more were added."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(docs, "doc_id", SHARDS)
    placed = sharding.assign_shards(placed, "doc_id", SHARDS + 1, "grown_shard")
    numbered = sharding.number_within_shards(placed, ["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_copy_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id among its near copies."""
    groups = stored(near_copies.near_copy_groups(_table(spark, sf_dir, "documents"), "text", ["doc_id"]))
    first = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.join(first, "root").select("doc_id", digits.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that a fifth of the labels is kept from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document and whether it is good enough to keep."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.fit_quality(docs))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("keep"))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to show each document for the languages to reach their target weights."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    domains = list(mixing.LANGUAGE_TARGETS)
    models = mixing.fit_domains(docs, domains, "text", "lang", "doc_id")
    members = stored(mixing.add_memberships(docs, models, "text", ["doc_id"]))
    steps = mixing.fit_rates(members, list(mixing.LANGUAGE_TARGETS.values()))
    shares = [F.col("domains")[k].alias(name) for k, name in enumerate(domains)]
    return members.select("doc_id", "tokens", *shares, mixing.rate(F.col("domains"), steps).alias("rate"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.find_leaks(
        _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), ["doc_id"]
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of all of them."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    vocabulary = language_model.build_vocabulary(docs)
    return language_model.score_documents(docs, vocabulary, language_model.train(docs, vocabulary), keep=["doc_id"])


def documents_without_repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the runs of sentences that an earlier one has."""
    return spans.remove_repeated_spans(_table(spark, sf_dir, "documents"))


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    return substrings.remove_repeated_strings(_table(spark, sf_dir, "documents")).drop("kept")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return main_text.add_main_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two public tokenizers cut every document, and how well their tokens match.

    ``tokenizers`` is the folder of their files, by default that of ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    aligned = alignment.align_tokens(docs, *files).drop("text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    scored = alignment.add_link_scores(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes from every language, in every order of them."""
    counts = filter_audit.count_failures(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return filter_audit.audit_filters(counts)
