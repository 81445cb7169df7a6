"""From raw documents to a sharded training corpus, stage by stage.

Every stage takes the documents that the one before it left, whole and with all
their columns.  Missing texts count as empty; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontaminate, mixing, near_copies, quality, sharding
from paddock.llm.rows import free_name
from paddock.session import join_path, materialize

SHARDS = 24


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality scorer rejects."""
    return quality.keep_good(docs, quality.fit_quality(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of near copies."""
    return near_copies.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(join_path(sf_dir, "benchmark.parquet")))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that every language gets its share of the tokens; none is lost."""
    targets = mixing.LANGUAGE_TARGETS
    models = mixing.fit_domains(docs, list(targets), "text", "lang", "doc_id")
    steps = mixing.fit_rates(mixing.add_memberships(docs, models, "text", []), list(targets.values()))
    tokens, domains = free_name(docs, "_tokens"), free_name(docs, "_domains")
    members = mixing.add_memberships(docs, models, "text", names=(tokens, domains))
    shown = mixing.repeat_rows(members, mixing.rate(F.col(domains), steps), "doc_id", least=1)
    return shown.select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard that each document goes to."""
    return sharding.assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("quality classifier", keep_good_text),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_languages),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a lake folder, storing the result of each."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
