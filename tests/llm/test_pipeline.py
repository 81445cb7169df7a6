"""The whole corpus pipeline on small tables with odd rows and unlucky column names."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from paddock.session import scratch_path

# Names that the stages might use for columns of their own.
NAMES = ["_text", "_time", "_key", "_tokens", "_domains", "_row", "_block"]


def run(spark, docs, benchmark):
    folder = scratch_path(spark, "pipeline-input")
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_pipeline_keeps_columns_of_any_name(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    for name in NAMES:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    benchmark = spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet"))
    left = run(spark, docs, benchmark)
    assert left.columns == [*docs.columns, "shard"]
    # Every row that is left is one of the input, whole.
    assert left.drop("shard").subtract(docs).isEmpty()
    shares = left.count() / docs.count(), left.select("doc_id").distinct().count() / docs.count()
    assert 0.3 < shares[1] <= 1 and shares[0] >= shares[1]
    assert left.where(~F.col("shard").between(0, corpus_pipeline.SHARDS - 1)).isEmpty()
    leaked = left.join(F.broadcast(benchmark.where("length(text) > 20")), F.contains(left["text"], benchmark["text"]))
    assert leaked.isEmpty()


def test_empty_table_stays_empty(spark, odd_dir):
    docs, benchmark = (spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).limit(0) for name in ("documents", "benchmark"))
    assert run(spark, docs, benchmark).isEmpty()
