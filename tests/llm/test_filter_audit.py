"""The audit of filters against plain SQL, on the given tables and on made-up rows."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from paddock.llm.filter_audit import FILTER_AUDIT_SQL, audit_filters, count_failures

LONG = " ".join(f"word{i}" for i in range(120))
ROWS = [
    (1, LONG, "en"), (2, LONG, "en"), (3, LONG, None), (4, LONG, "fr"), (5, "", ""), (6, None, None), (7, "A $", "fr"),
    (8, "the " * 150, "en"), (9, "THE " * 150, "en"), (10, "a\x0bb\xa0c", "de"), (11, "THE " * 150, "de"), (12, LONG + " %", "en"),
]


def result(spark, docs, labels, **options):
    return sorted(map(tuple, audit_filters(count_failures(docs, labels, **options)).collect()))


def expected(docs, labels):
    with duckdb.connect() as db:
        db.register("documents", docs)
        db.register("labels", labels)
        return sorted(db.sql(FILTER_AUDIT_SQL).fetchall())


@pytest.mark.parametrize("most_bitmaps", [16384, 1])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_audit_equals_sql(spark, small_dir, scale, most_bitmaps):
    folder = os.path.join(os.path.dirname(small_dir), scale)
    names = [os.path.join(folder, f"{name}.parquet") for name in ("documents", "labels")]
    found = result(spark, *map(spark.read.parquet, names), most_bitmaps=most_bitmaps)
    assert len(found) % 600 == 0 and found
    assert found == expected(*map(pq.read_table, names))


def test_made_up_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(2, 1, 0), (7, 0, 1), (99, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = result(spark, docs, labels)
    assert found == expected(docs.toPandas(), labels.toPandas())
    assert {row[0] for row in found} == {"", "de", "en", "fr"}


def test_repeated_rows_missing_keys_and_no_rows(spark):
    schema = "doc_id bigint, text string, lang string, key int, fails string"
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    rows = [(1, LONG, "en", 0, "x"), (1, LONG, "en", 0, "x"), (None, LONG, "en", 0, "x"), (2, LONG, "en", 0, "x")]
    counts = count_failures(spark.createDataFrame(rows, schema), labels)
    # One text repeats another: that of document 2.
    assert {(r["fails"], r["good"], r["n"]) for r in counts.collect() if r["n"]} == {("", True, 2), ("", False, 1), ("E", False, 1)}
    assert audit_filters(count_failures(spark.createDataFrame([], schema), labels)).isEmpty()
