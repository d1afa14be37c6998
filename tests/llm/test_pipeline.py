"""The corpus pipeline on tables without rows. The one text is made up for the test."""

import pytest

import corpus_pipeline

TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}


@pytest.mark.parametrize("rows", [0, 1])
def test_nothing_stops_the_pipeline_when_tables_are_empty(spark, scratch, rows):
    for name, schema in TABLES.items():
        spark.createDataFrame([(1, "a short text", "en", "s", 12)] if rows and name == "documents" else [], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert [r.text for r in corpus_pipeline.run(spark, scratch).collect()] == ["a short text"] * rows
