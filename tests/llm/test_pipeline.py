"""The corpus pipeline over small tables with odd rows, and over empty ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.tables import read_table
from tessera.session import materialize

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def write_tables(folder, documents, benchmark):
    documents.write.parquet(os.path.join(folder, "documents.parquet"))
    benchmark.write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_stages_keep_clean_documents_and_drop_the_others(spark, scratch):
    given = read_table(spark, SMALL, "documents")
    benchmark = read_table(spark, SMALL, "benchmark")
    sample = given.where("length(text) > 400 AND lang IS NOT NULL").orderBy("doc_id").first()
    passage = benchmark.where("size(split(text, ' ')) > 12").orderBy("item_id").first().text
    # Made-up rows: a copy under another id, a repeated row, rows without id or text, a leaked benchmark item.
    copy, leaked = 900_001, 900_002
    odd = [
        (copy, sample.text, sample.lang, "web", 0), tuple(sample), (None, f"{sample.text} more", sample.lang, None, None),
        (900_003, None, None, None, None), (900_004, "", "en", "web", 0),
        (leaked, f"{sample.text[:300]} {passage} {sample.text[300:600]}", sample.lang, "web", 0),
    ]
    rows = given.unionByName(spark.createDataFrame(odd, given.schema)).withColumn("slot", F.lit("an extra column"))
    write_tables(scratch, rows, benchmark)

    docs, left = read_table(spark, scratch, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = materialize(stage(spark, docs, scratch), "stage")
        left[name] = {r[0] for r in docs.select("doc_id").collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == rows.columns
            assert docs.exceptAll(before).isEmpty()
    assert copy in left["language identification"] and copy not in left["near-duplicates"]
    assert not {900_003, 900_004} & left["language identification"] and None in left["source mixing"]
    assert sample.doc_id in left["near-duplicates"]
    assert leaked in left["near-duplicates"] and leaked not in left["benchmark decontamination"]
    assert left["source mixing"] == left["benchmark decontamination"]
    assert left["token ids"] == left["source mixing"] - {None}
    assert docs.count() == len(left["token ids"])
    assert {r[0] for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()} == left["token ids"]


def test_empty_tables(spark, scratch):
    tables = [read_table(spark, SMALL, name).limit(0) for name in ("documents", "benchmark")]
    write_tables(scratch, *tables)
    assert corpus_pipeline.run(spark, scratch).count() == 0
