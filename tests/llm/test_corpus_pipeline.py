from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from pitwall.llm.jobs import near_duplicate_groups, quality_verdicts


def test_each_stage_works_on_what_the_last_one_kept(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = documents = spark.read.parquet(f"{root}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == documents.columns and docs.schema == documents.schema
        counts.append(docs.count())
    assert counts[0] == quality_verdicts(spark, root).where("kept").count()
    assert counts[0] > counts[1] == counts[2]
    assert near_duplicate_groups(spark, root).count() == documents.count()


def test_packed_tokens_add_up(spark, data_dir):
    packed = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    rows = packed.selectExpr("length", "octet_length(ids) size").collect()
    assert rows and all(r.size == 4 * r.length for r in rows)


CLASHING = "row_key string, passes string, spans string, stats string, terms string, component_id string, doc string, stratum string"


@pytest.mark.parametrize("rows", [0, 300])
def test_stages_take_odd_rows_and_clashing_columns(spark, data_dir, rows):
    root = os.path.join(data_dir, "sf0.001")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    odd = [(1, None, None, None, None), (1, None, None, None, None), (2, "", "en", "a", 0), (None, "word " * 80, "en", None, 400),
           (None, "word " * 80, "en", None, 400)]
    docs = documents.unionByName(documents.limit(5)).unionByName(spark.createDataFrame(odd, documents.schema)).limit(rows)
    for column in CLASHING.split(", "):
        docs = docs.withColumn(column.split()[0], F.lit("kept"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.isEmpty() == (rows == 0), name
        if name != "packing":
            assert docs.columns == columns
            assert docs.where("row_key != 'kept' or passes != 'kept' or spans != 'kept' or terms != 'kept' or doc != 'kept'").isEmpty()
