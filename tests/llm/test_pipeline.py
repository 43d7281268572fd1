"""All stages, one after another, over small tables."""

from __future__ import annotations

import corpus_pipeline as pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    left = pipeline.run(spark, source)
    labels = spark.read.parquet(f"{source}/labels.parquet")
    kept = left.join(labels, "doc_id")
    assert left.columns == ["doc_id", "lang", "source", "n_tokens", "ids", "decoded"]
    assert left.select("doc_id").distinct().count() == left.count()
    assert left.join(docs, "doc_id").where(F.col("decoded") != F.col("text")).count() == 0
    share = lambda df, what: df.where(what).count() / df.count()
    assert share(kept, "toxic = 1") < 0.7 * share(labels, "toxic = 1")
    assert share(kept, "quality = 0") < share(labels, "quality = 0") / 2


def test_mixing_drops_no_civil_document(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    taken = pipeline.mix(spark, docs, source).select("doc_id", F.lit(1).alias("taken"))
    found = spark.read.parquet(f"{source}/labels.parquet").join(taken, "doc_id", "left").groupBy("toxic")
    kept = {r["toxic"]: r["kept"] for r in found.agg((F.count("taken") / F.count("*")).alias("kept")).collect()}
    assert kept[0] > 0.98 and kept[1] < 0.7


def test_stages_take_odd_and_empty_tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    text = "a quiet harbour town with many more words than the rule asks for " * 2
    odd = docs.limit(3).withColumn("text", F.lit(None).cast("string")).union(docs.limit(2)).union(docs.limit(2))
    odd = odd.union(docs.limit(1).withColumn("text", F.lit(text)).withColumn("lang", F.lit(None).cast("string")))
    for table in (odd, docs.limit(0)):
        for k, (_, stage) in enumerate(pipeline.STAGES):
            result = stage(spark, table, f"{data_dir}/odd")
            assert k == len(pipeline.STAGES) - 1 or result.schema.names == docs.schema.names
            assert result.count() <= table.count()
