"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and works on all that the one
before it kept.  All but the last return the columns of ``docs``.  ``run``
writes each stage's result to the shared folder, so a lost executor or a failed
stage doesn't cost the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jobs, rule_list, simhash, unigram
from strata.llm.digests import DigestIndex
from strata.llm.texts import only_rows, row_keys, stored
from strata.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from labelled ones."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return rule_list.judge(docs, rule_list.learn_rules(docs, labels)).where("kept").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    path = run_dir(spark, "digest_index")
    index = DigestIndex(spark, path.rsplit("/", 1)[-1].replace("-", "_"), path)
    return only_rows(docs, index.add(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group linked by SimHash: three-word shingles, three bits at most."""
    groups = simhash.near_duplicates(docs, shingle=3, radius=3)
    return only_rows(docs, groups.where("keeper = struct(key, tie)"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the target mixture takes them."""
    rates = jobs.mixing_rates(spark, docs, source_dir).where("copies > 0").select("key", "tie", "copies")
    keyed = docs.select(F.struct("*").alias("row"), *row_keys())
    taken = keyed.join(rates.dropDuplicates(["key", "tie"]), ["key", "tie"])
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """SentencePiece ids of each document and the text that they decode to."""
    return unigram.tokenize(docs, jobs.pieces()).select("doc_id", "lang", "source", "n_tokens", "ids", "decoded")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.split()[0].lower())
    return docs
