"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch of documents
is merged against it without shuffling what is stored: digests that it lacks
are found by a sort-merge anti-join and appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import first_row, row_keys, stored

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of ASCII white space as one space; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain, 256))


class DigestIndex:
    """For each text seen so far, the document that keeps it.

    ``name`` is the table's name in this session's catalog and ``path`` its
    folder on shared storage.  A later session that names the same folder goes
    on with the same index; it must give the same number of ``buckets``.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = BUCKETS):
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, keep_key BIGINT, keep_tie BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the texts of ``docs`` (doc_id, text) and say which rows to keep.

        Returns a row for each row of ``docs``: doc_id, keep_id (the id of the
        row that keeps this text: of the batch that first had it, the
        smallest), group_size (rows of this batch with the text), kept and
        text_sha256, and the row's keys (key, tie).  A null id comes last, and
        of repeated rows one is kept.  Adding a batch again changes nothing,
        so a failed run can be repeated.
        """
        rows = stored(
            docs.select(F.col("doc_id").cast("bigint"), *row_keys(), text_digest(F.col("text")).alias("digest"))
            .groupBy("digest", "doc_id", "key", "tie")
            .agg(F.count("*").alias("copies")),
            "digests",
        )
        groups = stored(
            rows.groupBy("digest").agg(first_row().alias("first"), F.sum("copies").alias("group_size")), "digest-groups"
        )
        known = self.spark.table(self.name)
        (
            groups.join(known.select("digest").hint("merge"), "digest", "left_anti")
            .select("digest", "first.doc_id", "first.key", "first.tie")
            .repartition(self.buckets, "digest")
            .write.insertInto(self.name)
        )
        # One stored row for each text: then both sides of the last join are
        # plain shuffles, and Spark splits the rows of a text that many have.
        keepers = stored(groups.select("digest", "group_size").join(self.spark.table(self.name), "digest"), "digest-keepers")
        is_keeper = (F.col("key") == F.col("keep_key")) & (F.col("tie") == F.col("keep_tie"))
        return (
            rows.join(keepers, "digest")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(
                "doc_id",
                "keep_id",
                "group_size",
                (is_keeper & (F.col("copy") == 1)).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"),
                "key",
                "tie",
            )
        )
