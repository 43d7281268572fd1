"""A warehouse's tables in Spark's catalog.

A full refresh writes a new folder and then points the table at it, so readers
see the complete old contents until the complete new ones are there, and a
failed load changes nothing.  Merges and streams rewrite only the partitions
that they touch, so repeating one gives the same table.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@contextmanager
def _only_written_partitions(spark: SparkSession) -> Iterator[None]:
    """Makes an overwrite replace the partitions that it writes and keep the others."""
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    spark.conf.set(name, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Warehouse:
    """Parquet tables under ``folder``, named ``<layer>_<name>`` in a database of the session's catalog.

    The database is ``database``, or one named after the folder.  Its tables last
    as long as the catalog does; with a shared metastore, other sessions see them
    too.  One writer at a time may change a table.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark, self.folder = spark, folder.rstrip("/")
        plain = re.sub(r"\W+", "_", self.folder.rsplit("/", 1)[-1])
        self.database = database or f"{plain}_{sha256(self.folder.encode()).hexdigest()[:8]}"
        self._replaced: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.folder}'")

    def name(self, layer: str, name: str) -> str:
        """The table's name for SQL."""
        return f"{self.database}.{layer}_{name}"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, name))

    def table(self, layer: str, name: str) -> DataFrame:
        """The table's contents as they are now, also after a later refresh."""
        return self.spark.table(self.name(layer, name))

    def row_count(self, layer: str, name: str) -> int:
        return self.table(layer, name).count()

    def _fit(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """``df`` with the table's columns, bound by name, in its order and types."""
        fields = self.table(layer, name).schema.fields
        if wrong := {f.name for f in fields} ^ set(df.columns):
            raise ValueError(f"columns do not match {layer}.{name}: {sorted(wrong)}")
        return df.select(*[F.col(f.name).cast(f.dataType) for f in fields])

    def refresh(
        self, df: DataFrame, layer: str, name: str, counts: Mapping[str, Column] | None = None, before_commit=None
    ) -> dict[str, int]:
        """Replace a table's contents with ``df`` at once.

        Returns the number of ``rows`` and, for each of ``counts``, how many rows
        meet the condition, all counted while writing.  ``before_commit`` (no
        arguments) runs between writing and replacing.
        """
        full = self.name(layer, name)
        path = f"{self.folder}/{layer}_{name}/load-{uuid.uuid4().hex[:12]}"
        if self.exists(layer, name):
            df = self._fit(df, layer, name)
        seen = Observation(f"load_{uuid.uuid4().hex[:12]}")
        tested = [F.count_if(condition).alias(test) for test, condition in (counts or {}).items()]
        df.observe(seen, F.count("*").alias("rows"), *tested).write.option("compression", "zstd").parquet(path)
        if before_commit is not None:
            before_commit()
        if self.exists(layer, name):
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        else:
            self.spark.catalog.createTable(full, path=path, source="parquet", schema=df.schema)
        self._forget(full, path)
        return {test: int(n) for test, n in seen.get.items()}

    def _forget(self, full: str, path: str) -> None:
        """Delete contents that this object wrote, but for the last two, which readers may still use."""
        written = self._replaced.setdefault(full, [])
        written.append(path)
        if len(written) > 2:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    def replace(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace a table's contents with ``df``; returns the rows written."""
        return self.refresh(df, layer, name)["rows"]

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Add rows without truncating, binding columns by name; the first batch creates the table."""
        if self.exists(layer, name):
            self._fit(df, layer, name).write.insertInto(self.name(layer, name))
        else:
            self.replace(df, layer, name)

    def replace_parts(self, df: DataFrame, layer: str, name: str, by: Sequence[str]) -> None:
        """Replace the partitions (by the columns ``by``) that ``df`` has rows of, and keep the others.

        ``df`` may read the same table.
        """
        if not self.exists(layer, name):
            empty = self.spark.createDataFrame([], df.schema)
            path = f"{self.folder}/{layer}_{name}"
            empty.write.partitionBy(*by).option("path", path).mode("append").saveAsTable(self.name(layer, name))
        with _only_written_partitions(df.sparkSession):  # a stream's batches have a session of their own
            self._fit(df, layer, name).write.mode("overwrite").insertInto(self.name(layer, name))

    def append_batch(self, df: DataFrame, layer: str, name: str, batch_id: int) -> None:
        """Add ``df`` as the partition ``batch_id``; a batch that comes again replaces itself."""
        self.replace_parts(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), layer, name, ["batch_id"])


def conform(
    df: DataFrame,
    schema: StructType,
    widths: dict[str, int] | None = None,
) -> DataFrame:
    """Fit rows to a declared table: columns in order, cast to their types.

    ``widths`` optionally bounds text columns (in characters); a longer value
    fails the job with an error naming the column, as a bounded column would.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if widths and f.name in widths:
            w = widths[f.name]
            c = F.when(
                F.char_length(c) > w,
                F.raise_error(F.concat(F.lit(f"value too long for {f.name}({w}): "), c)),
            ).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def with_load_stamp(df: DataFrame, at: dt.datetime | str | None = None, name: str = "dwh_create_date") -> DataFrame:
    """Add the load stamp: ``at`` if given, else the local time of the query."""
    stamp = F.localtimestamp() if at is None else F.lit(at).cast("timestamp_ntz")
    return df.withColumn(name, stamp.cast("timestamp_ntz"))


def publish_view(df: DataFrame, name: str) -> None:
    """Create or replace a named view so that this session's SQL users can query ``df``."""
    df.createOrReplaceTempView(name)


def publish_lasting_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view in the catalog, which later sessions can read; it stores no rows."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
