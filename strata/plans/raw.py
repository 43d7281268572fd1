"""Access to the six raw feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.schemas import FEEDS


class RawTables:
    """The six raw tables as DataFrames, columns in declared order and types.

    Tables are given either as DataFrames or as a folder of
    ``<name>.parquet`` tables; folder tables are opened on first use, so a
    query only analyses the tables it reads.
    """

    def __init__(self, spark: SparkSession | None = None, source_dir: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(FEEDS)
        if unknown:
            raise ValueError(f"unknown raw tables: {sorted(unknown)}")
        self._spark = spark
        self._dir = source_dir.rstrip("/") if source_dir else None
        self._frames = dict(frames)

    def get(self, name: str) -> DataFrame:
        if name not in FEEDS:
            raise KeyError(name)
        if name not in self._frames:
            if self._dir is None:
                raise KeyError(f"raw table {name} was not given")
            self._frames[name] = self._spark.read.schema(FEEDS[name]).parquet(f"{self._dir}/{name}.parquet")
        return self._frames[name]

    def items(self):
        return [(n, self.get(n)) for n in FEEDS]

    crm_cust_info = property(lambda self: self.get("crm_cust_info"))
    crm_prd_info = property(lambda self: self.get("crm_prd_info"))
    crm_sales_details = property(lambda self: self.get("crm_sales_details"))
    erp_cust_az12 = property(lambda self: self.get("erp_cust_az12"))
    erp_loc_a101 = property(lambda self: self.get("erp_loc_a101"))
    erp_px_cat_g1v2 = property(lambda self: self.get("erp_px_cat_g1v2"))


def read_raw(spark: SparkSession, source_dir: str) -> RawTables:
    """The six feeds stored as ``<source_dir>/<feed>.parquet``.

    Each table is read with its declared schema, so no footer-scanning job
    infers one; reading is lazy, and column pruning and filters reach each
    Parquet scan.
    """
    return RawTables(spark, source_dir)
