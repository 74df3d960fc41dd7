"""Readers for the six input tables, each with its declared schema.

Tables live in one folder as ``<folder>/<name>.parquet``.  Reading with a
declared schema keeps types stable whatever the files say, and lets Catalyst
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from catchrank import schemas
from catchrank.operators.relational import clean_names
from catchrank.sources.files import csv_text

LEDGER = "catch_ledger"
REGISTER = "species_register"
LIMITS = "catch_limits"
WEIGHTS = "metric_weights"
SWEEP = "sweep_weights"
SWEEP_LOOKUP = "sweep_lookup"
SUMMARY_VERSIONS = "summary_versions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read Parquet, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def lookup_scan(spark: SparkSession, path: str, schema: StructType, fmt: str | None = None) -> DataFrame:
    """Read a small hand-kept side table exported as Parquet, CSV or JSON.

    The format comes from ``fmt`` or the path's extension (Parquet when there
    is none).  Headers are found as people write them (``FMP Area`` is
    ``fmp_area``).  Every column of ``schema`` must be there, and each is cast by name to
    its declared type; other columns are left out.  A missing column is an
    error naming it, rather than a silently missing metric later on, and so is
    ``4.5`` in a column of whole numbers; ``4.0`` is 4.
    """
    kind = (fmt or path.rstrip("/").rsplit(".", 1)[-1]).lower()
    if kind == "csv":
        frame = csv_text(spark, path)
    elif kind == "json":
        frame = spark.read.json(path)
    else:
        frame = spark.read.parquet(path)
    frame = clean_names(frame)
    missing = [f.name for f in schema.fields if f.name not in frame.columns]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    return frame.select(*[_cast(frame, f) for f in schema.fields])


def _cast(frame: DataFrame, field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, IntegralType) and not isinstance(frame.schema[field.name].dataType, IntegralType):
        exact = value.cast("decimal(38,6)")
        problem = F.concat(F.lit(f"{field.name} must hold whole numbers: "), value.cast(StringType()))
        value = F.when(exact % 1 != 0, F.raise_error(problem)).otherwise(exact)
    return value.cast(field.dataType).alias(field.name)


@dataclass(frozen=True)
class Tables:
    """The input tables of one folder, read lazily with declared schemas.

    With ``exports``, the five side tables are read from that folder's
    ``<name>.csv`` instead.
    """

    spark: SparkSession
    folder: str
    exports: str | None = None

    def _side(self, name: str, schema: StructType) -> DataFrame:
        if self.exports:
            return lookup_scan(self.spark, f"{self.exports.rstrip('/')}/{name}.csv", schema)
        return read_parquet(self.spark, table_path(self.folder, name), schema)

    def ledger(self) -> DataFrame:
        return read_parquet(self.spark, table_path(self.folder, LEDGER), schemas.LEDGER)

    def register(self) -> DataFrame:
        return self._side(REGISTER, schemas.REGISTER)

    def limits(self) -> DataFrame:
        return self._side(LIMITS, schemas.LIMITS)

    def weights(self) -> DataFrame:
        return self._side(WEIGHTS, schemas.WEIGHTS)

    def sweep(self) -> DataFrame:
        # The metric columns of the sweep table are data (one per swept
        # metric), so its schema is read from the file; values become doubles.
        frame = (csv_text(self.spark, f"{self.exports.rstrip('/')}/{SWEEP}.csv") if self.exports
                 else read_parquet(self.spark, table_path(self.folder, SWEEP)))
        if "scenario" not in frame.columns:
            raise ValueError(f"{SWEEP} lacks required columns: scenario")
        metrics = [c for c in frame.columns if c != "scenario"]
        return frame.select("scenario", *[frame[m].cast("double").alias(m) for m in metrics])

    def sweep_lookup(self) -> DataFrame:
        return self._side(SWEEP_LOOKUP, schemas.SWEEP_LOOKUP)

    def summary_versions(self) -> DataFrame:
        return read_parquet(self.spark, table_path(self.folder, SUMMARY_VERSIONS), schemas.SUMMARY_VERSIONS)
