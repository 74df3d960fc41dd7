"""Where jobs write, and how: table sinks, CSV reports and partitioned reports.

Written tables go under a shared folder.  It is ``spark.catchrank.output.dir``
when set, else a ``catchrank`` folder inside the cluster's
``spark.checkpoint.dir``.  Only a local session with neither setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

OUTPUT_DIR_CONF = "spark.catchrank.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for ``checkpoint()``.

    Read from the session; only a local session without one gets its own
    temporary folder.
    """
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="catchrank-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which the jobs write their tables."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{shared_dir(spark)}/catchrank"


def job_dir(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None = None) -> str:
    """Folder of the tables that one job makes from one input folder."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return (out_dir or f"{output_root(spark)}/{job}/{source}").rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize as a Parquet table in the shared folder and continue from it.

    One job writes the rows (a reliable ``checkpoint()`` would compute them
    twice), later stages read committed files, so a lost executor never
    replays the plan behind them, and the planner sees their real size.
    """
    spark = df.sparkSession
    path = f"{output_root(spark)}/_work/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return read_table(spark, path, df.schema)


def write_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Overwrite a Parquet table.

    Spark commits the files only when every task has finished, so a rerun
    after a stop writes the same table again and never adds rows twice.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Overwrite a table, then return it as read back with the same columns."""
    schema = df.schema
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, schema).select(*schema.names)


def partitioned_sink(df: DataFrame, path: str, keys: list[str] | tuple[str, ...]) -> None:
    """One folder per distinct key tuple, overwriting.

    For report tables bounded by the number of stocks: each key's rows are
    gathered into one task so that a folder holds one file.
    """
    df.repartition(*keys).write.mode("overwrite").partitionBy(*keys).parquet(path)


def csv_sink(df: DataFrame, path: str, order_by: list[str] | None = None, single_file: bool = True) -> None:
    """Overwrite a headed CSV: fields quoted as needed, missing values ``NA``,
    blanks around text kept.

    ``single_file`` gathers the rows into one task; use it for report tables
    only (one row per stock), never for ledger-sized data.
    """
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    (df.write.mode("overwrite")
       .option("header", True)
       .option("nullValue", "NA")
       .option("escape", '"')
       .option("quoteAll", False)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headed, quoted CSV; ``NA`` and empty fields are missing.

    Without a schema the types are inferred, which costs an extra pass.
    """
    reader = (spark.read.option("header", True)
              .option("nullValue", "NA")
              .option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    frame = reader.csv(path)
    strings = {f.name for f in frame.schema.fields if isinstance(f.dataType, StringType)}
    return frame.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in strings else F.col(c)
                          for c in frame.columns])


def csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed, quoted CSV as text, for tables kept by hand.

    Blanks and tabs around a value are dropped, in quoted fields too; then an
    empty value or ``NA`` is missing.
    """
    frame = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
             .option("mode", "FAILFAST").csv(path))
    trimmed = {c: F.btrim(F.col(f"`{c}`"), F.lit(" \t")) for c in frame.columns}
    return frame.select(*[F.when(~v.isin("", "NA"), v).alias(c) for c, v in trimmed.items()])
