"""The catch table maintained from the ledger read as a stream.

New files of the ledger's folder are read as a Structured Streaming source with
the declared schema, and each micro-batch is merged into the catch table from
``foreachBatch``: a later version of a record replaces its earlier
contribution, copies count once, and groups left empty disappear.  The first
batch makes the whole table, so it needn't look for the years and areas that
its records touch.

Progress (offsets and finished batches) is kept in the query's checkpoint
folder.  After a stop, Spark replays the unfinished batch.  A merge computes
the partitions that it touches from the ledger itself, so a replay writes the
same rows again and the final table equals the batch extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from catchrank import config, schemas
from catchrank.plans.incremental import build_catch, merge_postings
from catchrank.sources.files import read_table


def ledger_stream(spark: SparkSession, ledger_dir: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """Ledger Parquet files of ``ledger_dir`` as a stream, oldest file first."""
    return (spark.readStream.schema(schemas.LEDGER)
            .option("maxBytesPerTrigger", batch_bytes)
            .option("latestFirst", False)
            .parquet(ledger_dir))


def start_catch_stream(spark: SparkSession, ledger_dir: str, register: DataFrame, catch_path: str,
                       checkpoint_dir: str, batch_bytes: int = 64 << 30,
                       years: tuple[int, int] = config.EXTRACT_YEARS,
                       areas: tuple[str, ...] = config.EXTRACT_AREAS,
                       available_now: bool = True) -> StreamingQuery:
    """Start merging the ledger stream into the catch table at ``catch_path``.

    With ``available_now`` the query consumes what is there in batches and
    stops; otherwise it keeps running and picks up new files.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        ledger = read_table(spark, ledger_dir, schemas.LEDGER)
        if batch_id == 0:
            build_catch(catch_path, ledger, register, years, areas)
        else:
            merge_postings(catch_path, batch, ledger, register, years, areas)

    writer = (ledger_stream(spark, ledger_dir, batch_bytes).writeStream
              .foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
