"""Apply product-API fetches to the stored catalog continuously, as they land.

Landed fetches are read as a file stream in landing (seq) order; each
micro-batch goes through the same run-by-run catalog ingest as the batch
job. The store records every applied fetch, so a restarted stream neither
reapplies nor skips one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.plans.ingest import ingest_api_fetches
from shopflow.sources.store import TableStore

FETCH_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def start_catalog_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                         fetches_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream landed API fetches from ``landing`` into stored products."""
    fetches = (spark.readStream.schema(FETCH_SCHEMA)
               .option("maxFilesPerTrigger", fetches_per_batch)
               .parquet(landing))

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        ingest_api_fetches(store, batch)

    writer = fetches.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
