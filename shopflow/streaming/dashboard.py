"""Rerun the dashboard's reports whenever readers change their filter selection.

Selection changes (request_id, requested_at, category, brand, start_date,
end_date) arrive as a stream. The fact is reduced once to its daily slices
(``shopflow.operators.requests``), which stay cached; each micro-batch of
changes is answered in one set-based pass over them. The answers are appended
to a Parquet sink, one row of headline totals per selection change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.requests import daily_slices, kpis_of_slices

SELECTION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])


def start_selection_stream(spark: SparkSession, landing: str, fact: DataFrame, sink: str, checkpoint: str,
                           selections_per_batch: int = 16, available_now: bool = True) -> StreamingQuery:
    """Answer each streamed selection change with its headline totals."""
    slices = daily_slices(fact).persist()
    changes = (spark.readStream.schema(SELECTION_SCHEMA)
               .option("maxFilesPerTrigger", selections_per_batch)
               .parquet(landing))

    def answer(batch: DataFrame, epoch_id: int) -> None:
        answers = (kpis_of_slices(batch, slices)
                   .join(batch.select("request_id", "requested_at", "category", "brand", "start_date", "end_date"),
                         "request_id")
                   .withColumn("batch_id", F.lit(epoch_id).cast("bigint")))
        # One folder per micro-batch, overwritten if the batch is replayed.
        answers.write.mode("overwrite").parquet(f"{sink}/batch={epoch_id}")

    writer = changes.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
