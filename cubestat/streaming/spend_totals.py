"""Running spend per customer and vendor over a stream of card transactions.

Transactions land as Parquet files in a folder.  The stream keeps one state
row per (customer, vendor) in Spark's state store, checkpointed with the
stream's progress, and writes each micro-batch's updated totals to a table
keyed by batch id.  A restarted stream resumes from the checkpoint: files
already processed are not read again.  A batch replayed after a failure is
written to a fresh attempt folder with the same rows; readers take, per key,
the row of the latest batch, so a repeated batch changes nothing and no file
is ever replaced.  Late rows are never dropped: there is no
watermark, because running totals never close.

For very many keys, set ``spark.sql.streaming.stateStore.providerClass`` to
the RocksDB provider so state lives on local disk rather than the heap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from cubestat.functions.dates import parse_dmy

CARD_SCHEMA = T.StructType([
    T.StructField("cifid", T.LongType()),
    T.StructField("tran_date", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("cifid", T.LongType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("last_loaded_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


def running_spend(txns: DataFrame) -> DataFrame:
    """Totals per (customer, vendor) over rows with a valid date and an
    amount; works on a stream or a table."""
    valid = txns.filter(parse_dmy("tran_date").isNotNull() & F.col("amount").isNotNull())
    return valid.groupBy("cifid", "vendor").agg(
        F.sum("amount").alias("total_amount"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("loaded_at").alias("last_loaded_at"))


def _batch_writer(sink: str):
    def write(updates: DataFrame, batch_id: int) -> None:
        path = f"{sink}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        updates.write.mode("errorifexists").parquet(path)
    return write


def start_spend_totals(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                       files_per_batch: int = 1) -> StreamingQuery:
    """Process every file now in ``landing`` (oldest first, ``files_per_batch``
    per micro-batch) and stop; call again after new files land."""
    stream = (spark.readStream.schema(CARD_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    return (running_spend(stream).writeStream
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(_batch_writer(sink))
            .trigger(availableNow=True)
            .start())


def run_spend_totals(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                     files_per_batch: int = 1) -> None:
    """Run :func:`start_spend_totals` to completion."""
    query = start_spend_totals(spark, landing, checkpoint, sink, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Current totals: for each key, the row of the latest batch that updated it."""
    try:
        updates = spark.read.schema(TOTALS_SCHEMA).parquet(sink)
    except AnalysisException:
        # No batch has been written yet.
        updates = spark.createDataFrame([], TOTALS_SCHEMA)
    totals = F.struct("total_amount", "n_rows", "last_loaded_at")
    return updates.groupBy("cifid", "vendor").agg(F.max_by(totals, "batch_id").alias("t")).select("cifid", "vendor", "t.*")
