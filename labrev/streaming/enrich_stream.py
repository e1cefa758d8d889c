"""Enrich order-dump files continuously as they land in a folder.

New Parquet files in the landing folder are read as a stream, each micro-batch
is enriched exactly like the batch report (the lookups and rule lists are
static tables joined per batch), and rows are appended to a Parquet table by
Spark's file sink. The sink and the checkpoint together make the output
exactly-once: after a stop, a restart with the same checkpoint resumes at the
first unprocessed file, and readers of the table only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from labrev.config import BusinessRules
from labrev.plans.pipeline import enrich
from labrev.sources.dump import ingest_order_dump


def read_dump_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet dump files landing in ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def enrichment_stream(
    dump_stream: DataFrame, creator_lookup: DataFrame, physician_lookup: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Enriched rows of each batch; the physician lookup is sent to every executor, so that dump rows stay where they are read."""
    return enrich(ingest_order_dump(dump_stream), creator_lookup, F.broadcast(physician_lookup), rules)


def start_enrichment_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    creator_lookup: DataFrame,
    physician_lookup: DataFrame,
    rules: BusinessRules,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has landed and then stops."""
    stream = read_dump_stream(spark, landing_dir, schema, max_files_per_trigger)
    enriched = enrichment_stream(stream, creator_lookup, physician_lookup, rules)
    writer = (
        enriched.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
