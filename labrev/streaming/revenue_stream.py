"""Keep the adjusted month-to-date revenue summary current while dump files land.

Each micro-batch is enriched as in the batch report and reduced to the lines of
the Accessioned and Ordered cohorts. Spark's state store remembers which lines
and amounts have been seen, so a repeated line counts once, whenever it lands. What
is new in a batch is added to a table with one row per patient, and the summary
is one aggregate over that table. A batch thus reads its own files and one row per
patient, never the earlier lines.

Spark replays an unfinished batch after a restart with the same input files and
the state from before it. The replay writes a further attempt with the same rows
into the batch's folder, based on the batches before it, so no line is lost or
counted twice, and a half-written attempt is never read. Nothing is deleted or
overwritten: readers take the newest committed summary. The state is that of one
report period; a new period starts with folders of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from labrev.config import BusinessRules, ReportPeriod
from labrev.functions.money import total
from labrev.operators.cohorts import accessioned_condition, is_billable_service, ordered_condition
from labrev.operators.totals import with_adjusted_total
from labrev.sources.sinks import exists, list_children
from labrev.streaming.enrich_stream import enrichment_stream, read_dump_stream

SUCCESS = "_SUCCESS"

# What is counted once per patient: whole lines of either cohort, (test, amount) over both
# cohorts and over Ordered alone, and amounts in Ordered.
ACCESSIONED_LINE, ORDERED_LINE, ANY_TEST, ORDERED_TEST, ORDERED_AMOUNT = (
    "accessioned_line", "ordered_line", "any_test", "ordered_test", "ordered_amount",
)
_LINES = (ACCESSIONED_LINE, ORDERED_LINE)
_KINDS = (*_LINES, ANY_TEST, ORDERED_TEST, ORDERED_AMOUNT)


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id:012d}"


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write ``df`` into a new folder under ``folder``; all committed attempts there hold the same rows."""
    target = f"{folder}/attempt-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return target


def newest_committed(spark: SparkSession, base: str, before: int | None = None) -> str | None:
    """A committed attempt of the newest batch that has one, among those before ``before`` if given."""
    for batch in sorted(list_children(spark, base), reverse=True):
        if before is not None and f"{base}/{batch}" >= _batch_folder(base, before):
            continue
        for attempt in list_children(spark, f"{base}/{batch}"):
            if exists(spark, f"{base}/{batch}/{attempt}/{SUCCESS}"):
                return f"{base}/{batch}/{attempt}"
    return None


def first_seen(enriched: DataFrame, period: ReportPeriod) -> DataFrame:
    """(patient_name, amount, kind) for each thing to count that no earlier batch of the stream held.

    A line is known by a digest of all its columns. The grouped aggregate combines
    repeats within each task first, so a line that recurs very often does not burden
    one task.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))

    def counted(kind: str, test: Column | None = None, line: Column | None = None) -> Column:
        test, line = (F.lit(None) if c is None else c for c in (test, line))
        return F.struct(F.lit(kind).alias("kind"), test.cast("string").alias("test"), line.cast("binary").alias("line"))

    test, line = F.col("test_ordered"), F.col("_line")
    accessioned = F.array(counted(ACCESSIONED_LINE, line=line), counted(ANY_TEST, test))
    ordered = F.array(
        counted(ORDERED_LINE, line=line), counted(ANY_TEST, test), counted(ORDERED_TEST, test), counted(ORDERED_AMOUNT)
    )
    cohort = F.when(accessioned_condition(period), accessioned).when(ordered_condition(period), ordered)
    return (
        enriched.where(period.in_period(F.col("order_ts")) & is_billable_service())
        .withColumn("_line", digest)
        .select("patient_name", "amount", F.explode(cohort).alias("counted"), F.current_timestamp().alias("batch_time"))
        .groupBy("patient_name", "amount", "counted.kind", "counted.test", "counted.line")
        .agg(F.min("batch_time").alias("first"), F.max("batch_time").alias("last"))
        .where("first = last")
        .select("patient_name", "amount", "kind")
    )


def add_to_patients(patients: DataFrame | None, new: DataFrame) -> DataFrame:
    """One row per patient, null included: line counts and a sum for each kind, with ``new`` added."""
    is_kind = {kind: F.col("kind") == kind for kind in _KINDS}
    added = new.groupBy("patient_name").agg(
        *[F.count_if(is_kind[kind]).alias(f"{kind}_count") for kind in _LINES],
        *[total(F.when(is_kind[kind], F.col("amount"))).alias(f"{kind}_sum") for kind in _KINDS],
    )
    if patients is None:
        return added
    return patients.unionByName(added).groupBy("patient_name").agg(
        *[F.sum(f"{kind}_count").alias(f"{kind}_count") for kind in _LINES],
        *[total(F.col(f"{kind}_sum")).alias(f"{kind}_sum") for kind in _KINDS],
    )


def summary_of_patients(patients: DataFrame, cancelled_patients: DataFrame) -> DataFrame:
    """The adjusted revenue summary; a missing name counts in the totals but is never deducted."""
    names = cancelled_patients.select("patient_name").distinct().withColumn("cancelled", F.lit(True))
    named = F.col("patient_name").isNotNull()
    in_both = (F.col(f"{ACCESSIONED_LINE}_count") > 0) & (F.col(f"{ORDERED_LINE}_count") > 0)
    sums = patients.join(names, "patient_name", "left").agg(
        total(F.col(f"{ACCESSIONED_LINE}_sum")).alias("accessioned_total"),
        total(F.col(f"{ORDERED_LINE}_sum")).alias("ordered_total"),
        total(F.when(named & in_both, F.col(f"{ANY_TEST}_sum"))).alias("matched_total"),
        total(F.when(F.col("cancelled"), F.col(f"{ORDERED_AMOUNT}_sum"))).alias("cancelled_total"),
        total(F.when(named & (F.col(f"{ORDERED_LINE}_count") > 1), F.col(f"{ORDERED_TEST}_sum"))).alias("duplicate_total"),
    )
    return with_adjusted_total(sums)


def start_revenue_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    creator_lookup: DataFrame,
    physician_lookup: DataFrame,
    rules: BusinessRules,
    cancelled_patients: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    period: ReportPeriod | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that refreshes ``<state_dir>/summary`` after every batch."""
    period = period or ReportPeriod()
    stream = read_dump_stream(spark, landing_dir, schema, max_files_per_trigger)
    new = first_seen(enrichment_stream(stream, creator_lookup, physician_lookup, rules), period)
    patients_base, summary_base = f"{state_dir}/patients", f"{state_dir}/summary"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch is computed again too: that is what brings the state store up to it.
        earlier = newest_committed(spark, patients_base, before=batch_id)
        patients = add_to_patients(spark.read.parquet(earlier) if earlier else None, batch)
        written = spark.read.parquet(write_attempt(patients, _batch_folder(patients_base, batch_id)))
        write_attempt(summary_of_patients(written, cancelled_patients), _batch_folder(summary_base, batch_id))

    writer = new.writeStream.outputMode("update").foreachBatch(refresh).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The summary written after the newest committed batch."""
    newest = newest_committed(spark, f"{state_dir}/summary")
    if newest is None:
        raise FileNotFoundError(f"no committed summary under {state_dir}")
    return spark.read.parquet(newest)
