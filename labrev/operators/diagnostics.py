"""Data-quality and breakdown views that explain where the report's numbers come from.

Each view is a grouped aggregate. Where a derived value depends only on the
grouped text (a cleaned label, a parsed amount or date), it is computed once per
distinct text after the aggregate instead of once per dump row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrev.config import (
    LIST_INTL_COUNTRY,
    BILLABLE_PAYMENT_TYPES,
    COHORT_STATUSES,
    NA_TOKENS,
    REQUIRED_DUMP_COLUMNS,
    SERVICE,
    SERVICE_FOC,
    STATUS_ACCESSIONED,
    STATUS_ON_HOLD,
    STATUS_ORDERED,
    STATUS_PROBLEM_CASE,
    BusinessRules,
    ReportPeriod,
    ntz,
)
from labrev.functions.dates import date_layouts, parse_timestamp
from labrev.functions.money import parse_amount, total
from labrev.functions.text import contains_service, in_list, null_missing_tokens
from labrev.operators.audits import semi_join_null_safe
from labrev.operators.labels import clean_status

# The 22 columns of the order dump, in export order.
DUMP_COLUMNS = (
    *REQUIRED_DUMP_COLUMNS,
    "barcode",
    "sample_type",
    "patient_age",
    "patient_gender",
    "lab_site",
    "referral_code",
    "clinical_notes",
)


def status_label_map(ingested: DataFrame) -> DataFrame:
    """Each raw status spelling, its clean label, the cohort it can feed and its row count."""
    counts = ingested.groupBy("accession_status").agg(F.count(F.lit(1)).alias("dump_rows"))
    clean = clean_status(F.col("accession_status"))
    cohort = (
        F.when(clean == STATUS_ACCESSIONED, "Accessioned")
        .when(clean.isin(*STATUS_ORDERED), "Ordered")
        .when(clean == STATUS_PROBLEM_CASE, "Problem Case")
        .when(clean == STATUS_ON_HOLD, "On-Hold")
    )
    return counts.select("accession_status", clean.alias("status_clean"), cohort.alias("cohort"), "dump_rows")


def amount_text_audit(raw_dump: DataFrame) -> DataFrame:
    """Each raw amount text with the amount it is read as, flagged when unreadable."""
    counts = raw_dump.groupBy(F.col("amount").alias("raw_amount")).agg(F.count(F.lit(1)).alias("dump_rows"))
    raw = F.col("raw_amount")
    amount = parse_amount(null_missing_tokens(raw))
    is_token = F.coalesce(raw.isin(*NA_TOKENS), F.lit(False))
    unreadable = raw.isNotNull() & ~is_token & amount.isNull()
    return counts.select("raw_amount", amount.alias("amount"), unreadable.alias("unreadable"), "dump_rows")


def unparsed_order_dates(ingested: DataFrame) -> DataFrame:
    """Order time texts that parse to null, with the number of rows each keeps out of every cohort."""
    counts = (
        ingested.where(F.col("order_created_date").isNotNull())
        .groupBy("order_created_date")
        .agg(F.count(F.lit(1)).alias("dump_rows"))
    )
    return counts.where(parse_timestamp(F.col("order_created_date"), date_layouts(ingested.sparkSession)).isNull())


def likely_repeated(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row that occurs more than once over ``columns``, and few others.

    Only hashes are shuffled to find what repeats. Those that do are marked in a map of
    2**26 bits, in words of 64, which every executor gets; so it stays small however
    many rows repeat. A row that shares its bit with a repeated one is kept too.
    """
    slot = F.shiftrightunsigned("_hash", 38)
    word, bit = F.shiftright(slot, 6), (slot % 64).cast("int")
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    repeated = hashed.groupBy("_hash").count().where(F.col("count") > 1)
    marks = (
        repeated.select(word.alias("_word"), bit.alias("_bit"))
        .groupBy("_word")
        .agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_marks"))
    )
    marked = hashed.withColumn("_word", word).join(F.broadcast(marks), "_word")
    return marked.where(F.getbit("_marks", bit) == 1).select(*df.columns)


def duplicate_dump_rows(ingested: DataFrame) -> DataFrame:
    """Rows repeated exactly over the 22 dump columns, with their number of copies.

    Whole rows are wide, so only those that are likely to repeat are brought together and compared.
    """
    return (
        likely_repeated(ingested.select(*DUMP_COLUMNS), DUMP_COLUMNS)
        .groupBy(*DUMP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def statuses_outside_cohorts(cleaned: DataFrame, period: ReportPeriod) -> DataFrame:
    """Billable in-period lines whose clean status feeds no cohort (such as ``On Hold``)."""
    outside = ~in_list(F.col("status_clean"), COHORT_STATUSES)
    return (
        cleaned.where(period.in_period(F.col("order_ts")) & outside)
        .groupBy("status_clean")
        .agg(F.count(F.lit(1)).alias("row_count"), total(F.col("amount")).alias("amount_total"))
    )


def physician_lookup_conflicts(physician_lookup: DataFrame, ingested: DataFrame) -> DataFrame:
    """Physicians listed more than once in the lookup, with their territories and dump rows."""
    conflicts = (
        physician_lookup.groupBy(F.col("doctor_name").alias("physician_name"))
        .agg(
            F.count(F.lit(1)).alias("lookup_rows"),
            F.count_distinct(F.struct("asm", "region")).alias("territories"),
        )
        .where(F.col("lookup_rows") > 1)
    )
    dump_rows = ingested.groupBy("physician_name").agg(F.count(F.lit(1)).alias("dump_rows"))
    right = dump_rows.select(F.col("physician_name").alias("_name"), "dump_rows")
    joined = conflicts.join(right, F.col("physician_name").eqNullSafe(F.col("_name")), "left")
    return joined.select(
        "physician_name", "lookup_rows", "territories", F.coalesce("dump_rows", F.lit(0)).cast("bigint").alias("dump_rows")
    )


def creator_lookup_conflicts(creator_lookup: DataFrame) -> DataFrame:
    """Booking accounts listed more than once, with the row that wins (the first in file order)."""
    return (
        creator_lookup.groupBy(F.col("email_id").alias("created_by"))
        .agg(
            F.count(F.lit(1)).alias("lookup_rows"),
            F.min(F.struct("row_ord", "asm_name", "region")).alias("kept"),
            F.count_distinct(F.struct("asm_name", "region")).alias("territories"),
        )
        .where(F.col("lookup_rows") > 1)
        .select(
            "created_by",
            "lookup_rows",
            F.col("kept.asm_name").alias("kept_asm"),
            F.col("kept.region").alias("kept_region"),
            "territories",
        )
    )


def orders_without_territory(enriched: DataFrame) -> DataFrame:
    """Enriched rows still lacking a manager or region, by creator and physician."""
    missing_asm, missing_region = F.col("asm").isNull(), F.col("region").isNull()
    return (
        enriched.where(missing_asm | missing_region)
        .groupBy("created_by", "physician_name")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(missing_asm, 1)).alias("missing_asm"),
            F.count(F.when(missing_region, 1)).alias("missing_region"),
        )
    )


def exclusion_reason(period: ReportPeriod):
    ts = F.col("order_ts")
    return (
        F.when(ts.isNull(), "no_order_time")
        .when(ts > ntz(period.cutoff), "after_cutoff")
        .when(~F.coalesce(F.col("business_clean") == SERVICE, F.lit(False)), "not_service")
        .when(~in_list(F.col("payment_type"), BILLABLE_PAYMENT_TYPES), "not_billable")
    )


def excluded_orders_by_reason(enriched: DataFrame, period: ReportPeriod) -> DataFrame:
    """Enriched rows kept out of the cleaned orders, by their first failing condition."""
    return (
        enriched.withColumn("reason", exclusion_reason(period))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("row_count"), total(F.col("amount")).alias("amount_total"))
    )


def fanout_revenue_impact(cleaned: DataFrame, physician_lookup: DataFrame | None = None) -> DataFrame:
    """Rows and revenue counted more than once because of conflicting physician lookup rows.

    Cleaned rows are grouped by the 22 dump columns (one group per order line);
    a group of c rows counts c - 1 extra rows and (c - 1) x amount extra. Only a
    physician listed more than once in the lookup can leave several cleaned
    rows for one line (exact copies merge in the cleaned orders), so given the
    lookup, only those physicians' rows are grouped, instead of every line.
    """
    if physician_lookup is not None:
        listed_twice = (
            physician_lookup.groupBy(F.col("doctor_name").alias("physician_name"))
            .count()
            .where(F.col("count") > 1)
            .select("physician_name")
        )
        cleaned = semi_join_null_safe(cleaned, listed_twice, ["physician_name"])
    lines = cleaned.groupBy(*DUMP_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    extra = F.col("_copies") - 1
    return (
        lines.groupBy("physician_name")
        .agg(
            F.sum(extra).cast("bigint").alias("extra_rows"),
            total(F.col("amount") * extra).alias("extra_amount"),
        )
        .where(F.col("extra_rows") > 0)
    )


def cancelled_list_coverage(cancelled_patients: DataFrame, ordered: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Each cancelled name with its list entries, Ordered rows and the amount it deducts."""
    entries = cancelled_patients.groupBy("patient_name").agg(F.count(F.lit(1)).alias("list_entries"))
    names = entries.select("patient_name")
    ordered_rows = (
        ordered.join(names, "patient_name", "left_semi")
        .groupBy("patient_name")
        .agg(F.count(F.lit(1)).alias("ordered_rows"))
    )
    deducted = cancelled.groupBy("patient_name").agg(total(F.col("amount")).alias("deducted_amount"))
    return (
        entries.join(ordered_rows, "patient_name", "left")
        .join(deducted, "patient_name", "left")
        .select(
            "patient_name",
            "list_entries",
            F.coalesce("ordered_rows", F.lit(0)).cast("bigint").alias("ordered_rows"),
            F.coalesce("deducted_amount", F.lit(0)).cast("decimal(28,2)").alias("deducted_amount"),
        )
    )


def classification_breakdown(enriched: DataFrame) -> DataFrame:
    """Rows, value and null amounts per (business, payment_type) combination."""
    return enriched.groupBy("business", "payment_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        total(F.col("amount")).alias("amount_total"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("null_amounts"),
    )


def cohort_revenue_by_territory(tagged: DataFrame) -> DataFrame:
    """Lines and revenue per cohort, manager and region; null territory is its own group."""
    return tagged.groupBy("cohort", "asm", "region").agg(
        F.count(F.lit(1)).alias("lines"), total(F.col("amount")).alias("amount_total")
    )


def daily_cohort_revenue(tagged: DataFrame) -> DataFrame:
    """Lines and revenue per cohort and calendar order day."""
    return tagged.groupBy("cohort", F.to_date("order_ts").alias("order_day")).agg(
        F.count(F.lit(1)).alias("lines"), total(F.col("amount")).alias("amount_total")
    )


def free_of_charge_orders(enriched: DataFrame, period: ReportPeriod) -> DataFrame:
    """Free-of-charge lines booked in the period, by booking account, at their listed amount."""
    foc = (F.col("business") == SERVICE_FOC) | (F.col("payment_type") == "FOC")
    return (
        enriched.where(period.in_period(F.col("order_ts")) & F.coalesce(foc, F.lit(False)))
        .groupBy("created_by")
        .agg(F.count(F.lit(1)).alias("row_count"), total(F.col("amount")).alias("amount_total"))
    )


def country_rule_audit(ingested: DataFrame, rules: BusinessRules) -> DataFrame:
    """Each country spelling and whether it counts as international (exact match only)."""
    counts = ingested.groupBy("country").agg(F.count(F.lit(1)).alias("dump_rows"))
    return rules.mark(counts, "country", {"international": LIST_INTL_COUNTRY}).select("country", "international", "dump_rows")


def category_rule_audit(ingested: DataFrame) -> DataFrame:
    """Each sample category spelling and whether it counts as a service category."""
    counts = ingested.groupBy("sample_category").agg(F.count(F.lit(1)).alias("dump_rows"))
    return counts.select(
        "sample_category", contains_service(F.col("sample_category")).alias("service"), "dump_rows"
    )


def territory_fill_sources(joined_with_sources: DataFrame) -> DataFrame:
    """Rows per (asm_source, region_source): creator lookup, physician fallback or none."""
    return joined_with_sources.groupBy("asm_source", "region_source").agg(F.count(F.lit(1)).alias("row_count"))


def approx_patients_by_territory(tagged: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact lines and approximate distinct patients per cohort, manager and region.

    The distinct count is a HyperLogLog++ sketch merged across partitions, so its
    memory stays fixed however many patients a territory has.
    """
    return tagged.groupBy("cohort", "asm", "region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("patient_name", relative_error).alias("approx_patients"),
    )




# Age bands of waiting lines, in whole days from the order day to the run date.
BACKLOG_BANDS = ((0, 1, "0-1 days"), (2, 3, "2-3 days"), (4, 7, "4-7 days"), (8, None, "8+ days"))


def ordered_backlog_aging(ordered: DataFrame, period: ReportPeriod) -> DataFrame:
    """Lines still waiting to be accessioned, by how long they have waited at the run date.

    Age is the number of whole days from the order day to the run date. The cohort
    ends at the cutoff day, so a run well after it has no young lines. One row per
    age band with lines, distinct named patients and revenue.
    """
    run_date = F.lit(period.as_of.isoformat()).cast("date")
    age = F.datediff(run_date, F.to_date("order_ts"))
    band = None
    for low, high, label in BACKLOG_BANDS:
        cond = age >= low if high is None else age.between(low, high)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return (
        ordered.withColumn("age_band", band)
        .groupBy("age_band")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("patient_name").alias("patients"),
            total(F.col("amount")).alias("amount_total"),
            F.min(age).alias("min_age_days"),
            F.max(age).alias("max_age_days"),
        )
    )


def accession_turnaround_by_site(accessioned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hours from order to accession per receiving lab for the Accessioned cohort.

    A line counts once, however many territories its physician's lookup rows give
    it. Lines without an accession time are counted but have no turnaround; an
    accession stamped before the order time is counted as ``negative_lines``
    and kept in the quantiles, since it points at a clock or entry problem.
    Quantiles come from a bounded-memory sketch merged across partitions.
    """
    hours = (F.unix_timestamp("accession_ts") - F.unix_timestamp("order_ts")) / 3600.0
    lines = accessioned.drop("asm", "region").distinct()
    timed = lines.withColumn("_hours", F.when(F.col("accession_ts").isNotNull(), hours))
    quantiles = F.percentile_approx("_hours", [0.5, 0.9], accuracy)
    return (
        timed.groupBy("lab_site")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("_hours").alias("timed_lines"),
            F.count(F.when(F.col("_hours") < 0, 1)).alias("negative_lines"),
            quantiles.alias("_q"),
            F.avg("_hours").alias("mean_hours"),
        )
        .select(
            "lab_site",
            "lines",
            "timed_lines",
            "negative_lines",
            F.col("_q")[0].alias("median_hours"),
            F.col("_q")[1].alias("p90_hours"),
            "mean_hours",
        )
    )
