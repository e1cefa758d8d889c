"""Patients by name: how the deductions meet, and which ones a name's spelling prevents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrev.functions.money import TOTAL_TYPE, total
from labrev.functions.text import strip_whitespace


def name_totals(accessioned: DataFrame, ordered: DataFrame, cancelled_patients: DataFrame) -> DataFrame:
    """One row per patient name of any source: its rows in each, and its Ordered amount.

    Every membership test of a name is then a comparison within one row. The sources
    are stacked and counted in one aggregate, so a placeholder name on very many lines
    adds one row for each task to the shuffle.
    """
    nothing = F.lit(None).cast("decimal(18,2)")
    tagged = lambda df, source, amount: df.select("patient_name", F.lit(source).alias("source"), amount.alias("amount"))
    stacked = (
        tagged(accessioned, "accessioned", nothing)
        .unionByName(tagged(ordered, "ordered", F.col("amount")))
        .unionByName(tagged(cancelled_patients, "cancelled", nothing))
    )
    rows = [F.count_if(F.col("source") == source).alias(f"{source}_rows") for source in ("accessioned", "ordered", "cancelled")]
    return stacked.groupBy("patient_name").agg(*rows, total(F.col("amount")).alias("ordered_amount"))


def deduction_overlap(names: DataFrame) -> DataFrame:
    """Ordered lines and revenue by which of the three deduction checks touch them.

    Takes :func:`name_totals`. Each Ordered line counts once, so the amounts add up
    to the Ordered total; no check touches lines without a name.
    """
    named = F.col("patient_name").isNotNull()
    checks = {
        "matched": named & (F.col("accessioned_rows") > 0),
        "duplicate": named & (F.col("ordered_rows") > 1),
        "cancelled": named & (F.col("cancelled_rows") > 0),
    }
    return (
        names.where(F.col("ordered_rows") > 0)
        .groupBy(*(check.alias(name) for name, check in checks.items()))
        .agg(F.sum("ordered_rows").alias("line_count"), total(F.col("ordered_amount")).alias("amount_total"))
    )


def alike_key(name: Column) -> Column:
    """Equal for names that differ in case and white space only."""
    return F.lower(F.regexp_replace(strip_whitespace(name), r"(?U)\s+", " "))


def missed_name_matches(names: DataFrame) -> DataFrame:
    """Ordered names that escape a deduction only because they are typed with other case or white space.

    Takes :func:`name_totals`. Names are compared by what is known of all spellings
    together: a check is missed if another spelling meets it and this one does not.
    """
    spelled = names.where(F.col("patient_name").isNotNull()).withColumn("key", alike_key(F.col("patient_name")))
    together = spelled.groupBy("key").agg(
        F.max("accessioned_rows").alias("any_accessioned"),
        F.max("cancelled_rows").alias("any_cancelled"),
        F.count_if(F.col("ordered_rows") > 0).alias("ordered_spellings"),
    )
    missed = {
        "missed_match": (F.col("accessioned_rows") == 0) & (F.col("any_accessioned") > 0),
        "missed_duplicate": (F.col("ordered_rows") == 1) & (F.col("ordered_spellings") > 1),
        "missed_cancellation": (F.col("cancelled_rows") == 0) & (F.col("any_cancelled") > 0),
    }
    found = spelled.where(F.col("ordered_rows") > 0).join(together, "key").withColumns(missed)
    return found.where(" OR ".join(missed)).select(
        "patient_name", *missed, "ordered_rows", F.col("ordered_amount").cast(TOTAL_TYPE).alias("ordered_amount")
    )


def namesake_deductions(lines: DataFrame) -> DataFrame:
    """Names whose deducted lines contradict each other in gender or age, with the amounts deducted.

    Takes the lines of the Accessioned and Ordered cohorts with ``cohort``. The deductions
    tell patients apart by name alone, so such a name is probably that of several people.
    Ages may lie a year apart, as a birthday can fall between two orders. A gender or age that
    cannot be read contradicts nothing, and missing names are never deducted. Equal tests
    and amounts of a name are deducted once, so they are merged first; that also leaves
    little of a placeholder name for the second step.
    """
    gender = F.lower(strip_whitespace(F.col("patient_gender")))
    age = F.regexp_extract("patient_age", r"(?U)^\s*([0-9]{1,3})\s*[Yy]?\s*$", 1).try_cast("int")
    tests = lines.where(F.col("patient_name").isNotNull()).groupBy("patient_name", "test_ordered", "amount").agg(
        F.count_if(F.col("cohort") == "Accessioned").alias("accessioned"),
        F.count_if(F.col("cohort") == "Ordered").alias("ordered"),
        F.count_if(gender.isin("m", "male")).alias("male"),
        F.count_if(gender.isin("f", "female")).alias("female"),
        F.min(age).alias("youngest"),
        F.max(age).alias("oldest"),
    )
    matched = (F.sum("accessioned") > 0) & (F.sum("ordered") > 0)
    duplicate = F.sum("ordered") > 1
    nothing = F.lit(0).cast(TOTAL_TYPE)
    found = tests.groupBy("patient_name").agg(
        ((F.sum("male") > 0) & (F.sum("female") > 0)).alias("gender_conflict"),
        F.coalesce(F.max("oldest") - F.min("youngest") > 1, F.lit(False)).alias("age_conflict"),
        F.when(matched, total(F.col("amount"))).otherwise(nothing).alias("matched_deducted"),
        F.when(duplicate, total(F.when(F.col("ordered") > 0, F.col("amount")))).otherwise(nothing).alias("duplicate_deducted"),
        (matched | duplicate).alias("deducted"),
    )
    return found.where("deducted AND (gender_conflict OR age_conflict)").drop("deducted")
