"""Patient audits: matched, duplicated, cancelled and returning patients.

Patients are identified by their name alone, compared exactly. Every audit
de-duplicates (and so pre-aggregates) each side before joining on the name, so
a patient that recurs very often, or a placeholder name, adds one row per
distinct value to a shuffle instead of one row per order line.

The functions take optional ``keys`` (such as a report month or a territory):
the audit is then done separately within each key, and a null key value
matches a null key value.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrev.config import ntz

LINE = ("patient_name", "test_ordered", "amount")
PAIR = ("patient_name", "amount")


def semi_join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with a row of ``right`` equal on ``on``, null equal to null."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in on])
    cond = None
    for c in on:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left_semi")


def named(df: DataFrame) -> DataFrame:
    return df.where(F.col("patient_name").isNotNull())


def common_patients(accessioned: DataFrame, ordered: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null names found in both cohorts."""
    k = [*keys, "patient_name"]
    a = named(accessioned).select(*k).distinct()
    o = named(ordered).select(*k).distinct()
    return semi_join_null_safe(a, o, k)


def matched_patient_lines(accessioned: DataFrame, ordered: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct (patient, test, amount) lines from both cohorts of patients in both."""
    cols = [*keys, *LINE]
    lines = named(accessioned).select(*cols).unionByName(named(ordered).select(*cols)).distinct()
    return semi_join_null_safe(lines, common_patients(accessioned, ordered, keys), [*keys, "patient_name"])


def duplicate_patients(cohort: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct lines of every patient with more than one row in the cohort.

    Rows are counted before projection, so two lines equal in patient, test and
    amount but different elsewhere make a duplicate. The count is a grouped
    aggregate (partial per partition), never a per-patient window.
    """
    k = [*keys, "patient_name"]
    rows = named(cohort)
    repeated = rows.groupBy(*k).count().where(F.col("count") > 1).select(*k)
    lines = rows.select(*keys, *LINE).distinct()
    return semi_join_null_safe(lines, repeated, k)


def cancelled_in_ordered(ordered: DataFrame, cancelled_patients: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct (patient, amount) Ordered pairs of manually cancelled names, matched exactly."""
    names = cancelled_patients.select("patient_name").where(F.col("patient_name").isNotNull()).distinct()
    pairs = ordered.select(*keys, *PAIR).distinct()
    return pairs.join(names, "patient_name", "left_semi").select(*keys, *PAIR)


def repeat_patients(this_month: DataFrame, previous_months: DataFrame) -> DataFrame:
    """Distinct earlier (patient, amount) pairs of names that also order this month.

    The amounts are the earlier orders'. A null name this month matches a null
    name earlier.
    """
    names = this_month.select("patient_name").distinct()
    pairs = previous_months.select(*PAIR).distinct()
    return semi_join_null_safe(pairs, names, ["patient_name"])


def return_intervals(lines: DataFrame, month_start: datetime) -> DataFrame:
    """Per patient and test ordered both earlier and in the report month: line counts and the days between.

    ``gap_days`` is the number of calendar days from the last earlier order to the
    first order of the report month. A short gap points at a double booking rather
    than a genuine repeat test. One grouped aggregate counts both sides, so a name
    with very many lines adds one row to the shuffle from each task. Null names and tests are
    values of their own.
    """
    earlier, ts = F.col("order_ts") < ntz(month_start), F.col("order_ts")
    both = lines.groupBy("patient_name", "test_ordered").agg(
        F.count_if(earlier).alias("earlier_lines"),
        F.max(F.when(earlier, ts)).alias("last_earlier_order"),
        F.count_if(~earlier).alias("month_lines"),
        F.min(F.when(~earlier, ts)).alias("first_month_order"),
    )
    gap = F.datediff(F.to_date("first_month_order"), F.to_date("last_earlier_order"))
    return both.where((F.col("earlier_lines") > 0) & (F.col("month_lines") > 0)).withColumn("gap_days", gap)


def repeat_in_cohort(cohort: DataFrame, repeat: DataFrame) -> DataFrame:
    """Distinct (patient, amount) pairs of a cohort's returning patients, amounts from the cohort."""
    names = repeat.select("patient_name").distinct()
    pairs = cohort.select(*PAIR).distinct()
    return semi_join_null_safe(pairs, names, ["patient_name"])


def audit_findings(lists: dict[str, DataFrame]) -> DataFrame:
    """Stack audit lists into (audit_check, patient_name, test_ordered, amount)."""
    parts = []
    for check, df in lists.items():
        test = F.col("test_ordered") if "test_ordered" in df.columns else F.lit(None).cast("string")
        parts.append(
            df.select(
                F.lit(check).alias("audit_check"),
                F.col("patient_name"),
                test.alias("test_ordered"),
                F.col("amount"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
