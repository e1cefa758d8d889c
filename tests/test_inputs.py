"""Odd inputs: long rule lists, header names with dots, unread tables and trailing newlines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from labrev.config import DATE_LAYOUTS_SETTING, LIST_INTL_COUNTRY, BusinessRules
from labrev.functions.dates import parse_timestamp
from labrev.operators.labels import parse_order_dates
from labrev.plans import jobs
from labrev.sources.dump import ingest_order_dump
from tests import builders
from tests.conftest import data_dir


def test_rule_lists_may_be_long(spark):
    names = spark.range(10_001).select(F.lit(LIST_INTL_COUNTRY).alias("list_name"), F.concat(F.lit("C"), "id").alias("list_value"))
    rows = spark.createDataFrame([("C10000",), ("c1",), (None,)], "country string")
    marked = BusinessRules.from_table(names).mark(rows, "country", {"listed": LIST_INTL_COUNTRY})
    assert {(r.country, r.listed) for r in marked.collect()} == {("C10000", True), ("c1", False), (None, False)}


def test_a_date_with_a_newline_is_not_read(spark):
    rows = spark.createDataFrame([("03-12-2025\n",), ("03-12-2025",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp(F.col("t"))).collect()] == [True, False]


def test_a_new_date_layout_is_a_setting(spark):
    dump = builders.dump(spark, [{"order_created_date": "2025.12.03 10:30"}])
    assert parse_order_dates(dump).first().order_ts is None
    spark.conf.set(DATE_LAYOUTS_SETTING, "d-M-yyyy,yyyy.MM.dd")
    try:
        assert parse_order_dates(dump).first().order_ts == datetime(2025, 12, 3, 10, 30)
    finally:
        spark.conf.unset(DATE_LAYOUTS_SETTING)


def test_extra_column_with_a_dot_passes_through(spark):
    dump = spark.read.parquet(f"{data_dir('sf0.001')}/order_dump.parquet").withColumn("Ref. No", F.lit("7"))
    assert ingest_order_dump(dump).select("`Ref. No`").first()[0] == "7"


def test_a_job_opens_only_its_own_tables(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.001')}/creator_lookup.parquet").write.parquet(str(tmp_path / "creator_lookup.parquet"))
    assert jobs.creator_territory_map(spark, str(tmp_path)).count() > 0
