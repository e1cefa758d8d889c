"""Locating the report's input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from labrev.config import BusinessRules
from labrev.sources.lookups import (
    read_cancelled_patients,
    read_creator_lookup,
    read_physician_lookup,
    read_rule_lists,
)


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet``; works for local paths and URIs alike."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet (a file or a folder of files) under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class ReportInputs:
    """The five input tables of a report run; each is opened when a job first asks for it.

    ``order_dump`` takes the place of the folder's dump, for one that was exported elsewhere.
    """

    def __init__(self, spark: SparkSession, data_dir: str, order_dump: DataFrame | None = None):
        self._read = lambda name: order_dump if name == "order_dump" and order_dump is not None else read_table(spark, data_dir, name)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "ReportInputs":
        return cls(spark, data_dir)

    @cached_property
    def order_dump(self) -> DataFrame:
        return self._read("order_dump")

    @cached_property
    def creator_lookup(self) -> DataFrame:
        return read_creator_lookup(self._read("creator_lookup"))

    @cached_property
    def physician_lookup(self) -> DataFrame:
        return read_physician_lookup(self._read("physician_lookup"))

    @cached_property
    def cancelled_patients(self) -> DataFrame:
        return read_cancelled_patients(self._read("cancelled_patients"))

    @cached_property
    def rules(self) -> BusinessRules:
        return BusinessRules.from_table(read_rule_lists(self._read("rule_lists")))
