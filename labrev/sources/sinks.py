"""The report sink: each run writes its tables into a folder of its own and commits it.

Layout under the report folder::

    runs/<run_id>/<table>/        one table per report table, as Parquet or CSV
    runs/<run_id>/_manifest.json  format, table names, folders and row counts
    runs/<run_id>/_COMMITTED      written last; a run without it is incomplete

A run never deletes or overwrites anything, so a stop or failure part-way
leaves the previous committed run as the current report, and a rerun simply
commits a newer folder. Readers take the newest committed run; a table that a
run did not write (an empty optional table) is absent from that run, so stale
copies from earlier runs are never read as current.
"""

from __future__ import annotations

import json
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labrev.sources.dump import CSV_OPTIONS, WHOLE_DUMP_CSV, with_display_headers

#: Formats of report tables. CSV has the headers that people know, Parquet the engine's names and types.
FORMATS = ("parquet", "csv")
COMMITTED = "_COMMITTED"
MANIFEST = "_manifest.json"


def table_folder(table_name: str) -> str:
    """A folder name for a report table: ``Problem Case`` -> ``problem_case``."""
    return re.sub(r"[^0-9a-z]+", "_", table_name.lower()).strip("_")


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent runs."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; refuses to replace an existing one."""
    fs, p = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.parquet(path) if fmt == "parquet" else spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)


class ReportRun:
    """One report run's folder: write tables into it, then commit it."""

    def __init__(self, spark: SparkSession, report_dir: str, run_id: str | None = None, fmt: str = "parquet"):
        if fmt not in FORMATS:
            raise ValueError(f"a report is written as {' or '.join(FORMATS)}, not {fmt!r}")
        self.spark = spark
        self.fmt = fmt
        self.report_dir = report_dir.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.path = f"{self.report_dir}/runs/{self.run_id}"
        self.written: list[dict] = []

    def table_path(self, table_name: str) -> str:
        return f"{self.path}/{table_folder(table_name)}"

    def write(self, table_name: str, df: DataFrame, csv_options: dict = CSV_OPTIONS) -> int:
        """Write one table (the job commits all files or none) and return its row count.

        Rows are counted in the files as written. CSV columns are counted too, as a
        reader of the files sees them: the values that are neither null nor empty.
        """
        path = self.table_path(table_name)
        entry = {"table_name": table_name, "folder": table_folder(table_name)}
        if self.fmt == "parquet":
            df.write.mode("errorifexists").parquet(path)
            entry["row_count"] = self.spark.read.parquet(path).count()
        else:
            shown = with_display_headers(df)
            shown.write.mode("errorifexists").options(**csv_options).csv(path)
            filled = [F.count_if(F.col(f"`{c}`") != "").alias(str(i)) for i, c in enumerate(shown.columns)]
            counted = _read(self.spark, path, self.fmt).agg(F.count("*").alias("rows"), *filled).first()
            entry |= {"row_count": counted["rows"], "columns": [{"header": c, "filled_values": counted[str(i)]} for i, c in enumerate(shown.columns)]}
        self.written.append(entry)
        return entry["row_count"]

    def write_and_read(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write a table that others are built from, and read it back with its types.

        Such a table holds every dump row, so as CSV it is compressed.
        """
        if self.fmt != "parquet":
            df = self.stage(table_folder(table_name), df)
        self.write(table_name, df, WHOLE_DUMP_CSV)
        return df if self.fmt != "parquet" else self.spark.read.parquet(self.table_path(table_name))

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate table inside the run and read it back, cutting the lineage."""
        path = f"{self.path}/_staged/{name}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self) -> None:
        write_text(self.spark, f"{self.path}/{MANIFEST}", json.dumps({"run_id": self.run_id, "format": self.fmt, "tables": self.written}))
        write_text(self.spark, f"{self.path}/{COMMITTED}", self.run_id)


def latest_run(spark: SparkSession, report_dir: str) -> str | None:
    """The newest committed run id under ``report_dir``, or None."""
    base = f"{report_dir.rstrip('/')}/runs"
    for run_id in reversed(list_children(spark, base)):
        if exists(spark, f"{base}/{run_id}/{COMMITTED}"):
            return run_id
    return None


def read_manifest(spark: SparkSession, report_dir: str, run_id: str | None = None) -> dict:
    run_id = run_id or latest_run(spark, report_dir)
    if run_id is None:
        raise FileNotFoundError(f"no committed report run under {report_dir}")
    return json.loads(read_text(spark, f"{report_dir.rstrip('/')}/runs/{run_id}/{MANIFEST}"))


def read_report_table(spark: SparkSession, report_dir: str, table_name: str, run_id: str | None = None) -> DataFrame:
    """A table of the newest committed run (or of ``run_id``)."""
    manifest = read_manifest(spark, report_dir, run_id)
    names = {t["table_name"]: t["folder"] for t in manifest["tables"]}
    if table_name not in names:
        raise KeyError(f"run {manifest['run_id']} wrote no table {table_name!r}")
    return _read(spark, f"{report_dir.rstrip('/')}/runs/{manifest['run_id']}/{names[table_name]}", manifest["format"])


def _manager_part(asm: Column) -> Column:
    """A folder name for each manager; rows without one have a folder of their own."""
    return F.coalesce(F.concat(F.lit("of "), asm), F.lit("none"))


def write_by_manager(df: DataFrame, path: str) -> None:
    """Write rows with ``asm`` into one folder per manager, in as many files as its rows need."""
    parted = df.withColumn("manager_part", _manager_part(F.col("asm")))
    parted.hint("rebalance", "manager_part").write.mode("errorifexists").partitionBy("manager_part").parquet(path)


def read_by_manager(spark: SparkSession, path: str, asm: str | None = None, without_manager: bool = False) -> DataFrame:
    """All rows, or only the folder of one manager or of the rows without one."""
    df = spark.read.parquet(path)
    if asm is not None or without_manager:
        df = df.where(F.col("manager_part") == _manager_part(F.lit(asm).cast("string")))
    return df.drop("manager_part")
