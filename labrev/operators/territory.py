"""Sales manager and region from the creator lookup, with the physician lookup as fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def creator_territory_map(creator_lookup: DataFrame) -> DataFrame:
    """One (created_by, asm, region) per booking account: the row with the smallest row_ord.

    Null e-mail counts as one key, and the first row wins even when its manager
    or region is null. Expressed as a min over (row_ord, asm, region) so the
    reduction is a partial aggregate rather than a sort of every group.
    """
    first = F.min(F.struct("row_ord", F.col("asm_name").alias("asm"), F.col("region").alias("region")))
    return (
        creator_lookup.groupBy(F.col("email_id").alias("created_by"))
        .agg(first.alias("first"))
        .select("created_by", F.col("first.asm").alias("asm"), F.col("first.region").alias("region"))
    )


def physician_territory_map(physician_lookup: DataFrame) -> DataFrame:
    """Every physician lookup row, repeats kept, as (physician_name, asm_fallback, region_fallback)."""
    return physician_lookup.select(
        F.col("doctor_name").alias("physician_name"),
        F.col("asm").cast("string").alias("asm_fallback"),
        F.col("region").cast("string").alias("region_fallback"),
    )


def join_creator_territory(dump: DataFrame, creator_map: DataFrame) -> DataFrame:
    """Attach asm and region by exact creator e-mail; a null creator matches the null key.

    The map has one row per key, so the row count never changes.
    """
    right = creator_map.select(F.col("created_by").alias("_creator_key"), "asm", "region")
    joined = dump.join(right, F.col("created_by").eqNullSafe(F.col("_creator_key")), "left")
    return joined.drop("_creator_key")


def join_physician_territory(df: DataFrame, physician_map: DataFrame) -> DataFrame:
    """Pair each row with every lookup row of its physician (null matching null).

    A physician listed k times yields k rows per order line; no match keeps the
    row once with null fallbacks.
    """
    right = physician_map.select(F.col("physician_name").alias("_physician_key"), "asm_fallback", "region_fallback")
    joined = df.join(right, F.col("physician_name").eqNullSafe(F.col("_physician_key")), "left")
    return joined.drop("_physician_key")


def fill_territory(df: DataFrame) -> DataFrame:
    """Fill a null asm or region from the physician fallback, each on its own."""
    return df.withColumns(
        {"asm": F.coalesce("asm", "asm_fallback"), "region": F.coalesce("region", "region_fallback")}
    ).drop("asm_fallback", "region_fallback")


def join_each_territory(lines: DataFrame, creator_map: DataFrame, physician_map: DataFrame) -> DataFrame:
    """Attach asm and region: a row for each different pair that a line can have.

    The same rows as joining both lookups, filling and de-duplicating, if ``lines``
    are distinct, but without comparing whole rows again. The pairs of a physician
    are an array, which is at most as long as there are pairs of manager and region.
    """
    pair = F.struct("asm_fallback", "region_fallback")
    pairs = physician_map.groupBy(F.col("physician_name").alias("_physician_key")).agg(F.collect_set(pair).alias("_pairs"))
    placed = join_creator_territory(lines, creator_map).join(pairs, F.col("physician_name").eqNullSafe(F.col("_physician_key")), "left")
    filled = F.transform(
        F.coalesce("_pairs", F.array(F.struct(F.lit(None).cast("string").alias("asm_fallback"), F.lit(None).cast("string").alias("region_fallback")))),
        lambda p: F.struct(F.coalesce("asm", p["asm_fallback"]).alias("asm"), F.coalesce("region", p["region_fallback"]).alias("region")),
    )
    each = placed.withColumn("_place", F.explode(F.array_distinct(filled)))
    return each.withColumns({c: F.col(f"_place.{c}") for c in ("asm", "region")}).drop("_physician_key", "_pairs", "_place")


def fill_sources(df: DataFrame) -> DataFrame:
    """For rows before filling: where asm and region will come from (creator, physician or none)."""

    def source(own: str, fallback: str):
        return (
            F.when(F.col(own).isNotNull(), "creator")
            .when(F.col(fallback).isNotNull(), "physician")
            .otherwise("none")
        )

    return df.withColumns(
        {"asm_source": source("asm", "asm_fallback"), "region_source": source("region", "region_fallback")}
    )
