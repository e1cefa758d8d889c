"""Cut a table into shards of near equal bytes with a k-d tree over its metadata.

Every node of the tree is split at the weighted median of its widest dimension,
so that rows alike in metadata share a shard. The medians come from histograms
that Spark aggregates; only one row for each node reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from labrev.session import stage_table

#: A position on a dimension has 20 bits of value and 28 bits that order ties.
_VALUE_BITS, _TIE_BITS, _STEP_BITS = 20, 28, 16
#: Rows that share one numbering task.
ROWS_PER_BLOCK = 100_000


def text_position(text: Column) -> Column:
    """A number that orders texts by their first six UTF-8 bytes; null counts as empty."""
    head = F.rpad(F.substring(F.hex(F.encode(F.coalesce(text, F.lit("")), "UTF-8")), 1, 12), 12, "0")
    return F.conv(head, 16, 10).cast("double")


def leaves_for(total_bytes: int, target_bytes: int) -> int:
    """How many shards keep each at about ``target_bytes``."""
    return max(1, -(-total_bytes // target_bytes))


def kd_shards(df: DataFrame, size: str, dimensions: dict[str, Column], leaves: int) -> DataFrame:
    """Add ``shard`` (0 to leaves - 1) and ``slot`` (0, 1, ... within the shard).

    ``size`` is a non-negative weight column; ``dimensions`` are numeric, null
    counts as the smallest value. Rows equal in all of them are spread by a hash
    of the whole row. Repeated rows are kept and each gets a slot of its own. An
    empty table gives an empty result. Columns named ``shard`` or ``slot`` are
    replaced.
    """
    spark = df.sparkSession
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    names = [f"_d{i}" for i in range(len(dimensions))]
    raw = df.select(
        *(df[f"`{c}`"] for c in kept),
        *(F.coalesce(x.cast("double"), F.lit(float("-inf"))).alias(n) for n, x in zip(names, dimensions.values(), strict=True)),
        F.xxhash64(*(F.col(f"`{c}`") for c in kept)).alias("_tie"),
    )
    rows = stage_table(spark, raw, "shard-rows")
    finite = lambda n: F.when(F.col(n) > float("-inf"), F.col(n))
    box = rows.agg(F.count("*").alias("n"), *(f(finite(n)).alias(f"{f.__name__}{n}") for n in names for f in (F.min, F.max))).first()
    tie = F.pmod("_tie", F.lit(1 << _TIE_BITS))

    def position(n: str) -> Column:
        low, high = box[f"min{n}"] or 0.0, box[f"max{n}"] or 0.0
        share = (F.greatest(F.col(n), F.lit(low)) - low) / ((high - low) or 1.0)
        return F.floor(share * ((1 << _VALUE_BITS) - 1)).cast("long") * (1 << _TIE_BITS) + tie

    placed = rows.select(
        *(F.col(f"`{c}`") for c in kept), "_tie", *(position(n).alias(n) for n in names)
    )
    cuts: dict[tuple[int, int], tuple[str, int]] = {}  # by a node's first shard and number of shards

    def node(first: int = 0, n: int = leaves) -> Column:
        """The first shard of each row's node, from the cuts so far."""
        if (first, n) not in cuts:
            return F.lit(first)
        dimension, cut = cuts[first, n]
        return F.when(F.col(dimension) > cut, node(first + n // 2, n - n // 2)).otherwise(node(first, n // 2))

    level = [(0, leaves)] if leaves > 1 else []
    while level:
        found = _medians(placed.withColumn("_node", node()), size, names, dict(level))
        cuts |= {(first, n): found.get(first, (names[0], 0)) for first, n in level}  # a node may have no rows
        halves = [half for first, n in level for half in ((first, n // 2), (first + n // 2, n - n // 2))]
        level = [(first, n) for first, n in halves if n > 1]
    sharded = placed.select(*(F.col(f"`{c}`") for c in kept), "_tie", node().cast("int").alias("shard"))
    return _numbered(sharded, kept, blocks=-(-box["n"] // (leaves * ROWS_PER_BLOCK)) + 15)


def _medians(level: DataFrame, size: str, names: list[str], open_nodes: dict[int, int]) -> dict[int, tuple[str, int]]:
    """For each open node its widest dimension and the position up to which its left part reaches."""
    level = level.where(F.col("_node").isin(list(open_nodes)))
    spread = level.groupBy("_node").agg(
        F.sum(size).alias("bytes"), *((F.max(n) - F.min(n)).alias(n) for n in names)
    )
    wide = {r["_node"]: (max(names, key=lambda n: (r[n], -names.index(n))), r["bytes"]) for r in spread.collect()}
    if not wide:
        return {}
    pick = lambda per_node: reduce(
        lambda rest, k: F.when(F.col("_node") == k, per_node(k)).otherwise(rest), wide, F.lit(None)
    )
    at = level.select("_node", size, pick(lambda k: F.col(wide[k][0])).alias("at"))
    prefix = dict.fromkeys(wide, 0)
    left = {k: wide[k][1] * (open_nodes[k] // 2) / open_nodes[k] for k in wide}
    for shift in range(_VALUE_BITS + _TIE_BITS - _STEP_BITS, -1, -_STEP_BITS):
        # The bins of one step: at most 65,536 for each node.
        bins = (
            at.where(F.shiftright("at", shift + _STEP_BITS) == pick(lambda k: F.lit(prefix[k])))
            .groupBy("_node", F.shiftright("at", shift).alias("bin"))
            .agg(F.sum(size).alias("bytes"))
        )
        upto = F.sum("bytes").over(W.partitionBy("_node").orderBy("bin"))
        reached = bins.withColumn("upto", upto).where(F.col("upto") >= pick(lambda k: F.lit(float(left[k]))))
        for r in reached.groupBy("_node").agg(F.min_by(F.struct("bin", "bytes", "upto"), "bin").alias("b")).collect():
            k, below = r["_node"], r["b"]["upto"] - r["b"]["bytes"]
            # At the end, the row that crosses the median goes to the nearer side.
            nearer = shift == 0 and r["b"]["upto"] - left[k] > left[k] - below
            prefix[k] = r["b"]["bin"] - nearer
            left[k] -= below
    return {k: (wide[k][0], prefix[k]) for k in wide}


def _numbered(sharded: DataFrame, kept: list[str], blocks: int) -> DataFrame:
    """Number each shard's rows from 0 in blocks, so that no task holds a whole shard."""
    rows = sharded.withColumn("_block", F.pmod(F.shiftright("_tie", 20), F.lit(blocks)).cast("int"))
    counts = rows.groupBy("shard", "_block").count()
    before = F.sum("count").over(W.partitionBy("shard").orderBy("_block")) - F.col("count")
    offsets = counts.select("shard", "_block", before.alias("_before"))
    own = F.row_number().over(W.partitionBy("shard", "_block").orderBy("_tie")) - 1
    return (
        rows.withColumn("_own", own)
        .join(offsets, ["shard", "_block"])
        .select(*(F.col(f"`{c}`") for c in kept), "shard", (F.col("_before") + F.col("_own")).cast("long").alias("slot"))
    )
