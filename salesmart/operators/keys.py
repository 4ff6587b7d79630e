"""Surrogate keys for insert-only dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_surrogate_keys(
    new_members: DataFrame,
    order_cols: list[str],
    start_after=0,
    id_col: str = "id",
    buckets: int | None = None,
) -> DataFrame:
    """Give distinct new members dense ids ``start_after + 1, start_after + 2, ...``.

    Members are spread over hash buckets of their key, numbered within each bucket
    in key order, and offset by the sizes of the buckets before them.  The work is
    distributed over the buckets, no member list passes through one task or the
    driver, and the numbering is reproducible for the same members.  Only the
    bucket-size table (``buckets`` rows) is global.
    ``start_after`` is the dimension's current maximum id (see ``max_id``).
    """
    spark = new_members.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in order_cols]
                               + [F.isnull(F.col(c)) for c in order_cols]), F.lit(buckets))
    keyed = new_members.withColumn("_bucket", bucket)
    ranked = keyed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]))
    )
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # at most `buckets` rows: a bounded, single-partition running sum
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_bucket", "_offset")
    base_col = F.lit(int(start_after))
    out = ranked.join(F.broadcast(offsets), "_bucket").withColumn(
        id_col, (base_col + F.col("_offset") + F.col("_rank")).cast("bigint")
    )
    return out.drop("_bucket", "_rank", "_offset")


def max_id(dim: DataFrame | None, id_col: str = "id") -> int:
    """Largest stored id of a dimension, 0 when it is empty or absent (one scalar)."""
    if dim is None:
        return 0
    value = dim.agg(F.max(id_col)).first()[0]
    return int(value or 0)
