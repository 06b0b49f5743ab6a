"""Groups cut into tiles of bounded size, for comparing all members of a group block by block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.lookups import bounded_broadcast


def with_slices(rows: DataFrame, keys: list[str], item: str, size: int) -> DataFrame:
    """Add ``slices``, the parts that a row's group is cut into, and ``slice``, the row's own part.

    Groups of up to ``size`` rows stay whole. Larger ones are cut by a hash of
    ``item``, so that a part holds about ``size`` rows at most.
    """
    large = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("int").alias("slices")).where("slices > 1")
    cut = rows.join(bounded_broadcast(large), keys, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    return cut.withColumn("slice", F.pmod(F.xxhash64(item), F.col("slices")).cast("int"))
