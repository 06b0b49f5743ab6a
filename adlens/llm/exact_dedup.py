"""Exact deduplication with a separate way for heavy hitters.

Texts are compared by their SHA-256 digests. A frequent-items sketch (the
Misra-Gries family) names the digests that may hold more than a small share of
all rows. Their true sizes and winners are then counted exactly; at most
``TRACKED_DIGESTS`` rows result, which are broadcast, so the copies of a heavy
text are decided where they are read. All other digests have few copies each
and go through an ordinary shuffle.

Of equal texts the row with the largest ``doc_id`` stays; a null ``doc_id``
loses to any other. A null text equals the empty text. Rows that are equal in
text and ``doc_id`` are copies too: ``drop_copies`` keeps one of them, while
``copy_groups`` cannot tell them apart and marks all as kept. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import materialize

# Digests that the sketch returns, and counters that it keeps for them.
HEAVY_DIGESTS = 1_000
TRACKED_DIGESTS = 10_000


def _digests(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.sha2(text, 256).alias("digest"))


def heavy_winners(digests: DataFrame) -> DataFrame:
    """Exact ``digest, keep_id, group_size`` of the digests that the sketch finds frequent."""
    frequent = digests.agg(F.expr(f"approx_top_k(digest, {HEAVY_DIGESTS}, {TRACKED_DIGESTS})").alias("top")).select(
        F.explode("top.item").alias("digest")
    )
    return (
        digests.join(F.broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    digests = materialize(_digests(docs), "digests")
    heavy = materialize(heavy_winners(digests), "heavy-winners")
    decided = digests.join(F.broadcast(heavy), "digest")
    group = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(heavy), "digest", "left_anti").select(
        "digest",
        "doc_id",
        F.max("doc_id").over(group).alias("keep_id"),
        F.count("*").over(group).alias("group_size"),
    )
    return decided.unionByName(rest).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Losing copies of heavy texts are dropped before the shuffle.
    """
    heavy = materialize(heavy_winners(materialize(_digests(docs), "digests")), "heavy-winners")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = docs.select(F.struct("*").alias("row"), "doc_id", F.sha2(text, 256).alias("digest"))
    left = marked.join(F.broadcast(heavy), "digest", "left").where(
        F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    order = Window.partitionBy("digest").orderBy(F.col("doc_id").desc_nulls_last())
    return left.withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*")
