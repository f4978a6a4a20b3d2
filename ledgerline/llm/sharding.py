"""Sharding with linked documents kept together, by balanced label propagation.

Documents that share a link group should share a shard.  Every document starts in a hashed
shard; in each round the groups find the shard most of their members are in, and members move
there as far as the shard's quota has room.  Groups that never found room gather in the end all the
same.  A last pass lines the documents up by shard and group and cuts the line evenly: row counts
then differ by one at most, at most one group is cut at each border, and a group larger than a shard
fills as many shards as it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_index
from ..tables import read_table
from .staging import staged


def _votes(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members per group and shard, and the shard that each group lying in several wishes for."""
    votes = members.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("votes"))
    wishes = votes.groupBy("link").agg(
        F.max_by("shard", F.struct("votes", F.xxhash64("link", "shard"))).alias("wish"),
        F.count(F.lit(1)).alias("places")).where("places > 1").select("link", "wish")
    return votes, wishes


def _moved(members: DataFrame, granted: DataFrame) -> DataFrame:
    return staged(members.join(granted, "link", "left")
                  .select("row", "link", F.coalesce("wish", "shard").alias("shard")), "shard-labels")


def propagate_labels(members: DataFrame, shards: int, quota: float, rounds: int) -> DataFrame:
    """Move linked documents (``row``, ``link``, ``shard``) towards their groups' shards.

    ``quota`` is how many linked documents a shard may hold.  Of the groups that want a shard
    with too little room, a hashed share as large as the room moves; the others wait.  After the
    last round all groups that are still split gather without regard to the quota, so every group
    ends with one label.
    """
    for n in range(rounds):
        here = members.groupBy("shard").agg(F.count(F.lit(1)).alias("held"))
        votes, wishes = _votes(members)
        moves = (votes.join(wishes, "link").where("shard <> wish")
                 .groupBy("wish").agg(F.sum("votes").alias("coming")))
        # At most one row per shard.
        room = (here.join(moves, here["shard"] == moves["wish"])
                .select("wish", (F.greatest(F.lit(quota) - F.col("held"), F.lit(0.0))
                                 / F.col("coming")).alias("room")))
        granted = (wishes.join(F.broadcast(room), "wish")
                   .where(F.pmod(F.xxhash64(F.lit(n), "link"), F.lit(1_000_000)) < F.col("room") * 1_000_000)
                   .select("link", "wish"))
        members = _moved(members, granted)
    return _moved(members, _votes(members)[1])


def assign_shards(docs: DataFrame, link_column: str, shards: int = 16, rounds: int = 3,
                  id_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0) added.

    Documents with the same value in ``link_column`` are linked; null links nothing.  Rows with
    a null id, or that repeat one, are placed like any other; an empty table gives an empty
    result.  Meant for narrow tables: ``docs`` is written once, so leave the texts out.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "documents-to-shard")
    total = rows.count()
    first = F.pmod(F.xxhash64(F.col(id_column), F.col("_row")), F.lit(shards)).cast("int")
    linked = (rows.where(F.col(link_column).isNotNull()).groupBy(link_column)
              .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col(link_column).alias("link")))
    members = staged(rows.select(F.col("_row").alias("row"), F.col(link_column).alias("link"),
                                 first.alias("shard")).join(linked, "link", "left_semi"), "linked-documents")
    labels = propagate_labels(members, shards, total / shards, rounds)
    placed = (rows.join(labels.select(F.col("row").alias("_row"), F.col("shard").alias("_label"),
                                      F.col("link").alias("_link")), "_row", "left")
              .withColumn("_label", F.coalesce("_label", first)))
    line = global_index(placed, ["_label", "_link", id_column, "_row"], "_place")
    small, larger = divmod(total, shards)  # the first `larger` shards hold one row more
    place, edge = F.col("_place") - 1, larger * (small + 1)
    shard = F.when(place < edge, F.floor(place / (small + 1))).otherwise(
        larger + F.floor((place - edge) / max(small, 1)))
    slot = F.when(place < edge, place % (small + 1)).otherwise((place - edge) % max(small, 1))
    return (line.withColumn("shard", shard.cast("int")).withColumn("slot", slot.cast("bigint"))
            .drop("_row", "_label", "_link", "_place"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spread all documents over 16 shards of equal row counts, copies of a text together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_digest"))
    return assign_shards(docs, "text_digest").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
