"""Connected components over group memberships, without emitting pairs.

Nodes belong to keys (a body digest, a target name); two nodes are linked when
they share a key.  Instead of pairing the members of a key, labels propagate
through the bipartite node–key graph: each key takes the smallest label of its
members and each node the smallest label of its keys, until nothing changes.
Every round is two partially aggregated ``groupBy`` steps and is checkpointed,
so lineage stays short.  The component id is the smallest node in it.

A key with many members is split into parts, so handing its label back to them
does not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A part of a key holds about one in so many memberships, so fewer keys than this are split.
SHARES = 1000


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``nodes`` (column ``node``).

    ``memberships`` has columns ``node, key``; memberships of unknown nodes are ignored.
    Labels only decrease, so the rounds end; their number is bounded by the
    longest shortest path inside a component.
    """
    members = memberships.join(nodes, "node", "left_semi").select("node", "key").distinct().checkpoint()
    share = members.count() // SHARES + 1
    large = (members.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > share)
             .select("key", F.ceil(F.col("n") / share).alias("parts")))
    members = (members.join(F.broadcast(large), "key", "left")
               .select("node", "key", F.coalesce("parts", F.lit(1)).alias("parts"))
               .withColumn("part", F.pmod(F.xxhash64("node"), "parts")).checkpoint())
    label = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        key_label = (members.join(label, "node").groupBy("key", "parts").agg(F.min("label").alias("kl"))
                     .select("key", "kl", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
        offer = members.join(key_label, ["key", "part"]).groupBy("node").agg(F.min("kl").alias("offer"))
        updated = (label.join(offer, "node", "left")
                   .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"),
                           (F.col("offer") < F.col("label")).alias("moved"))
                   .checkpoint())
        moved = updated.where("moved").limit(1).count()
        label = updated.select("node", "label")
        if not moved:
            return label.withColumnRenamed("label", "component")
