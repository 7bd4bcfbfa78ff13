"""Identity clusters: devices joined transitively through shared registered accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.functions.payload import payload_field
from adwarehouse.schema import DEVICE, REGISTER, STATUS
from adwarehouse.sources.checkpoints import materialize


def registration_links(log: DataFrame) -> DataFrame:
    """Distinct (device, account) links from stage 06 rows with both ids non-empty."""
    rows = log.where(F.col(STATUS) == REGISTER).select(
        DEVICE, payload_field("user_register").alias("account"))
    ok = (F.col(DEVICE).isNotNull() & (F.col(DEVICE) != "")
          & F.col("account").isNotNull() & (F.col("account") != ""))
    return rows.where(ok).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Least device of each device's component in the device-account graph.

    Min-label propagation with pointer jumping: accounts take the least label
    of their devices, devices the least label of their accounts, then every
    device also takes its label's own label (labels are device ids), which
    shortens long chains to about log-many rounds; it ends when no label changes. ``links`` are read in
    each round, so they should be materialized. Each round is checkpointed
    to cut the growing lineage; a label shared by a huge component is a
    skewed join key that adaptive execution splits.
    """
    labels = materialize(links.select(DEVICE).distinct().withColumn("label", F.col(DEVICE)))
    while True:
        acc = links.join(labels, DEVICE).groupBy("account").agg(F.min("label").alias("label"))
        back = links.join(acc, "account").groupBy(DEVICE).agg(F.min("label").alias("_new"))
        prop = labels.join(back, DEVICE, "left").select(
            DEVICE, F.col("label").alias("_old"), F.least("label", F.coalesce("_new", "label")).alias("label"))
        hop = labels.select(F.col(DEVICE).alias("_via"), F.col("label").alias("_hop"))
        jumped = prop.join(hop, prop["label"] == hop["_via"], "left").select(
            DEVICE, "_old", F.least("label", F.coalesce("_hop", "label")).alias("label"))
        nxt = materialize(jumped.select(DEVICE, "label", (F.col("label") < F.col("_old")).alias("_changed")))
        changed = nxt.where("_changed").limit(1).count()
        labels = nxt.select(DEVICE, "label")
        if changed == 0:
            return labels


def identity_clusters(log: DataFrame) -> DataFrame:
    """One row per linked device: its cluster (least device id) and the cluster's sizes."""
    links = materialize(registration_links(log))
    labels = connected_components(links)
    sizes_dev = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("devices"))
    sizes_acc = (links.join(labels, DEVICE).groupBy("label")
                 .agg(F.count_distinct("account").cast("bigint").alias("accounts")))
    return (labels.join(sizes_dev, "label").join(sizes_acc, "label")
            .select(DEVICE, F.col("label").alias("cluster_id"), "devices", "accounts"))
