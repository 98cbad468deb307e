"""Detect duplicate accounts, which inflate the learner count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.matching.components import link_within_groups, with_component
from studyloom.operators.skew import salted_lookup_join
from studyloom.sources.scratch import materialize


def duplicate_account_clusters(accounts: DataFrame) -> DataFrame:
    """Cluster each person's accounts, using their minimum ``user_id`` as the cluster id.

    Accounts are linked if they share an email, or share both its local part and a birthdate. The
    graph's nodes are addresses rather than accounts, so a heavily shared address costs no more than
    any other. An account whose email has no local part forms a singleton cluster.
    """
    details = materialize(accounts.select("user_id", "email", "birthdate"))
    has_mailbox = F.instr("email", "@") > 1
    matchable = details.filter(has_mailbox).withColumn(
        "mailbox", F.substring_index("email", "@", 1)
    )
    edges = link_within_groups(matchable, "email", ["mailbox", "birthdate"])
    members = materialize(
        with_component(matchable, "email", edges).select("user_id", "component")
    )
    clusters = members.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    singletons = details.filter(~has_mailbox).select(
        "user_id", F.col("user_id").alias("cluster_id"), F.lit(1).alias("cluster_size")
    )
    clustered = salted_lookup_join(
        members, clusters, "component", spread_by=["user_id"]
    )
    return clustered.drop("component").unionByName(singletons)
