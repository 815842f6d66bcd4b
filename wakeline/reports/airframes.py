"""Link airframes and their registrations across ICAO address changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lower,
    size,
)

from wakeline.functions.text import normalize_identifier
from wakeline.operators.components import connected_components
from wakeline.operators.lookup import Lookup
from wakeline.operators.ordering import first_n_per_group
from wakeline.scratch import materialize

# A registration shared by more addresses than this is treated as a placeholder, such as PENDING.
MAX_ADDRESSES_PER_REGISTRATION = 10


def airframe_identity_groups(history: DataFrame) -> DataFrame:
    """Group ICAO addresses that are transitively linked by shared registrations across all dumps.

    The group ID is the minimum address in the group. An unlinked address forms a singleton group.
    """
    registrations = history.select(
        lower("icao").alias("icao"), normalize_identifier("registration").alias("mark")
    ).distinct()
    # One address over the limit is enough to detect a placeholder, so cap the collected list at limit + 1.
    address_lists = (
        first_n_per_group(
            registrations.dropna(),
            ["mark"],
            ["icao"],
            MAX_ADDRESSES_PER_REGISTRATION + 1,
            "place",
        )
        .groupBy("mark")
        .agg(collect_list("icao").alias("holders"))
        .filter(size("holders") <= MAX_ADDRESSES_PER_REGISTRATION)
        .select(array_min("holders").alias("icao"), "holders")
    )
    address_lists = materialize(address_lists, "mark-holders")
    edges = address_lists.select(
        col("icao").alias("a"), explode("holders").alias("b")
    ).filter("a <> b")
    members = (
        history.select(lower("icao").alias("icao"))
        .distinct()
        .join(connected_components(edges).toDF("icao", "component"), "icao", "left")
        .join(
            address_lists.groupBy("icao").agg(count("*").alias("n_marks")),
            "icao",
            "left",
        )
        .select("icao", coalesce("component", "icao").alias("component"), "n_marks")
        .fillna(0, "n_marks")
    )
    members = materialize(members, "group-members")
    groups = members.groupBy("component").agg(
        F.min("icao").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("n_marks").alias("n_registrations"),
    )
    return (
        Lookup(groups, ["component"])
        .attach_to(members)
        .select("icao", "group_id", "group_size", "n_registrations")
    )
