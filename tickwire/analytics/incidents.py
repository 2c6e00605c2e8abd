"""Group related heap episodes into incidents to avoid duplicate alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    posexplode,
    struct,
)

from tickwire.functions.clock import MINUTE, add_seconds
from tickwire.operators.identity import attach_identity
from tickwire.scale.components import connected_components
from tickwire.scale.joins import skew_aware_join
from tickwire.scale.sliced import max_agg, sliced_window, time_slice
from tickwire.schemas import EMITTER_KEY
from tickwire.storage.folders import materialize


def _build_edges(episodes: DataFrame, max_gap: int) -> DataFrame:
    """Build a sparse edge list connecting episodes within `max_gap` seconds that share an application or host.

    The earlier episode with the latest end time is within range of every earlier episode that the current one
    is. One edge to it per application and per host therefore gives the same connectivity as all pairs.
    """
    scoped_episodes = episodes.select(
        "first_seq",
        "started_at",
        "ended_at",
        posexplode(array("app_id", "host")).alias("scope", "place"),
    ).filter(col("place").isNotNull())
    latest_end_agg = {"earlier": max_agg(struct("ended_at", "first_seq"))}
    with_earlier = sliced_window(
        scoped_episodes,
        ["scope", "place"],
        time_slice("started_at", MINUTE),
        ["started_at", "first_seq"],
        preceding=latest_end_agg,
    )
    within_gap = with_earlier.filter(
        col("started_at") <= add_seconds("earlier.ended_at", max_gap)
    )
    return within_gap.select("first_seq", col("earlier.first_seq").alias("earlier_seq"))


def incident_groups(
    episodes: DataFrame, emitters: DataFrame, max_gap: int = MINUTE
) -> DataFrame:
    """Assign each episode to an incident and attach that incident's counts and time range.

    An incident is a connected component. Two episodes are linked if they share an application or host and are
    at most `max_gap` seconds apart.
    """
    with_identity = attach_identity(episodes, emitters)
    episodes = materialize(
        with_identity.select(
            "first_seq", *EMITTER_KEY, "host", "started_at", "ended_at"
        )
    )
    components = connected_components(
        _build_edges(episodes, max_gap)
    ).withColumnRenamed("node", "first_seq")
    incident_id = coalesce("component", "first_seq")
    members = episodes.join(components, "first_seq", "left").withColumn(
        "incident_id", incident_id
    )
    incident_aggs = {
        "episodes": count("*"),
        "applications": count_distinct("app_id"),
        "hosts": count_distinct("host"),
        "incident_start": F.min("started_at"),
        "incident_end": F.max("ended_at"),
    }
    incidents = members.groupBy("incident_id").agg(
        *(expr.alias(name) for name, expr in incident_aggs.items())
    )
    return skew_aware_join(members, incidents, ["incident_id"]).select(
        "first_seq", *EMITTER_KEY, "incident_id", *incident_aggs
    )
