"""Group investigators into connected components by shared team membership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domewatch.functions.values import team_names
from domewatch.operators.components import connected_components
from domewatch.operators.skew import skew_join


def investigator_groups(observations: DataFrame) -> DataFrame:
    """Label each investigator with the name and size of their connected component.

    A component is named after its lexicographically first member. Linking each team member to the
    lead produces the same components as linking all pairs.
    """
    teams = observations.select("investigators").distinct()
    edges = teams.select(team_names(F.col("investigators")).alias("names")).select(
        F.get("names", 0).alias("a"), F.explode("names").alias("b")
    )
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, ["component"]).select(
        F.col("node").alias("investigator"), "group_name", "group_size"
    )
