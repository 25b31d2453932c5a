"""Components over classes of equal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import checkpointed


def class_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, first) per class and (src, dst) links between classes to (node, component_id).

    ``first`` is the class's smallest row id; ``component_id`` the smallest one that links reach.
    """
    found = connected_components(links)
    labelled = classes.select("node", "first").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return checkpointed(labelled.join(smallest, "component").select("node", "component_id"))
