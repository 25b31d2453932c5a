"""Connected components of a graph given as an edge DataFrame.

Every node starts with its own id as label. Each round, a node takes the smallest label
among its neighbours and hands it on to the node that its own old label names, so that
whole groups of equal labels move together; then it jumps to its label's label. Rounds
repeat until no label changes, about log(number of nodes) rounds. Each round is a few
joins and partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_path


class _Steps:
    """Tables of one search, written to a new folder and read back.

    Spark then plans with their real sizes. The size it estimates for a checkpointed join is the
    product of both sides, which over the rounds becomes a number that fills the driver's memory.
    """

    def __init__(self, like: DataFrame):
        self.spark, self.root, self.number = like.sparkSession, new_work_path(like.sparkSession, "components"), 0

    def write(self, df: DataFrame) -> tuple[DataFrame, str]:
        path, self.number = f"{self.root}/{self.number}", self.number + 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def drop(self, path: str) -> None:
        """Remove a table that ``write`` made and no later step reads."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 1000) -> DataFrame:
    """Return (node, component) where component is the smallest node id of its component.

    Only nodes that appear in ``edges`` are returned.
    """
    steps = _Steps(edges)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    # Both directions, without repeats; self-loops carry no information. Edges are read once: if a second
    # reading gave others that link the same nodes, labels would pass some of them in one direction only.
    both, edges_path = steps.write(e.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct())
    # The first labels: what a node finds among itself and its neighbours.
    labels, labels_path = steps.write(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")))
    # Labels only ever decrease, so a round changed nothing exactly when their sum did not drop.
    total = _sum(labels)

    for _ in range(max_rounds):
        # Sort-merge joins throughout: no labels pass through the driver, and the rows of a frequent key can be split.
        near = (
            both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("near")).hint("merge"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("near").alias("near"))
        )
        # Every node has a neighbour. What it finds goes to itself and to the node named by its label.
        found = labels.hint("merge").join(near, "node").withColumn("least", F.least("label", "near"))
        hooked, hooked_path = steps.write(
            found.select(F.inline(F.array(F.struct("node", F.col("least").alias("label")), F.struct(F.col("label").alias("node"), F.col("least").alias("label")))))
            .groupBy("node").agg(F.min("label").alias("label")))
        # Pointer jumping: take the label of the label.
        target = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped, jumped_path = steps.write(hooked.join(target.hint("merge"), "label").select("node", F.col("next").alias("label")))
        steps.drop(hooked_path)
        steps.drop(labels_path)
        labels, labels_path, before, total = jumped, jumped_path, total, _sum(jumped)
        if total == before:
            steps.drop(edges_path)
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def _sum(labels: DataFrame) -> int | None:
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
