"""Small tables written out before they are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_work_path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Spark then knows its size before it plans a join: a small table is sent to every task and the
    large side stays where it is; with a large one, Spark may split the rows of a frequent key.
    """
    path = new_work_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
