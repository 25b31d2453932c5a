"""Files of a feed, read as a stream in the order of their arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BYTES_AT_ONCE = 64 << 20


def arriving_files(spark: SparkSession, schema: T.StructType, path: str, max_files: int | None = None) -> DataFrame:
    """The rows of the Parquet files under ``path``.

    A micro-batch takes ``max_files`` files or, by default, as many as have about ``BYTES_AT_ONCE`` together.
    Each one has a fixed cost, which is then paid for an amount of data, however small the files are.
    """
    limit = ("maxBytesPerTrigger", BYTES_AT_ONCE) if max_files is None else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(schema).option(*limit).parquet(path)
