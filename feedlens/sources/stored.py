"""Tables that a job itself maintains and that its first run finds missing."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if there is no file at that path.

    A partitioned write of no rows leaves a folder without files. Any other failure, such as an unreadable table, is raised: a caller that merges
    into the table must not take it for a new one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of `schema` of the table at `path`; no rows if nothing was stored there."""
    found = read_if_present(spark, path)
    names = [field.name for field in StructType.fromDDL(schema)]
    return spark.createDataFrame([], schema) if found is None else found.select(*names)
