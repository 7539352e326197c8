"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs.common import persist_table, shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of the shared location that nothing has written to yet."""
    return f"{shared_root(spark)}/feedlens/llm/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder of the shared location and return the written table.

    Later steps neither repeat the work nor depend on the executors that did it.
    The folder belongs to the session's checkpoint location and is cleared with it.
    """
    return persist_table(df, new_folder(df.sparkSession, name))


# Lets Spark remove a query's shuffle files when it has ended.
_EARLY_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Intermediate tables of one long computation, which it can drop before it ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[int, tuple[DataFrame, str]] = {}

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Like the function `stored`, but the table can be dropped."""
        folder = new_folder(self._spark, name)
        table = persist_table(df, folder)
        self._folders[id(table)] = table, folder
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this workspace has stored; nothing may read them any more."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(id(table))[1])
            path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    def drop_all(self) -> None:
        self.drop(*[table for table, _ in self._folders.values()])


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """A workspace in which shuffle files go as soon as the query that wrote them has ended.

    So disk holds what the running step needs, and not the traces of all steps before.
    """
    before = spark.conf.get(_EARLY_CLEANUP, None)
    spark.conf.set(_EARLY_CLEANUP, "true")
    try:
        yield Workspace(spark)
    finally:
        spark.conf.unset(_EARLY_CLEANUP) if before is None else spark.conf.set(_EARLY_CLEANUP, before)
