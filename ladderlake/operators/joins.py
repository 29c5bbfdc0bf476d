"""Tables stored between the steps of a job."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladderlake.session import new_run_dir

#: Tasks that the innermost partitions of one folder, such as the days of a league, are spread over.
NEIGHBOURS = 16


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    This cuts the lineage like a reliable checkpoint (a lost executor re-reads the table instead
    of recomputing its inputs) but costs a single job, where ``checkpoint()`` computes its input
    twice unless cached.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def partition_writer(df: DataFrame, *partition_by: str, order: tuple[str, ...] = ()) -> DataFrameWriter:
    """A writer that gives each partition one file, sorted by ``order``.

    Most of the time goes into opening files, not into rows, so the number of tasks is not left to
    the size of the data. Neighbouring partitions share a task, which makes fewer folders.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = [*partition_by[:-1], F.pmod(F.hash(partition_by[-1]), F.lit(NEIGHBOURS))] if len(partition_by) > 1 else partition_by
    return df.repartition(tasks, *near).sortWithinPartitions(*partition_by, *order).write.partitionBy(*partition_by)


def write_partitions(df: DataFrame, path: str, *partition_by: str, order: tuple[str, ...] = (), kind: str = "parquet") -> None:
    """Replace those partitions of the table at ``path`` that ``df`` has rows for."""
    writer = partition_writer(df, *partition_by, order=order).format(kind)
    try:
        # A new table has nothing to replace, so its folders needn't be moved into place one by one.
        writer.mode("error").save(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


def read_partitions(spark: SparkSession, schema: StructType | str, path: str, *partition_by: str, kind: str = "parquet") -> DataFrame:
    """The table at ``path``, stored by ``partition_by``.

    The folders above the last level are named in the call, so that Spark lists all that lies in
    them in one job; from the table's top folder it runs a job for each of them.
    """
    # The schema keeps partition values such as a league called "2024" from being read as numbers.
    reader = spark.read.schema(schema).format(kind)
    try:
        return reader.option("basePath", path).load("/".join([path, *[f"{name}=*" for name in partition_by[:-1]]]))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.schema(schema).format(kind).load(path)  # a table without rows has no such folders


def store(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return its rows as stored.

    With ``partition_by``, only the partitions that ``df`` has rows for are replaced; else the
    whole table is.
    """
    if partition_by:
        write_partitions(df, path, *partition_by)
        return read_partitions(df.sparkSession, df.schema, path, *partition_by).select(df.columns)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
