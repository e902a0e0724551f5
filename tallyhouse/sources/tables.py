"""Helpers for Parquet input tables and temporary views."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` and return it as a DataFrame.

    The view is not materialised, so a chain of views is optimised as a single query.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan before expensive per-row work. Large scans are returned unchanged.

    A scan is small if it has no more partitions than the cluster has cores. It may then be a
    single row group, which only one task can read.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df
