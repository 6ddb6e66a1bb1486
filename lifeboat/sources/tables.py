"""Table scans and overwrite sinks.

Tables are Parquet files or folders addressed by path, or catalog tables
addressed by ``schema.table``. Sinks replace a table whole, so a rerun with the
same input leaves exactly the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lifeboat.session import shuffles_released


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of a data folder (Parquet; filters and columns push down)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_catalog_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Scan a catalog table by its qualified name."""
    return spark.table(qualified_name)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table as read back."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_released(df.sparkSession):
        writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def land_table(df: DataFrame, schema: str, table: str, location: str, fmt: str = "parquet",
               schema_location: str | None = None) -> DataFrame:
    """Create ``schema`` when absent, then replace catalog table ``schema.table`` whole.

    The table keeps its data at ``location``, so a later session can overwrite a
    table whose folder an earlier session left behind; a new schema is placed
    at ``schema_location`` when given. Returns the table as read back from the
    catalog.
    """
    spark = df.sparkSession
    where = f" LOCATION '{schema_location}'" if schema_location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`{where}")
    name = f"`{schema}`.`{table}`"
    with shuffles_released(spark):
        df.write.format(fmt).mode("overwrite").option("path", location).saveAsTable(name)
    spark.catalog.refreshTable(f"{schema}.{table}")
    return spark.table(name)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to the table at ``path`` (small bookkeeping tables)."""
    df.write.mode("append").format(fmt).save(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
