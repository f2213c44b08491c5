"""Writing changed tables as new snapshots.

Parquet folders cannot be updated in place, and overwriting a folder that the plan still reads
destroys it. A change is therefore always written to a *new* folder: first every table, then
a ``_COMMITTED`` marker. Readers trust a folder only once the marker exists, so a job stopped
half way never exposes some tables without the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import path_exists, table_path

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{MARKER}")


def commit(spark: SparkSession, folder: str) -> None:
    """Mark ``folder`` complete. Creating one empty file is atomic on HDFS and object stores."""
    fs, hpath = _fs(spark, f"{folder.rstrip('/')}/{MARKER}")
    fs.create(hpath, False).close()


def write_table(df: DataFrame, path: str) -> None:
    """Write one table, replacing what a stopped attempt left. Id texts take half the room in zstd."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame | None]) -> None:
    """Write each named frame under ``folder`` and then commit the folder.

    The folder must not be committed yet; a table left over from a stopped attempt is replaced,
    so a retried write never appends twice.
    """
    if is_committed(spark, folder):
        raise FileExistsError(f"{folder} is already a committed snapshot")
    for name, df in tables.items():
        if df is not None:
            write_table(df, table_path(folder, name))
    commit(spark, folder)
