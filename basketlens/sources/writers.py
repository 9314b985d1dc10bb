"""Writing tables and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def write_csv_folder(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of headered CSV parts, replacing an earlier export.

    Each task writes its own part, so the export scales with the data.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .csv(path)
    )
    return path


def write_single_csv(df: DataFrame, path: str, sort_by: list[str]) -> str:
    """Write a small result as one headered CSV file sorted by ``sort_by``.

    Only for results of a bounded size (a report of a few rows): the data
    is gathered into one partition to produce one file.
    """
    (
        df.coalesce(1)
        .sortWithinPartitions(*sort_by)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .csv(path)
    )
    return path


def read_csv_export(spark, path: str, schema) -> DataFrame:
    """Read back a CSV export written by this module with its declared schema."""
    return spark.read.csv(path, header=True, escape='"', schema=schema)
