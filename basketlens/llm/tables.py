"""Small helpers of the corpus jobs: written intermediate tables and repeatable parts of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.sources.workspace import new_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage, so a lost executor costs at most the tasks that read
    the table, and several consumers share one evaluation.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remainder(id_col: Column | str, parts: int) -> Column:
    """crc32 of the id's decimal text modulo ``parts``: a fixed split of a corpus that no other column influences."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % parts


def corpus_table(spark, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
