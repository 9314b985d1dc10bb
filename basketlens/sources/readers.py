"""Reading deliveries of invoice lines in either header dialect."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions import is_numeral, nan_to_null, parse_invoice_ts, read_number, truncate_to_long
from basketlens.schema import RAW_COLUMNS, RAW_TO_TYPED


class MissingColumnsError(ValueError):
    """A delivery lacks required columns; the message names all of them."""


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery by suffix: ``.csv`` as headered text, anything else as Parquet.

    CSV values are read as text, never inferred, so a junk quantity cannot
    change a column's type between deliveries.
    """
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"', inferSchema=False)
    return spark.read.parquet(path)


def _header_key(name: str) -> str:
    return re.sub(r"[_\s]", "", name).lower()


def normalize_headers(df: DataFrame, names: Iterable[str] = RAW_COLUMNS) -> DataFrame:
    """Rename columns to the export's headers, matching them without underscores or blanks.

    ``Customer_ID``, ``Customer ID`` and ``CustomerID`` all become ``CustomerID``.
    Columns that match no required header pass through unchanged.
    """
    wanted = {_header_key(n): n for n in names}
    renames = {}
    for c in df.columns:
        target = wanted.get(_header_key(c))
        if target is not None and target != c:
            renames[c] = target
    return df.withColumnsRenamed(renames) if renames else df


def require_columns(df: DataFrame, names: Iterable[str] = RAW_COLUMNS) -> DataFrame:
    """Fail, naming every missing column, unless ``df`` has all ``names``.

    Only the schema is inspected; no job runs.
    """
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))
    return df


def numeric_lines(df: DataFrame) -> DataFrame:
    """The lines of a delivery whose quantity, price and customer number all read as numbers.

    All others are dropped by cleaning, whatever else they hold.
    """
    texts = [c for c in ("CustomerID", "Quantity", "Price") if isinstance(df.schema[c].dataType, T.StringType)]
    for c in texts:
        df = df.where(is_numeral(F.col(c)))
    return df


def _as_number(df: DataFrame, name: str, numerals: bool):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return F.trim(F.col(name)).try_cast("double") if numerals else read_number(F.col(name))
    return nan_to_null(F.col(name).cast("double"))


def _as_timestamp(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_invoice_ts(F.col(name))
    return F.col(name).cast("timestamp_ntz")


def to_transactions(df: DataFrame, numerals: bool = False) -> DataFrame:
    """Type a delivery into the transactions schema, dropping nothing.

    Expects the export's headers (see :func:`normalize_headers`). Quantity and
    price become doubles (junk and NaN become NULL); the customer number is
    read as a number and truncated toward zero; InvoiceDate text is parsed and
    fails loudly when malformed. Text columns are kept exactly as delivered.
    Extra columns pass through after the typed ones. ``numerals`` says that
    ``df`` comes from :func:`numeric_lines`, so no number is checked again.
    """
    require_columns(df)
    typed = [
        F.col("Invoice").cast("string").alias("invoice"),
        F.col("StockCode").cast("string").alias("stock_code"),
        F.col("Description").cast("string").alias("description"),
        _as_number(df, "Quantity", numerals).alias("quantity"),
        _as_timestamp(df, "InvoiceDate").alias("invoice_ts"),
        _as_number(df, "Price", numerals).alias("price"),
        truncate_to_long(_as_number(df, "CustomerID", numerals)).alias("customer_id"),
        F.col("Country").cast("string").alias("country"),
    ]
    extra = [F.col(f"`{c}`") for c in df.columns if c not in RAW_TO_TYPED]
    return df.select(*typed, *extra)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read one delivery, check its columns first, and type it."""
    raw = normalize_headers(read_table(spark, path))
    require_columns(raw)
    return to_transactions(raw)


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, length and modification time of each file of a table; file contents are not read."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")


def table_version(spark: SparkSession, path: str) -> tuple:
    """Changes whenever a file of the table is added, removed or replaced."""
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(table_files(spark, path).agg(F.count("*"), F.sum("length"), F.sum(each)).first())
