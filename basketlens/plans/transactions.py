"""Jobs over invoice lines: ingest, clean, profile, overview.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name (``invoice_lines.parquet``, ...), and returns a DataFrame.
Jobs that write a table write it under the session's shared checkpoint
folder and return the table as read back.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import cleaning, deliveries, profiling
from basketlens.operators.quantiles import approx_quantiles
from basketlens.sources import (
    new_output_dir,
    normalize_headers,
    numeric_lines,
    read_table,
    require_columns,
    table_version,
    to_transactions,
    write_table,
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str = "invoice_lines") -> DataFrame:
    """The delivery as it arrives, headers unified, required columns checked first."""
    raw = normalize_headers(read_table(spark, table_path(data_dir, name)))
    return require_columns(raw)


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster's cores.

    A delivery written as one large row group is read by one task; parsing
    its text is the heaviest row-wise work of every job, so such a scan is
    redistributed before parsing. Inputs of many files or row groups are
    already parallel and are left alone (no extra shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def load_transactions(spark: SparkSession, data_dir: str, name: str = "invoice_lines") -> DataFrame:
    """Typed, uncleaned transactions of one delivery."""
    return to_transactions(spread_input(read_raw(spark, data_dir, name)))


CLEAN_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
    "line_total",
    "is_outlier",
    "year",
    "month",
    "day_of_week",
    "hour",
]


# Clean tables written in this application, by input folder: later jobs read
# the written table instead of parsing the text export again, until a file of
# the export changes.
_WRITTEN_CLEAN: dict[tuple[str, str], tuple[tuple, str]] = {}


def input_version(spark: SparkSession, data_dir: str) -> tuple:
    """Changes when the text export of ``data_dir`` does; results kept for reuse carry it."""
    return table_version(spark, table_path(data_dir, "invoice_lines"))


def build_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with outlier flags and calendar parts, as a lazy plan over the export."""
    lines = numeric_lines(spread_input(read_raw(spark, data_dir)))
    return cleaning.clean_transactions(to_transactions(lines, numerals=True)).select(*CLEAN_COLUMNS)


def write_clean_table(spark: SparkSession, data_dir: str, path: str) -> str:
    """Compute the fences, then parse, clean and flag the export and write the table.

    The fences need a pass over all clean lines before any line can be
    flagged. That pass reads four columns of the export and no dates or
    names, which takes less than keeping all clean lines for the second one.
    """
    return write_table(build_clean_table(spark, data_dir), path)


def clean_table_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the clean table for ``data_dir``, written once per application and version of the export."""
    key, version = (spark.sparkContext.applicationId, data_dir.rstrip("/")), input_version(spark, data_dir)
    found = _WRITTEN_CLEAN.get(key)
    if found is None or found[0] != version:
        path = write_clean_table(spark, data_dir, new_output_dir(spark, "clean_transactions"))
        found = _WRITTEN_CLEAN[key] = (version, path)
    return found[1]


def load_clean(spark: SparkSession, data_dir: str, with_outliers: bool = False) -> DataFrame:
    """The clean lines every later job reads.

    The first call in an application cleans the export and writes the clean
    table to the shared folder; later calls read that table, so scans are
    columnar, pruned and parallel, and a lost executor never forces the
    text to be parsed again. ``with_outliers`` keeps ``is_outlier`` and the
    calendar parts.
    """
    clean = spark.read.parquet(clean_table_path(spark, data_dir))
    if not with_outliers:
        clean = clean.drop("is_outlier", "year", "month", "day_of_week", "hour")
    return clean




def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and clean the text export, flag outliers, write the clean table, return it.

    Required columns are checked before any other work; unparseable
    InvoiceDate text fails the job.
    """
    return spark.read.parquet(clean_table_path(spark, data_dir))


def ingest_invoice_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both delivery dialects typed into one uncleaned transactions table, written and returned."""
    parts = []
    for name, source in (("invoice_lines", "text"), ("invoice_typed", "typed")):
        typed = to_transactions(read_raw(spark, data_dir, name))
        parts.append(typed.select(F.lit(source).alias("source"), "*"))
    combined = parts[0].unionByName(parts[1], allowMissingColumns=True)
    out = write_table(combined, new_output_dir(spark, "transactions"))
    return spark.read.parquet(out)


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ledger of both deliveries that counts re-delivered lines once, with the reason where cleaning rejects a line.

    Accepted and rejected lines are written to separate folders, ``rejected=false`` and ``rejected=true``.
    """
    feeds = [to_transactions(read_raw(spark, data_dir, name)) for name in ("invoice_lines", "invoice_typed")]
    ledger = deliveries.reconcile(feeds)
    path = new_output_dir(spark, "ledger")
    ledger.withColumn("rejected", F.col("reject_reason").isNotNull()).write.partitionBy("rejected").parquet(path)
    return spark.read.schema(ledger.schema).parquet(path).select(*ledger.columns)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(read_table(spark, table_path(data_dir, "invoice_lines")))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_count(read_table(spark, table_path(data_dir, "invoice_lines")))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cleaning_funnel(read_raw(spark, data_dir))


PREVIEW_COLUMNS = CLEAN_COLUMNS[:10]


def preview_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` clean lines in delivery order, numbered by their raw position.

    The clean lines carry their file and index in the file; a distributed
    top-``n`` on (file, index) picks them, and only then are the earlier
    files' row counts added to number them.
    """
    raw = read_raw(spark, data_dir)
    tagged = profiling.with_source_position(raw)
    typed = to_transactions(tagged)
    flagged = cleaning.flag_outliers(cleaning.clean_lines(typed))
    first = flagged.orderBy("_file", "_row_in_file").limit(n)
    offsets = profiling.file_offsets(profiling.with_source_position(raw))
    # The preview has at most n rows; the offsets table has one row per file.
    numbered = offsets.join(F.broadcast(first), "_file", "inner").withColumn(
        "row_number", (F.col("_offset") + F.col("_row_in_file")).cast("long")
    )
    return numbered.select("row_number", *PREVIEW_COLUMNS)


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartile fences of quantity and line total, with the lines outside them."""
    clean = load_clean(spark, data_dir)
    fences = cleaning.iqr_fences(clean)
    bounds = cleaning.collect_fences(fences)
    counts = clean.agg(
        *[
            F.count_if(cleaning.outside(m, *bounds.get(m, (None, None)))).alias(m)
            for m in ("quantity", "line_total")
        ]
    )
    counts_long = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).alias("outliers"))
                    for m in ("quantity", "line_total")
                ]
            )
        ).alias("c")
    ).select("c.measure", "c.outliers")
    return fences.join(counts_long, "measure", "inner").select(
        "measure", "q1", "q3", "iqr", "lower", "upper", "outliers"
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str, rank_error: float = 0.0001) -> DataFrame:
    """Quartile fences from one-pass approximate quartiles (rank error ``rank_error`` * n)."""
    clean = load_clean(spark, data_dir)
    q = approx_quantiles(clean, ["quantity", "line_total"], [0.25, 0.75], rank_error)
    wide = q.groupBy("measure").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return wide.select(
        "measure",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - 1.5 * iqr).alias("lower"),
        (F.col("q3") + 1.5 * iqr).alias("upper"),
    )


def describe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(load_clean(spark, data_dir), ["quantity", "price", "line_total"])


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.overview_metrics(load_clean(spark, data_dir, with_outliers=True))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_overview(load_clean(spark, data_dir))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.outlier_summary(load_clean(spark, data_dir, with_outliers=True))


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_monthly_activity(load_clean(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over views named like the tables.

_NUMERAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def money_sum_sql(x: str) -> str:
    """DuckDB form of :func:`basketlens.functions.money_sum`."""
    return f"CAST(sum(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(28,12))) AS DOUBLE)"


def money_mean_sql(x: str) -> str:
    """DuckDB form of :func:`basketlens.functions.money_mean`."""
    return f"({money_sum_sql(x)} / count({x}))"


def nan_to_null_sql(col: str) -> str:
    """DuckDB expression: NULL for NaN (checked on the value and its text, as some NaN bit patterns escape isnan)."""
    return f"CASE WHEN isnan({col}) OR lower(CAST({col} AS VARCHAR)) = 'nan' THEN NULL ELSE {col} END"


def _num(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), {_NUMERAL}) "
        f"AND NOT isnan(CAST(trim({col}) AS DOUBLE)) THEN CAST(trim({col}) AS DOUBLE) END"
    )


TYPED_LINES_SQL = f"""
typed AS (
  SELECT Invoice AS invoice, StockCode AS stock_code, Description AS description,
         {_num('Quantity')} AS quantity,
         CAST(strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS invoice_ts,
         {_num('Price')} AS price,
         CAST(trunc({_num('CustomerID')}) AS BIGINT) AS customer_id,
         Country AS country
  FROM invoice_lines
)"""

CLEAN_LINES_SQL = (
    "WITH"
    + TYPED_LINES_SQL
    + """,
clean AS (
  SELECT *, quantity * price AS line_total FROM typed
  WHERE customer_id IS NOT NULL
    AND NOT coalesce(starts_with(invoice, 'C'), false)
    AND quantity > 0 AND price > 0
)"""
)

FENCES_SQL = """,
quart AS (
  SELECT 'quantity' AS measure, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3 FROM clean
  UNION ALL
  SELECT 'line_total', quantile_cont(line_total, 0.25), quantile_cont(line_total, 0.75) FROM clean
),
fences AS (
  SELECT measure, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM quart
),
flagged AS (
  SELECT c.*,
    (c.quantity < fq.lower OR c.quantity > fq.upper OR c.line_total < fl.lower OR c.line_total > fl.upper) AS is_outlier
  FROM clean c, fences fq, fences fl
  WHERE fq.measure = 'quantity' AND fl.measure = 'line_total'
)"""

CLEAN_TRANSACTIONS_SQL = (
    CLEAN_LINES_SQL
    + FENCES_SQL
    + """
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
       line_total, is_outlier,
       CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(isodow(invoice_ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(invoice_ts) AS INTEGER) AS hour
FROM flagged"""
)

INGEST_INVOICE_FEEDS_SQL = f"""
SELECT 'text' AS source, Invoice AS invoice, StockCode AS stock_code, Description AS description,
       {_num('Quantity')} AS quantity,
       CAST(strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS invoice_ts,
       {_num('Price')} AS price,
       CAST(trunc({_num('CustomerID')}) AS BIGINT) AS customer_id, Country AS country
FROM invoice_lines
UNION ALL
SELECT 'typed', Invoice, StockCode, Description, CAST(Quantity AS DOUBLE),
       CAST(InvoiceDate AS TIMESTAMP),
       {nan_to_null_sql('Price')},
       CAST(trunc({nan_to_null_sql('Customer_ID')}) AS BIGINT), Country
FROM invoice_typed"""

RECONCILE_DELIVERIES_SQL = f"""
WITH feeds AS ({INGEST_INVOICE_FEEDS_SQL}),
copies AS (
  SELECT *, row_number() OVER (PARTITION BY source, invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country) AS copy
  FROM feeds
),
ledger AS (SELECT DISTINCT * EXCLUDE source FROM copies)
SELECT * EXCLUDE copy,
  CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN coalesce(starts_with(invoice, 'C'), false) THEN 'cancelled'
       WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' WHEN price IS NULL OR price <= 0 THEN 'price' END AS reject_reason
FROM ledger"""

COLUMN_PROFILE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, 'string' AS data_type,
  CAST(CASE column_name
    WHEN 'Invoice' THEN (SELECT count(*) - count(Invoice) FROM invoice_lines)
    WHEN 'StockCode' THEN (SELECT count(*) - count(StockCode) FROM invoice_lines)
    WHEN 'Description' THEN (SELECT count(*) - count(Description) FROM invoice_lines)
    WHEN 'Quantity' THEN (SELECT count(*) - count(Quantity) FROM invoice_lines)
    WHEN 'InvoiceDate' THEN (SELECT count(*) - count(InvoiceDate) FROM invoice_lines)
    WHEN 'Price' THEN (SELECT count(*) - count(Price) FROM invoice_lines)
    WHEN 'CustomerID' THEN (SELECT count(*) - count(CustomerID) FROM invoice_lines)
    WHEN 'Country' THEN (SELECT count(*) - count(Country) FROM invoice_lines)
  END AS BIGINT) AS missing_count,
  (SELECT count(*) FROM invoice_lines) AS row_count
FROM (VALUES (1, 'Invoice'), (2, 'StockCode'), (3, 'Description'), (4, 'Quantity'),
             (5, 'InvoiceDate'), (6, 'Price'), (7, 'CustomerID'), (8, 'Country')) t(ordinal_position, column_name)"""

DUPLICATE_COUNT_SQL = """
SELECT CAST(t AS BIGINT) AS total_rows, CAST(d AS BIGINT) AS distinct_rows, CAST(t - d AS BIGINT) AS duplicate_rows
FROM (SELECT (SELECT count(*) FROM invoice_lines) AS t,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS d)"""

CLEANING_FUNNEL_SQL = (
    "WITH"
    + TYPED_LINES_SQL
    + """
SELECT * FROM (VALUES
  (0, 'raw', (SELECT count(*) FROM typed)),
  (1, 'with_customer', (SELECT count(*) FROM typed WHERE customer_id IS NOT NULL)),
  (2, 'not_cancelled', (SELECT count(*) FROM typed WHERE customer_id IS NOT NULL
                         AND NOT coalesce(starts_with(invoice, 'C'), false))),
  (3, 'valid', (SELECT count(*) FROM typed WHERE customer_id IS NOT NULL
                 AND NOT coalesce(starts_with(invoice, 'C'), false) AND quantity > 0 AND price > 0))
) t(step, step_name, rows)"""
)

OUTLIER_FENCES_SQL = (
    CLEAN_LINES_SQL
    + FENCES_SQL
    + """
SELECT f.measure, f.q1, f.q3, f.iqr, f.lower, f.upper,
  CAST(CASE f.measure
    WHEN 'quantity' THEN (SELECT count(*) FROM clean WHERE quantity < f.lower OR quantity > f.upper)
    ELSE (SELECT count(*) FROM clean WHERE line_total < f.lower OR line_total > f.upper) END AS BIGINT) AS outliers
FROM fences f"""
)

DESCRIBE_TRANSACTIONS_SQL = (
    CLEAN_LINES_SQL
    + """,
long AS (
  SELECT 'quantity' AS measure, quantity AS value FROM clean
  UNION ALL SELECT 'price', price FROM clean
  UNION ALL SELECT 'line_total', line_total FROM clean
)
SELECT measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY measure"""
)

OVERVIEW_METRICS_SQL = (
    CLEAN_LINES_SQL
    + FENCES_SQL
    + f"""
SELECT count(*) AS line_count, count(DISTINCT customer_id) AS customers, {money_sum_sql('line_total')} AS total_revenue,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
       100.0 * count(*) FILTER (WHERE is_outlier) / count(*) AS outlier_pct,
       100.0 - 100.0 * count(*) FILTER (WHERE is_outlier) / count(*) AS quality_score
FROM flagged"""
)

DATASET_OVERVIEW_SQL = (
    CLEAN_LINES_SQL
    + """
SELECT count(*) AS line_count, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
       count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS products,
       count(DISTINCT country) AS countries
FROM clean"""
)

OUTLIER_SUMMARY_SQL = (
    CLEAN_LINES_SQL
    + FENCES_SQL
    + """
SELECT count(*) AS lines, count(*) FILTER (WHERE is_outlier) AS outlier_count,
       100.0 * count(*) FILTER (WHERE is_outlier) / count(*) AS outlier_pct,
       100.0 - 100.0 * count(*) FILTER (WHERE is_outlier) / count(*) AS quality_score
FROM flagged"""
)

APPROX_DATASET_OVERVIEW_SQL = (
    CLEAN_LINES_SQL
    + """
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, count(*) AS lines,
       count(DISTINCT customer_id) AS customers_approx, count(DISTINCT stock_code) AS products_approx
FROM clean WHERE invoice_ts IS NOT NULL GROUP BY 1"""
)
