"""Drop lines that many documents share: menus, license lines, footers, share buttons.

A line is known by its key: the line without white space at its ends, A-Z in
lower case. The first pass explodes each document's distinct keys and counts
documents per hash, partly in each task, so a line that a third of the corpus
holds is one row per task. The second pass finds the places of common lines,
and every document is put together again from the lines at the other places.

Only hashes and places are shuffled to find them. The common lines are written
first, so Spark knows their size: it broadcasts them below
``spark.sql.autoBroadcastJoinThreshold`` and joins by shuffle above it. The
places grow with the corpus and meet their documents in one shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import written

MIN_DOCUMENTS = 10
MIN_CHARS = 1
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case, other letters as they are."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(bare) == F.char_length(bare)  # only ASCII, where lower() does the same and is faster
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _hashes(key: Column) -> list[Column]:
    """128 bits in two columns, so that different lines do not meet even in very large corpora."""
    return [F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b")]


def find_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Each row of ``docs`` as ``doc``, its ``n_lines``, how many are common (``n_dropped``), and ``kept``, the text without them.

    A line is common if its key has at least ``min_chars`` characters and at
    least ``min_documents`` rows hold it; repeats inside a row count once, and
    rows that repeat an id or a text count each. ``docs`` needs ``doc_id`` and
    ``text``. A null or empty text is one empty line, which is never common
    with ``min_chars`` of 1 or more. A document of common lines only keeps an
    empty text.
    """
    split = F.split(F.coalesce("text", F.lit("")), "\n").alias("lines")
    lines = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), split)
    keys = lines.select(F.explode(F.array_distinct(F.transform("lines", line_key))).alias("key"))
    common = written(
        keys.where(F.char_length("key") >= min_chars)
        .groupBy(*_hashes(F.col("key")))
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .drop("documents"),
        "common_lines",
    )
    places = lines.select("id", "text_hash", F.posexplode("lines").alias("place", "line"))
    dropped = (
        places.select("id", "text_hash", "place", *_hashes(line_key(F.col("line"))))
        .join(common, ["hash_a", "hash_b"], "left_semi")
        .groupBy("id", "text_hash")
        .agg(F.collect_set("place").alias("dropped"))
    )
    found = (
        docs.select(F.struct("*").alias("doc"))
        .join(
            dropped.hint("merge"),
            F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("doc.text") == F.col("text_hash")),
            "left",
        )
        .select("doc", "dropped", F.split(F.coalesce("doc.text", F.lit("")), "\n").alias("lines"))
    )
    others = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.array_join(F.transform(others, lambda place: F.col("lines")[place]), "\n")
    return found.select(
        "doc",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(kept).alias("kept"),
    )


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the common lines cut out of ``text``; a null text stays null, all other columns stay as they are."""
    found = find_common_lines(docs, min_documents, min_chars)
    text = F.when(F.col("doc.text").isNotNull(), F.col("kept"))
    return found.select(*[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
