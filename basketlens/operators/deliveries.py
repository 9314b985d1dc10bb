"""One ledger from several deliveries of the same lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.cleaning import is_cancellation
from basketlens.schema import TRANSACTION_COLUMNS

# Copies of one line that a single row stands for while they are written out.
_COPIES = 1_000_000


def reject_reason() -> Column:
    """Why cleaning drops a line: ``no_customer``, ``cancelled``, ``quantity`` or ``price``; null if it does not."""
    return (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(is_cancellation(), "cancelled")
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), "quantity")
        .when(~F.coalesce(F.col("price") > 0, F.lit(False)), "price")
    )


def reconcile(feeds: Sequence[DataFrame]) -> DataFrame:
    """The lines of all ``feeds``, each as often as in the feed with most copies of it, with their ``reject_reason``.

    Lines are the same when all transaction columns are equal, null equal to
    null. So repeats within a feed stay, and lines that a second feed delivers
    again add nothing. Copies are counted in the tasks first: a line that
    makes up a third of a feed is one row in the shuffle.
    """
    tagged = [f.select(*TRANSACTION_COLUMNS, F.lit(i).alias("feed")) for i, f in enumerate(feeds)]
    lines = tagged[0]
    for other in tagged[1:]:
        lines = lines.union(other)
    most = F.array_max(F.array(*[F.count_if(F.col("feed") == i) for i in range(len(feeds))]))
    counted = lines.groupBy(*TRANSACTION_COLUMNS).agg(most.alias("copies"))
    blocks = counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(_COPIES).cast("long"))).alias("done"))
    left = F.least(F.col("copies") - F.col("done"), F.lit(_COPIES)).cast("int")
    every = blocks.select(*TRANSACTION_COLUMNS, F.explode(F.array_repeat(F.lit(True), left)))
    return every.select(*TRANSACTION_COLUMNS, reject_reason().alias("reject_reason"))
