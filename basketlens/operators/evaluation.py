"""Model evaluation from label and score columns.

The operators take columns, not models, so they evaluate any scorer. Rank
statistics (AUC, ROC points) first collapse rows to one per distinct score
with positive and negative counts (weights allowed), then take running
sums with the bucketed helper, so no step puts all rows on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.ordering import with_positions, with_running_totals


def score_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """(``*by``, score, pos, neg): weighted positives and negatives per distinct score."""
    w = weight if weight is not None else F.lit(1.0)
    y = F.col(label).cast("boolean")
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, F.col(score).alias("score"))
        .agg(
            F.sum(F.when(y, w).otherwise(F.lit(0.0))).cast("double").alias("pos"),
            F.sum(F.when(~y, w).otherwise(F.lit(0.0))).cast("double").alias("neg"),
        )
    )


def auc_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(``*by``, positives, negatives, auc) from per-score counts; ties count one half.

    AUC = sum over scores of pos * (negatives below + neg / 2) / (P * N).
    """
    ranked = with_running_totals(
        counts, [("score", True)], {"neg": F.col("neg")}, partition_by=by
    )
    agg = ranked.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_wins"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_wins") / (F.col("positives") * F.col("negatives")),
    )
    return agg.select(*by, "positives", "negatives", auc.alias("auc"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC of ``score`` against boolean ``label``: (``*by``, positives, negatives, auc)."""
    out = auc_from_counts(score_counts(df, label, score, by), by)
    return out.select(
        *by,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        "auc",
    )


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points (point, threshold, fpr, tpr) from the origin, collinear points thinned.

    For each distinct score t, descending, tp and fp count rows scored >= t.
    A point is dropped when its step from the previous point equals the
    step to the next one (equal fp and tp increments); the first and last
    points stay. The step into point i is its own (neg, pos) counts, so the
    test needs only the next point's counts: one equi-join on position.
    """
    counts = score_counts(df, label, score)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pos = with_running_totals(
        counts, [("score", False)], {"tp": F.col("pos"), "fp": F.col("neg"), "i": F.lit(1)}
    ).withColumns(
        {
            "tp": F.col("tp_before") + F.col("pos"),
            "fp": F.col("fp_before") + F.col("neg"),
            "i": F.col("i_before"),
        }
    )
    last = pos.agg(F.max("i").alias("last"))
    nxt = pos.select((F.col("i") - 1).alias("i"), F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
    joined = pos.join(nxt, "i", "left").crossJoin(F.broadcast(last))
    keep = (
        (F.col("i") == 0)
        | (F.col("i") == F.col("last"))
        | ~((F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg")))
    )
    kept = joined.where(keep).select("score", "tp", "fp")
    numbered = with_positions(kept, [("score", False)], name="k")
    points = numbered.crossJoin(F.broadcast(totals)).select(
        (F.col("k") + 1).cast("int").alias("point"),
        F.col("score").cast("double").alias("threshold"),
        F.try_divide(F.col("fp"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp"), F.col("P")).alias("tpr"),
    )
    origin = df.sparkSession.createDataFrame(
        [(0, None, 0.0, 0.0)], "point int, threshold double, fpr double, tpr double"
    )
    return origin.unionByName(points)


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """(customers, correct, accuracy): share of rows whose prediction equals the label."""
    hit = F.col(label).cast("boolean") == F.col(prediction).cast("boolean")
    agg = df.agg(F.count(F.lit(1)).alias("customers"), F.count_if(hit).alias("correct"))
    return agg.select("customers", "correct", F.try_divide(F.col("correct"), F.col("customers")).alias("accuracy"))


def _ratio(a: Column, b: Column) -> Column:
    """a / b, and 0 when b is 0 (the reports' convention for undefined precision or recall)."""
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def classification_report(
    df: DataFrame, label: str, prediction: str, names: tuple[str, str] = ("Active", "Churned")
) -> DataFrame:
    """Per class precision, recall, F1, support; then accuracy, macro and weighted averages.

    The confusion counts are one aggregate; the five report rows are
    projections of that single row.
    """
    y = F.col(label).cast("boolean")
    p = F.col(prediction).cast("boolean")
    c = df.agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    prec1, rec1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    prec0, rec0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1 = _ratio(2 * prec1 * rec1, prec1 + rec1)
    f1_0 = _ratio(2 * prec0 * rec0, prec0 + rec0)
    sup1, sup0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def row(name, prec, rec, f1, support):
        return F.struct(
            F.lit(name).alias("label"),
            prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = F.array(
        row(names[0], prec0, rec0, f1_0, sup0),
        row(names[1], prec1, rec1, f1_1, sup1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (prec0 + prec1) / 2, (rec0 + rec1) / 2, (f1_0 + f1_1) / 2, n),
        row(
            "weighted avg",
            _ratio(prec0 * sup0 + prec1 * sup1, n),
            _ratio(rec0 * sup0 + rec1 * sup1, n),
            _ratio(f1_0 * sup0 + f1_1 * sup1, n),
            n,
        ),
    )
    return c.select(F.explode(rows).alias("r")).select("r.*")


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """(rows, mean_actual, mae, r2) in one aggregate; r2 is 1 for a perfect fit of constant targets, else 0."""
    e = F.col(actual) - F.col(predicted)
    agg = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull()).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(actual).alias("mean_actual"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("sst"),
    )
    r2 = (
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst"))
        .when(F.col("sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select("rows", "mean_actual", "mae", r2.alias("r2"))


def calibration_by_quantile(df: DataFrame, key: str, label: str, score: str, bins: int = 10) -> DataFrame:
    """Customers split into ``bins`` equal-count groups by score; observed rate vs mean score per group.

    Groups come from exact global positions (score, then key), taken with
    the bucketed running count rather than a single-task ``ntile``.
    """
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    n = rows.count()
    positioned = with_positions(rows, [(score, True), (key, True)], name="_pos")
    group = F.floor(F.col("_pos") * F.lit(bins) / F.lit(max(n, 1))).cast("int")
    return positioned.groupBy(group.alias("bin")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.min(score).alias("score_low"),
        F.max(score).alias("score_high"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )
