"""Churn and lifetime-value models: gradient-boosted trees on a few features.

Both models read ``num_transactions``, ``total_spend`` and
``customer_lifetime_days`` unless told otherwise. Missing values are filled with exact medians,
features are standardized with the training rows' mean and population
std, and the fitted medians, scaler and trees are kept together so that
scoring applies the very same preparation. Customers without a label are
scored but never trained on or counted in a model's quality.

Note the labels: ``is_churned`` is defined from inactivity that the
features also span, and ``future_ltv`` is spend already inside
``total_spend``. Scores therefore measure fit to those definitions, not
forecasting skill.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.boosting import TreeParams, Trees, fit_trees
from basketlens.operators.evaluation import regression_metrics, roc_auc
from basketlens.operators.quantiles import exact_quantiles
from basketlens.operators.segmentation import Scaler, fit_scaler
from basketlens.schema import MODEL_FEATURES


# Batch-analysis settings (the defaults); the dashboard configuration uses 100 trees at 0.1.
CHURN_PARAMS = TreeParams(row_fraction=0.8, feature_fraction=0.8)
LTV_PARAMS = TreeParams()
APP_PARAMS = TreeParams(trees=100, learning_rate=0.1)


def fit_medians(df: DataFrame, columns: Sequence[str] = MODEL_FEATURES) -> dict[str, float | None]:
    """Exact medians of the non-null values of each column (mean of the two middle values)."""
    q = exact_quantiles(df, list(columns), [0.5]).collect()
    found = {r["measure"]: r["quantile"] for r in q}
    return {c: found.get(c) for c in columns}


def fill_medians(
    df: DataFrame,
    medians: dict[str, float | None],
    count_col: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Replace NULL (and NaN) feature values by the fitted medians, as doubles.

    With ``prefix`` the filled values go to new columns ``<prefix><name>``
    and the originals stay; ``count_col`` counts the values filled per row.
    """
    exprs = {}
    flags = []
    for c, m in medians.items():
        v = F.col(c).cast("double")
        missing = v.isNull() | F.isnan(v)
        exprs[f"{prefix}{c}"] = F.when(missing, F.lit(m)).otherwise(v)
        flags.append(F.when(missing, 1).otherwise(0))
    if count_col:
        total = flags[0]
        for flag in flags[1:]:
            total = total + flag
        exprs[count_col] = total.cast("int")
    return df.withColumns(exprs)


_FILLED, _SCALED = "_f_", "_z_"


def _assemble(df: DataFrame, medians: dict[str, float | None], scaler: Scaler) -> DataFrame:
    """Filled, standardized features in ``_z_<name>``; the input columns are untouched."""
    filled = fill_medians(df, medians, prefix=_FILLED)
    inputs = [f"{_FILLED}{c}" for c in scaler.columns]
    scaled = Scaler(tuple(inputs), scaler.means, scaler.stds).transform(filled, _inputs(scaler.columns))
    return scaled.drop(*inputs)


def _inputs(features: Sequence[str]) -> list[str]:
    return [f"{_SCALED}{c}" for c in features]


@dataclass
class FittedModel:
    """Medians, scaler and trees of one model, applied together when scoring."""

    kind: str
    medians: dict[str, float | None]
    scaler: Scaler
    model: Trees
    features: tuple[str, ...] = tuple(MODEL_FEATURES)
    metrics: dict = field(default_factory=dict)

    def prepare(self, df: DataFrame) -> DataFrame:
        return _assemble(df, self.medians, self.scaler)

    def score(self, df: DataFrame, out: str) -> DataFrame:
        """Add ``out``: churn probability (classifier) or predicted value (regressor)."""
        keep = df.columns
        value = self.model.predict(_inputs(self.features), probability=self.kind == "churn")
        return self.prepare(df).select(*keep, value.alias(out))

    def importances(self) -> list[tuple[str, float]]:
        imp = self.model.gain.sum(0)
        total = float(sum(imp))
        return [(f, float(v) / total if total > 0 else 0.0) for f, v in zip(self.features, imp)]

    def save(self, path: str) -> None:
        """Keep the model in the new folder ``path`` for :func:`load_model`."""
        spark = SparkSession.active()
        row = (self.kind, [self.medians[c] for c in self.features], list(self.scaler.means), list(self.scaler.stds), list(self.features))
        schema = "kind string, medians array<double>, means array<double>, stds array<double>, features array<string>"
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{path}/preparation")
        self.model.table(spark).coalesce(1).write.parquet(f"{path}/trees")


def load_model(spark: SparkSession, path: str) -> FittedModel:
    """A model kept by :meth:`FittedModel.save`; it scores as it did then."""
    row = spark.read.parquet(f"{path}/preparation").first()
    trees = Trees.of(spark.read.parquet(f"{path}/trees").orderBy("tree").collect())
    features = tuple(row["features"])
    scaler = Scaler(features, tuple(row["means"]), tuple(row["stds"]))
    medians = dict(zip(features, row["medians"], strict=True))
    return FittedModel(row["kind"], medians, scaler, trees, features)


def fit_model(
    rows: DataFrame,
    label: str,
    kind: str,
    params: TreeParams,
    scaler_from: DataFrame,
    medians_from: DataFrame | None = None,
    medians: dict[str, float | None] | None = None,
    features: Sequence[str] = MODEL_FEATURES,
) -> FittedModel:
    """Fit medians on ``medians_from`` (or take ``medians``), the scaler on ``scaler_from`` (filled), trees on ``rows``."""
    if medians is None:
        medians = fit_medians(medians_from if medians_from is not None else rows, features)
    scaler = fit_scaler(fill_medians(scaler_from, medians), features)
    model = fit_trees(_assemble(rows, medians, scaler), _inputs(features), label, kind == "churn", params)
    return FittedModel(kind, medians, scaler, model, tuple(features))


def churn_quality(scored: DataFrame, label: str = "is_churned", prob: str = "churn_prob") -> dict:
    """AUC, accuracy and churned-class precision and recall at probability > 0.5."""
    auc = roc_auc(scored, label, prob).first()["auc"]
    y = F.col(label).cast("boolean")
    p = F.col(prob) > 0.5
    c = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == p).alias("correct"),
        F.count_if(y & p).alias("tp"),
        F.count_if(p).alias("pp"),
        F.count_if(y).alias("ap"),
    ).first()
    return {
        "test_auc": auc,
        "accuracy": c["correct"] / c["n"] if c["n"] else None,
        "churned_precision": c["tp"] / c["pp"] if c["pp"] else 0.0,
        "churned_recall": c["tp"] / c["ap"] if c["ap"] else 0.0,
    }


def train_churn(features: DataFrame, split: DataFrame, params: TreeParams = CHURN_PARAMS) -> FittedModel:
    """Churn classifier on the training rows of ``split`` (``is_test`` false).

    Medians come from all rows, the scaler from the training rows.
    Hold-out metrics on the test rows are kept in ``metrics``.
    """
    rows = features.where(F.col("is_churned").isNotNull()).join(split.select("customer_id", "is_test"), "customer_id", "inner")
    train = rows.where(~F.col("is_test"))
    fitted = fit_model(train, "is_churned", "churn", params, medians_from=features, scaler_from=train)
    test = fitted.score(rows.where(F.col("is_test")), "churn_prob")
    q = churn_quality(test)
    counts = rows.agg(F.count_if(~F.col("is_test")).alias("tr"), F.count_if(F.col("is_test")).alias("te")).first()
    fitted.metrics = {"train_rows": counts["tr"], "test_rows": counts["te"], **q}
    return fitted


def train_ltv(
    modelling_rows: DataFrame, split: DataFrame, params: TreeParams = LTV_PARAMS, medians: str = "training"
) -> FittedModel:
    """LTV regressor on the training rows of ``split``; the scaler from training rows.

    ``medians="training"`` fills with the training rows' medians (the
    notebook); ``"all"`` with the medians of all modelling rows, taken before
    the split (the dashboard).
    """
    rows = modelling_rows.join(split.select("customer_id", "is_test"), "customer_id", "inner")
    train = rows.where(~F.col("is_test"))
    source = train if medians == "training" else modelling_rows
    fitted = fit_model(train, "future_ltv", "ltv", params, medians_from=source, scaler_from=train)
    test = fitted.score(rows.where(F.col("is_test")), "ltv_pred")
    m = regression_metrics(test, "future_ltv", "ltv_pred").first()
    counts = rows.agg(F.count_if(~F.col("is_test")).alias("tr"), F.count_if(F.col("is_test")).alias("te")).first()
    fitted.metrics = {
        "train_rows": counts["tr"],
        "test_rows": counts["te"],
        "mean_actual": m["mean_actual"],
        "r2": m["r2"],
        "mae": m["mae"],
    }
    return fitted
