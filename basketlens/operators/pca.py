"""Principal-component scores for the segment scatter plot."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_components(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors of the covariance of ``columns`` (as matrix columns) and variance shares.

    MLlib's PCA forms the d x d covariance matrix in one distributed pass;
    only that d x d result comes back. Each component is signed so that its
    largest-magnitude loading is positive.
    """
    d = len(columns)
    vec = VectorAssembler(inputCols=list(columns), outputCol="_v").transform(df).select("_v")
    model = PCA(k=d, inputCol="_v", outputCol="_p").fit(vec)
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    share = np.asarray(model.explainedVariance.toArray(), dtype=float)
    return pc, share


def pca_projection(df: DataFrame, key: str, columns: Sequence[str], n: int = 2) -> DataFrame:
    """Scores on the first ``n`` components of centred columns, with each component's share.

    Scores are dot products with the loadings as literals, so the
    projection is plain column arithmetic. The input columns must already
    be centred (standardized), as MLlib's ``PCAModel`` does not centre. A
    missing coordinate counts as the mean, 0.
    """
    df = df.fillna(0.0, subset=list(columns))
    pc, share = fit_components(df, columns)
    out = [F.col(key)]
    for j in range(n):
        expr = None
        for i, c in enumerate(columns):
            term = F.col(c) * F.lit(float(pc[i, j]))
            expr = term if expr is None else expr + term
        out.append(expr.alias(f"pc{j + 1}"))
    for j in range(n):
        out.append(F.lit(float(share[j])).alias(f"explained_{j + 1}"))
    return df.select(*out)
