"""The two configurations of the analysis: batch analysis ("notebook", default) and dashboard ("app").

They differ in the value-window cutoff, how the LTV rows are split and
filled, the tree settings, and whether cluster means are rounded before
they are ranked for naming.
"""

from __future__ import annotations

from dataclasses import dataclass

from basketlens.operators.models import APP_PARAMS, CHURN_PARAMS, LTV_PARAMS, TreeParams


@dataclass(frozen=True)
class Preset:
    """Settings that differ between the notebook and the dashboard."""

    name: str
    ltv_convention: str  # "notebook": max_ts - 180 days; "app": snapshot - 180 days
    ltv_split: str  # "temporal" (by first purchase) or "random"
    ltv_medians: str  # "training" rows only, or "all" modelling rows before the split
    churn_params: TreeParams
    ltv_params: TreeParams
    round_cluster_means: bool  # rank clusters on means rounded to 2 decimals


NOTEBOOK = Preset(
    name="notebook",
    ltv_convention="notebook",
    ltv_split="temporal",
    ltv_medians="training",
    churn_params=CHURN_PARAMS,
    ltv_params=LTV_PARAMS,
    round_cluster_means=True,
)

APP = Preset(
    name="app",
    ltv_convention="app",
    ltv_split="random",
    ltv_medians="all",
    churn_params=APP_PARAMS,
    ltv_params=APP_PARAMS,
    round_cluster_means=False,
)
