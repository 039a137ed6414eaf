"""Uplift model: how much a campaign raises each lapsed customer's probability of reactivation."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, datediff, lit

from tillscope.functions.draws import SEED, uniform_integer, uniform
from tillscope.models.features import predicted_probability, levels, log_scale
from tillscope.models.propensity import fit_logistic
from tillscope.operators.campaigns import member_outcomes
from tillscope.operators.relational import union_all
from tillscope.operators.rollups import roll_up
from tillscope.session import run_concurrently
from tillscope.sources.scratch import materialize

# Use a weak prior so that regularization does not suppress the treatment effect being estimated.
_PRIOR_PRECISION = 5


class UpliftResult(NamedTuple):
    """One model per held-out fold, and the out-of-fold scores of the campaign members."""

    models: list[PipelineModel]
    scores: DataFrame


def _numeric_features() -> Mapping[str, Column]:
    """A member's history, and the same again for treated members, so that the effect can vary."""
    idle_years = datediff("assigned_on", "last_order_date") / 365
    history = {
        "log_idle": log_scale(12 * idle_years) - 2,
        "never_dated": idle_years.isNull().cast("double"),
        "log_orders": log_scale(col("order_count") - 1),
        "log_active_years": log_scale(
            datediff("last_order_date", "first_order_date") / 365
        ),
        "log_order_value": log_scale(col("revenue") / col("order_count") / 1000) - 1,
    }
    treated = col("treated").cast("double")
    # Halve the interactions to regularize them more strongly: they are smaller than main effects.
    interactions = {
        f"treated_{name}": treated * value / 2 for name, value in history.items()
    }
    return {**history, **interactions, "treated_member": treated}


def build_treatment_features(members: DataFrame, treated: Column) -> DataFrame:
    """Build features for members joined to their order rollup, under the given `treated` flag."""
    arm = concat_ws(":", "treated", "campaign")
    assigned = members.withColumn("treated", treated).withColumn("arm", arm)
    return assigned.withColumns(
        {**_numeric_features(), "levels": levels("campaign", "arm")}
    )


def win_back_targeting(
    members: DataFrame,
    followups: DataFrame,
    orders: DataFrame,
    folds: int = 4,
    seed: int = SEED,
) -> UpliftResult:
    """Predict each member's reactivation probability with and without treatment, and the `uplift`.

    Members are assigned to folds by id, and each fold is scored by a logistic model trained on the
    others. This prevents a member's own assignment and outcome from leaking into their scores.
    """
    fold = uniform_integer(uniform(seed, "fold", "customer_id"), 0, folds - 1)
    dataset = member_outcomes(members, followups).drop("revenue")
    dataset = dataset.join(roll_up(orders, "customer_id"), "customer_id", "left")
    dataset = materialize(dataset.withColumn("fold", fold))

    def fit_fold(held_out: int) -> PipelineModel:
        train = build_treatment_features(
            dataset.filter(col("fold") != held_out), ~col("is_control")
        )
        return fit_logistic(
            train, "came_back", list(_numeric_features()), _PRIOR_PRECISION
        )

    def score_fold(held_out: int, model: PipelineModel) -> DataFrame:
        fold_df = dataset.filter(col("fold") == held_out)
        for name, treated in (
            ("treated_probability", True),
            ("control_probability", False),
        ):
            scored = model.transform(build_treatment_features(fold_df, lit(treated)))
            fold_df = scored.select(
                *fold_df.columns, predicted_probability().alias(name)
            )
        return fold_df

    models = run_concurrently(members.sparkSession, fit_fold, range(folds))
    scores = union_all(map(score_fold, range(folds), models)).select(
        "customer_id",
        "campaign",
        "is_control",
        "came_back",
        "treated_probability",
        "control_probability",
        (col("treated_probability") - col("control_probability")).alias("uplift"),
    )
    return UpliftResult(models, scores)
