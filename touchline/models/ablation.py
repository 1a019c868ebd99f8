"""Feature family ablation for the draw model.

A ridge logistic regression is fitted with each family left out in turn. All models take their Newton steps
together, so they share a few scans, and tasks emit only Hessian-sized partial sums.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.frames.columns import create_local_df
from touchline.models.table import MODEL_FEATURES
from touchline.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Maps each family to the substrings that identify its feature names. Families may overlap.
FEATURE_FAMILIES = {
    "odds": ("odds", "prob_", "margin"),
    "form": ("last5", "form_diff", "median_5"),
    "season": ("ppg",),
    "rest": ("rest",),
    "h2h": ("h2h",),
    "differences": ("diff",),
}
NO_FAMILY = "none"

# L2 penalty: the objective is the mean log loss plus PENALTY times the sum of squared standardized coefficients.
PENALTY = 0.005

_REPORT_SCHEMA = "left_out string, features int, train_log_loss double, test_log_loss double, loss_increase double"

_MAX_SCANS = 100
_STEP_TOLERANCE = 1e-7


def _loss_and_derivatives(
    df: DataFrame, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean log loss, gradient and Hessian of each model. ``coefficients`` has one row per model."""
    n_models, n_params = coefficients.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_models, 2 + n_params + n_params * n_params))
        for batch in batches:
            design = batch["design"].flatten().to_numpy().reshape(-1, n_params)
            labels = batch["is_draw"].to_numpy()
            for model_sums, log_odds in zip(sums, coefficients @ design.T):
                non_draw_loss = np.logaddexp(0, log_odds)
                p_draw = np.exp(log_odds - non_draw_loss)
                loss = non_draw_loss.sum() - labels @ log_odds
                hessian = design.T * (p_draw * (1 - p_draw)) @ design
                model_sums += np.concatenate(
                    [[len(labels), loss], (p_draw - labels) @ design, hessian.ravel()]
                )
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    partial_sums_df = df.mapInArrow(compute_partial_sums, "place bigint, value double")
    totals = np.array(
        [
            value
            for _, value in sorted(
                partial_sums_df.groupBy("place").sum("value").collect()
            )
        ]
    ).reshape(n_models, -1)
    means = totals[:, 1:] / totals[:, :1]
    return (
        means[:, 0],
        means[:, 1 : 1 + n_params],
        means[:, 1 + n_params :].reshape(n_models, n_params, n_params),
    )


def _fit(
    train_df: DataFrame, feature_masks: np.ndarray, draw_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's fitted coefficients and log loss. ``feature_masks`` selects its columns, intercept first."""
    ridge = np.append(0, np.full(feature_masks.shape[1] - 1, 2 * PENALTY))
    best_coefs = np.zeros(feature_masks.shape)
    steps = np.zeros(feature_masks.shape)
    best_coefs[:, 0] = np.log(draw_rate / (1 - draw_rate))
    best_losses = np.zeros(len(feature_masks))
    best_objectives = np.full(len(feature_masks), np.inf)
    for _ in range(_MAX_SCANS):
        trial_coefs = best_coefs + steps
        for model, (loss, gradient, hessian) in enumerate(
            zip(*_loss_and_derivatives(train_df, trial_coefs))
        ):
            mask = feature_masks[model]
            objective = loss + ridge @ trial_coefs[model] ** 2 / 2
            if objective > best_objectives[model] + 1e-12:
                steps[model] /= 2
                continue
            best_coefs[model], best_losses[model], best_objectives[model] = (
                trial_coefs[model],
                loss,
                objective,
            )
            penalized_hessian = hessian + np.diag(ridge)
            penalized_gradient = gradient + ridge * trial_coefs[model]
            steps[model, mask] = np.linalg.solve(
                penalized_hessian[np.ix_(mask, mask)], -penalized_gradient[mask]
            )
        if np.abs(steps).max() <= _STEP_TOLERANCE:
            break
    return best_coefs, best_losses


def ablate_families(
    df: DataFrame,
    families: Mapping[str, Sequence[str]] = FEATURE_FAMILIES,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Report feature count, train and test log loss, and test loss increase for the full model and each ablation.

    ``df`` is a materialized modelling table. The report is empty if the train split lacks a class or the test split is empty.
    """
    train_df, test_df = (
        df.filter(col("data_split") == split) for split in ("train", "test")
    )
    stat_exprs = [
        f"struct(avg({name}), IF(min({name}) < max({name}), stddev({name}), NULL))"
        for name in features
    ]
    draw_rate, *feature_stats = train_df.selectExpr("avg(is_draw)", *stat_exprs).first()
    if draw_rate in (None, 0, 1) or test_df.isEmpty():
        return create_local_df(df.sparkSession, [], _REPORT_SCHEMA)

    # Centring changes only the unpenalized intercept, and keeps the Hessian well conditioned.
    scaled_exprs = [
        f"({name} - {mean!r}D) / {sd!r}D" if sd else "0D"
        for name, (mean, sd) in zip(features, feature_stats)
    ]
    columns = ("is_draw", f"array(1D, {', '.join(scaled_exprs)}) AS design")
    ablations = {NO_FAMILY: (), **families}
    is_included = [
        [not any(pattern in name for pattern in patterns) for name in features]
        for patterns in ablations.values()
    ]
    feature_masks = np.insert(is_included, 0, True, axis=1)
    coefficients, train_losses = _fit(
        train_df.selectExpr(*columns), feature_masks, draw_rate
    )
    test_losses = _loss_and_derivatives(test_df.selectExpr(*columns), coefficients)[0]
    metrics = (
        feature_masks.sum(axis=1) - 1,
        train_losses,
        test_losses,
        test_losses - test_losses[0],
    )
    return create_local_df(
        df.sparkSession,
        list(zip(ablations, *(column.tolist() for column in metrics))),
        _REPORT_SCHEMA,
    )
