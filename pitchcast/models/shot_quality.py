"""Expected goals (xG) model that predicts goal probability from shot location and type."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.numeric import clamp
from pitchcast.functions.scorelines import log_loss

# Standard pitch and goal dimensions, in metres.
PITCH_LENGTH = 105
PITCH_WIDTH = 68
GOAL_WIDTH = 7.32

CATEGORICAL_COLUMNS = ["body_part", "situation", "previous_action"]
_GEOMETRY_FEATURES = {
    "distance": "hypot(ahead, aside)",
    "log_distance": "ln(1 + hypot(ahead, aside))",
    "off_centre": "abs(aside)",
    "goal_angle": f"atan2({GOAL_WIDTH} * ahead, ahead * ahead + aside * aside - pow({GOAL_WIDTH} / 2, 2))",
}
_NUM_FEATURES = 4096
_MIN_PROBABILITY = 1e-6


def label_shots(shots: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return deduplicated in-bounds shots with `is_goal` and `kickoff`, dropping own goals and the provider's xG."""
    valid_shots = shots.filter(
        "x BETWEEN 0 AND 1 AND y BETWEEN 0 AND 1 AND result != 'OwnGoal'"
    )
    labelled = valid_shots.selectExpr(
        "id AS shot_id",
        "match_id",
        "result = 'Goal' AS is_goal",
        "x",
        "y",
        *CATEGORICAL_COLUMNS,
    )
    return labelled.distinct().join(
        fixtures.selectExpr("id AS match_id", "kickoff"), "match_id"
    )


def with_features(shots: DataFrame) -> DataFrame:
    """Add the `features` vector column.

    Categorical values are hashed, so model size is independent of cardinality and unseen values contribute nothing.
    """
    with_offsets = shots.selectExpr(
        "*", f"(1 - x) * {PITCH_LENGTH} AS ahead", f"(y - 0.5) * {PITCH_WIDTH} AS aside"
    )
    feature_exprs = _GEOMETRY_FEATURES | {
        f"{name}_label": f"coalesce(trim({name}), '')" for name in CATEGORICAL_COLUMNS
    }
    raw_features = with_offsets.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    )
    return FeatureHasher(
        inputCols=list(feature_exprs), outputCol="features", numFeatures=_NUM_FEATURES
    ).transform(raw_features)


def train_shot_model(
    training_shots: DataFrame, model_path: str, reg_param: float = 1e-3
) -> tuple[LogisticRegressionModel, int]:
    """Fit a logistic regression to convergence and save it to `model_path`.

    Returns the reloaded model, which holds no training data, and the number of iterations.
    """
    regression = LogisticRegression(
        regParam=reg_param, maxIter=2**31 - 1, tol=1e-5, family="binomial"
    )
    model = regression.fit(
        with_features(training_shots).selectExpr("features", "double(is_goal) AS label")
    )
    model.save(model_path)
    return LogisticRegressionModel.load(model_path), model.summary.totalIterations


def with_goal_probability(
    model: LogisticRegressionModel, shots: DataFrame
) -> DataFrame:
    """Add `p_goal`, clamped so that it is never exactly 0 or 1."""
    probability = clamp(
        vector_to_array(F.col("probability"))[1], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )
    return model.transform(with_features(shots)).select(
        *shots.columns, probability.alias("p_goal")
    )


def evaluate_shot_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of `shots`, the mean `log_loss`, and the predicted and observed goal rates."""
    return predictions.agg(
        F.expr("count(*) AS shots"),
        F.avg(log_loss(F.expr("if(is_goal, p_goal, 1 - p_goal)"))).alias("log_loss"),
        F.expr("avg(p_goal) AS mean_p_goal"),
        F.expr("avg(int(is_goal)) AS goal_share"),
    )
