"""Linear models that impute missing catalogue values.

Unlabelled rows are only scored. A fifth of the labelled objects is held out as a test set. The split
is by object id, so duplicate lines of one object never leak between the training and test sets.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.functions.comparisons import strictly_between
from skyledger.sinks.scratch import materialize
from skyledger.sources import exports
from skyledger.sources.exports import CATALOG, LINE_ORIGIN, OTHER_ELLIPTICITIES
from skyledger.sources.layout import Field, Kind, Layout, parse_valid_lines

HOLDOUT_MODULUS = 5

# L2 penalty: too weak to bias the fit, but keeps it solvable with collinear features or separable classes.
_RIDGE = 1e-8
_MAX_NEWTON_STEPS, _NEWTON_TOLERANCE = 25, 1e-3

_MORPHOLOGY_FIELDS = (
    *exports.POINT_MAGNITUDES,
    *exports.MODEL_MAGNITUDES,
    *exports.RADII,
)
_LABELLED_LAYOUT = Layout(
    CATALOG.delimiter,
    (Field(1, "object_id", Kind.INTEGER), *_MORPHOLOGY_FIELDS, exports.LABEL),
)


def fill_ellipticity(catalog_lines: DataFrame) -> DataFrame:
    """Predict ``ue1_sg`` from the other ellipticities, for each valid line that has all of them.

    Returns both the ``measured`` value and the ``predicted`` value, which is clamped to [-1, 1].
    """
    ellipticity = F.col("ue1_sg")
    feature_cols = [field.name for field in OTHER_ELLIPTICITIES]
    lines = parse_valid_lines(catalog_lines, CATALOG.extended(*OTHER_ELLIPTICITIES))
    examples = lines.withColumn(
        "measured", F.when(strictly_between(ellipticity, -1, 1), ellipticity)
    )
    predictions = _fit_and_predict(
        examples, feature_cols, "measured", "gaussian", unknown_use="fill"
    )
    prediction = F.col("prediction")
    clamped = (
        F.when(prediction > 1, 1.0).when(prediction < -1, -1.0).otherwise(prediction)
    )
    return predictions.select(
        *LINE_ORIGIN, "row_use", "measured", clamped.alias("predicted")
    )


def classify_stars_and_galaxies(catalog_lines: DataFrame) -> DataFrame:
    """Classify each line that has all magnitudes and radii as a star or a galaxy.

    Returns the ground-truth ``label``, the probability ``p_galaxy`` and the ``predicted`` class.
    """
    label = F.col("label")
    feature_cols = [field.name for field in _MORPHOLOGY_FIELDS]
    is_galaxy = F.when(label == exports.STAR, 0).when(label == exports.GALAXY, 1)
    examples = parse_valid_lines(catalog_lines, _LABELLED_LAYOUT).withColumn(
        "label", is_galaxy
    )
    predictions = _fit_and_predict(
        examples, feature_cols, "label", "binomial", unknown_use="score"
    )
    probabilities = predictions.select(
        *LINE_ORIGIN, "row_use", "label", F.col("prediction").alias("p_galaxy")
    )
    return probabilities.withColumn("predicted", (F.col("p_galaxy") >= 0.5).cast("int"))


def _fit_and_predict(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    family: str,
    unknown_use: str,
) -> DataFrame:
    """Fit a model and add ``row_use`` and ``prediction``, which is null if there are no training rows.

    The input is materialized so that lines are parsed only once. Each Newton step is then one pass that
    aggregates a matrix of (n_features + 1)^2 sums; least squares needs a single step. Features are scaled
    by their maximum absolute training value, which prevents overflow in those sums without changing the fit.
    """
    label = F.col(label_col)
    is_training = F.col("row_use") == "train"
    is_held_out = F.col("object_id") % HOLDOUT_MODULUS == 0
    split = (
        F.when(label.isNull(), unknown_use).when(is_held_out, "test").otherwise("train")
    )
    observation = Observation()
    training_label = F.when(is_training, label)
    max_abs_exprs = [
        F.max(F.when(is_training, F.abs(name))).alias(name) for name in feature_cols
    ]
    dataset = materialize(
        examples.select(
            *LINE_ORIGIN, split.alias("row_use"), label_col, *feature_cols
        ).observe(
            observation,
            F.min(training_label).alias("least"),
            F.max(training_label).alias("greatest"),
            *max_abs_exprs
        )
    )
    training_stats = observation.get
    if training_stats["least"] == training_stats["greatest"]:
        return dataset.withColumn(
            "prediction", F.lit(training_stats["least"]).cast("double")
        )
    scaled = dataset.withColumns(
        {name: F.col(name) / (training_stats[name] or 1.0) for name in feature_cols}
    )
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(scaled)
    regression = GeneralizedLinearRegression(
        family=family,
        labelCol=label_col,
        regParam=_RIDGE,
        maxIter=_MAX_NEWTON_STEPS,
        tol=_NEWTON_TOLERANCE,
    )
    predictions = regression.fit(assembled.filter(is_training)).transform(assembled)
    # Features far outside the training range can overflow to both +inf and -inf, giving a NaN prediction.
    label_midpoint = F.lit((training_stats["least"] + training_stats["greatest"]) / 2)
    return predictions.withColumn("prediction", F.nanvl("prediction", label_midpoint))
