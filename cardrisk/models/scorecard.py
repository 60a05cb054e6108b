"""Logistic regression on categorical features, stored as an interpretable scorecard.

A scorecard is a small table of ``trait, value, points``: feature name, feature value and
coefficient. A row's log-odds are the sum of its feature values' points plus the intercept (the
entry with a null ``trait``), so scoring needs only column arithmetic.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, map_from_arrays, when

from cardrisk.functions.exact import coalesce_zero
from cardrisk.functions.literals import array_literal
from cardrisk.sources.scratch import materialize

SCORECARD_COLUMNS = {"trait": "string", "value": "bigint", "points": "double"}

_NUM_HASHED_FEATURES = 1 << 14
# Precision of the Gaussian prior on the coefficients (L2 regularization). It shrinks the
# coefficients of rare values and has less effect as the data grows.
_PRIOR_PRECISION = 2.0


def fit_scorecard(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    even_if_one_sided: bool = False,
) -> DataFrame:
    """Fit a scorecard for a boolean ``label_col`` from low-cardinality integer ``feature_cols``.

    Rows with identical features and label are aggregated in one pass, and the optimizer iterates
    over the weighted counts. This is lossless and keeps its cost from growing with the table. If
    a class is missing, the scorecard predicts the observed positive rate (0 or 1) for every row,
    or 0.5 if ``even_if_one_sided`` is set.
    """
    labelled = df.withColumn("label", col(label_col).cast("int"))
    # Sort to make the summation order deterministic.
    weighted_df = materialize(
        labelled.groupBy(*feature_cols, "label").count().orderBy(*feature_cols, "label")
    )
    class_counts = dict(weighted_df.groupBy("label").agg(F.sum("count")).collect())
    if len(class_counts) == 2:
        return _fit_logistic_regression(
            weighted_df,
            list(feature_cols),
            _PRIOR_PRECISION / sum(class_counts.values()),
        )
    log_odds = math.inf if 1 in class_counts else -math.inf
    intercept_row = (None, None, 0.0 if even_if_one_sided else log_odds)
    columns = zip(intercept_row, SCORECARD_COLUMNS.items())
    return df.sparkSession.range(1).select(
        *(lit(value).cast(sql_type).alias(name) for value, (name, sql_type) in columns)
    )


def predict_probability(scorecard: DataFrame) -> Column:
    """Return the positive-class probability as a column. Unseen feature values add no points."""
    points = defaultdict(dict)
    for row in scorecard.collect():
        points[row.trait][row.value] = row.points
    log_odds = lit(points.pop(None)[None])
    for feature, points_by_value in sorted(points.items()):
        points_map = map_from_arrays(
            array_literal(points_by_value.keys(), "bigint"),
            array_literal(points_by_value.values(), "double"),
        )
        log_odds += coalesce_zero(points_map[col(feature)])
    return 1 / (1 + exp(-log_odds))


def _fit_logistic_regression(
    weighted_df: DataFrame, feature_cols: list[str], reg_param: float
) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = Pipeline(stages=[hasher, regression]).fit(weighted_df)

    # The hasher skips nulls, so a row with one feature set scores its coefficient plus the intercept.
    single_feature_df = weighted_df.groupingSets(
        [[], *([name] for name in feature_cols)], *feature_cols
    ).count()
    feature_name = coalesce(
        *(when(col(name).isNotNull(), name) for name in feature_cols)
    )
    intercept = when(feature_name.isNotNull(), model.stages[-1].intercept).otherwise(0)
    return model.transform(single_feature_df).select(
        feature_name.alias("trait"),
        coalesce(*feature_cols).cast("bigint").alias("value"),
        (vector_to_array("rawPrediction")[1] - intercept).alias("points"),
    )
