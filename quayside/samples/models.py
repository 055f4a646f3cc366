"""Classification and clustering of numeric features with MLlib."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, get, lit

from quayside.plans.combine import run_concurrently
from quayside.plans.scratch import ScratchStore

_FEATURES = "_features"
_INDEX = "_index"
_MAX_CLASSES = 1_000


def classify(
    train_df: DataFrame,
    test_df: DataFrame,
    label_column: str,
    feature_columns: Sequence[str],
) -> DataFrame:
    """Fit Gaussian naive Bayes on ``train_df`` and add ``predicted_<label_column>`` to ``test_df``.

    The model consists of a mean and variance per class and feature, so fitting takes a single aggregation.
    """
    classes = sorted(
        row[0]
        for row in train_df.select(label_column)
        .dropna()
        .distinct()
        .take(_MAX_CLASSES + 1)
    )
    if len(classes) > _MAX_CLASSES:
        raise ValueError(
            f"{label_column} has over {_MAX_CLASSES} values, so it is hardly a class"
        )
    label_type = train_df.schema[label_column].dataType
    prediction_column = f"predicted_{label_column}"
    if len(classes) < 2:
        return test_df.withColumn(
            prediction_column, lit(next(iter(classes), None)).cast(label_type)
        )

    labels = lit(classes).cast(f"array<{label_type.simpleString()}>")
    indexed_df = _assemble_features(
        train_df.dropna(subset=label_column), feature_columns
    ).withColumn("_label", array_position(labels, col(label_column)) - 1)
    estimator = NaiveBayes(
        modelType="gaussian",
        featuresCol=_FEATURES,
        labelCol="_label",
        predictionCol=_INDEX,
    )
    predictions_df = estimator.fit(indexed_df).transform(
        _assemble_features(test_df, feature_columns)
    )
    return predictions_df.select(
        *test_df.columns, get(labels, col(_INDEX).cast("int")).alias(prediction_column)
    )


def assign_clusters(
    df: DataFrame,
    feature_columns: Sequence[str],
    k: int,
    number_by: str,
    num_runs: int = 3,
) -> DataFrame:
    """Add a zero-based ``cluster`` column using k-means, with IDs ordered by the mean of the ``number_by`` feature.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is kept.
    Training uses the distinct points, weighted by frequency.
    """
    spark = df.sparkSession
    point_counts = ScratchStore(spark, "points").save(
        df.groupBy(*feature_columns).count()
    )
    if not point_counts.size:
        return df.withColumn("cluster", lit(None).cast("int"))
    train_df = _assemble_features(point_counts.rows, feature_columns)
    make_estimator = partial(
        KMeans, k=k, featuresCol=_FEATURES, weightCol="count", predictionCol=_INDEX
    )
    models = run_concurrently(
        spark,
        [partial(make_estimator(seed=seed).fit, train_df) for seed in range(num_runs)],
    )

    best_model = min(models, key=lambda model: model.summary.trainingCost)
    means = [
        center[feature_columns.index(number_by)]
        for center in best_model.clusterCenters()
    ]
    sorted_indices = sorted(range(len(means)), key=means.__getitem__)
    cluster_id = (array_position(lit(sorted_indices), col(_INDEX)) - 1).cast("int")
    return best_model.transform(_assemble_features(df, feature_columns)).select(
        *df.columns, cluster_id.alias("cluster")
    )


def _assemble_features(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    return df.withColumn(_FEATURES, array_to_vector(array(*feature_columns)))
