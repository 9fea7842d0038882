"""Train, apply and evaluate category classifiers on stored embeddings."""

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_size,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    transform,
)

from stallsight.functions.vectors import cross_entropy
from stallsight.operators.aggregates import mean_vectors
from stallsight.operators.search import as_items, as_queries, find_top_matches
from stallsight.workspace import materialize, materialize_with_stats

# With exact zeros, MLlib would store the half-zero ReLU outputs as sparse blocks, which take twice as long to multiply.
_EPSILON = 1e-30


def _with_features(samples: DataFrame) -> DataFrame:
    rectified = transform("embedding", lambda value: greatest(value, lit(_EPSILON)))
    return samples.withColumn("features", array_to_vector(rectified))


def fit_head(
    train_df: DataFrame, reg_param: float = 0.3, max_iterations: int = 10_000
) -> LogisticRegressionModel:
    """Fit a regularised multinomial logistic regression on ReLU-activated embeddings. Raise if it does not converge."""
    estimator = LogisticRegression(
        family="multinomial", regParam=reg_param, maxIter=max_iterations, tol=1e-3
    )
    model = estimator.fit(
        materialize(_with_features(train_df).select("features", "label"))
    )
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"the head has not converged after {max_iterations:,} iterations"
        )
    return model


def predict_with_head(samples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the most probable class as ``predicted_label``, and its probability as ``confidence``."""
    return _select_predictions(
        model.transform(_with_features(samples)), samples.columns
    )


def fit_network(
    train_df: DataFrame,
    vector_col: str,
    layers: list[int],
    max_iterations: int,
    seed: int,
) -> MultilayerPerceptronClassificationModel:
    """Fit a multilayer perceptron with the given layer sizes. Stopping at ``max_iterations`` limits overfitting."""
    estimator = MultilayerPerceptronClassifier(
        layers=layers, maxIter=max_iterations, seed=seed
    )
    return estimator.fit(
        train_df.select(array_to_vector(vector_col).alias("features"), "label")
    )


def predict_with_network(
    samples: DataFrame, vector_col: str, model: MultilayerPerceptronClassificationModel
) -> DataFrame:
    """Add the most probable class as ``predicted_label``, and its probability as ``confidence``."""
    return _select_predictions(
        model.transform(samples.withColumn("features", array_to_vector(vector_col))),
        samples.columns,
    )


def _select_predictions(
    predictions: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    return predictions.select(
        *passthrough_cols,
        col("prediction").cast("int").alias("predicted_label"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def classify_by_centroid(split_samples: DataFrame) -> DataFrame:
    """Assign each validation and test sample the label of the nearest class centroid in the training split."""
    samples = materialize(
        split_samples.select("image_id", "split", "label", "embedding")
    )
    is_train = col("split") == "train"
    centroids = mean_vectors(samples.filter(is_train), ["label"], "embedding")
    queries = as_queries(
        samples.filter(~is_train), "image_id", "embedding", "split", "label"
    )
    matches = find_top_matches(
        queries,
        materialize_with_stats(as_items(centroids, "label", "mean")),
        1,
        decimals=6,
    )
    predictions = matches.withColumnsRenamed(
        {"query_id": "image_id", "item_id": "predicted_label"}
    )
    return predictions.select(
        "image_id", "split", "label", "predicted_label", "distance"
    )


def evaluate_splits(split_samples: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute loss and accuracy per split. Labels unknown to the model count as errors and are excluded from the loss."""
    scored_df = split_samples.join(
        predictions.select("image_id", "scores", "predicted_label"), "image_id", "left"
    )
    return scored_df.groupBy("split").agg(
        count("*").alias("samples"),
        count("scores").alias("scored"),
        count_if(col("label") >= array_size("scores")).alias("unknown_labels"),
        avg(cross_entropy(col("scores"), col("label"))).alias("loss"),
        avg((col("predicted_label") == col("label")).cast("double")).alias("accuracy"),
    )
