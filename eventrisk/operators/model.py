"""The early-warning classifier: boosted trees from Spark MLlib.

Features are assembled into one vector column, the positive class is weighted
by ``negatives / positives`` of the training rows through a weight column,
and a binary gradient-boosted tree model (100 trees, learning rate 0.1, depth
6, 256 bins, seed 42) is fitted with MLlib, which distributes the split search over the
training rows. Scoring is a plain transformation, so it runs where the rows
are and never gathers them.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.operators.labels import invalid_label

TREES = 100
LEARNING_RATE = 0.1
DEPTH = 6
SEED = 42
# Candidate split points per feature: 256 histogram bins, as in the original
# study's boosted-tree setup.
BINS = 256

# Training rows per task of the fit. For every node of every tree, each task
# sends a histogram of all features, whose size does not depend on its rows, so
# what is shuffled grows with the number of tasks. So many rows keep a task busy
# for longer than its histograms do.
ROWS_PER_TASK = 200_000

_FEATURES = "_features"
_LABEL = "_label"
_WEIGHT = "_weight"


def require_binary_labels(df: DataFrame, label_col: str = "is_anomaly") -> None:
    """Fail when any label is not 0 or 1 (NULL and NaN included)."""
    bad = df.where(invalid_label(label_col)).groupBy(label_col).count().limit(10).collect()
    if bad:
        raise ValueError(f"labels other than 0 and 1 found: {[(r[0], r[1]) for r in bad]}")


def assemble(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Add the feature vector; a missing feature value fails the job."""
    return VectorAssembler(inputCols=feature_cols, outputCol=_FEATURES, handleInvalid="error").transform(df)


def classifier() -> GBTClassifier:
    return GBTClassifier(
        featuresCol=_FEATURES,
        labelCol=_LABEL,
        weightCol=_WEIGHT,
        maxIter=TREES,
        stepSize=LEARNING_RATE,
        maxDepth=DEPTH,
        maxBins=BINS,
        seed=SEED,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
    )


def training_partitions(spark: SparkSession, n_rows: int) -> int:
    """Partitions for ``n_rows`` training rows: one per ROWS_PER_TASK, at most one per core."""
    return max(1, min(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK)))


def fit(train: DataFrame, feature_cols: list[str], positive_weight: float,
        label_col: str = "is_anomaly", n_rows: int | None = None) -> GBTClassificationModel:
    """Fit on ``train``: positives weigh ``positive_weight``, negatives 1.

    With ``n_rows`` (the number of training rows, when the caller already
    counted them) the rows are spread over partitions sized to that count.
    """
    if n_rows is not None:
        train = train.repartition(training_partitions(train.sparkSession, n_rows))
    rows = assemble(train, feature_cols).select(
        _FEATURES,
        F.col(label_col).cast("double").alias(_LABEL),
        F.when(F.col(label_col) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)).alias(_WEIGHT),
    )
    rows = rows.persist()
    try:
        return classifier().fit(rows)
    finally:
        rows.unpersist()


def score(model: GBTClassificationModel, df: DataFrame, feature_cols: list[str],
          prob_col: str = "Predicted_Probability") -> DataFrame:
    """``df`` with the model's probability of class 1 added."""
    scored = model.transform(assemble(df, feature_cols))
    return scored.withColumn(prob_col, vector_to_array("probability")[1]).drop(
        _FEATURES, "rawPrediction", "probability", "prediction"
    )


def save(model: GBTClassificationModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str, session: SparkSession | None = None) -> GBTClassificationModel:
    """Load a saved model, with ``session`` when given (else the active one)."""
    reader = GBTClassificationModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(path)


def split_gains(spark: SparkSession, model_path: str) -> DataFrame:
    """Every split of a saved model: ``tree, feature_index, gain``.

    The gain of a split is the loss it removes: the impurity decrease MLlib
    stores per node (a per-row figure) times the node's weighted row count
    (the first impurity statistic). Unscaled, a split deep in a tree on a
    handful of rows would weigh as much as the root split. Read with Spark
    from the model's stored node table, so the trees are never walked node by
    node on the driver.
    """
    nodes = spark.read.parquet(f"{model_path.rstrip('/')}/data")
    return nodes.where(F.col("nodeData.leftChild") >= 0).select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.split.featureIndex").alias("feature_index"),
        (F.col("nodeData.gain") * F.col("nodeData.impurityStats")[0]).alias("gain"),
    )


def gain_importance(spark: SparkSession, model_path: str, feature_cols: list[str], top: int = 15) -> DataFrame:
    """Mean gain per split of each feature split on, the ``top`` largest ranked.

    Ties go to the feature name in ascending order.
    """
    names = spark.createDataFrame(list(enumerate(feature_cols)), "feature_index int, feature string")
    per = split_gains(spark, model_path).groupBy("feature_index").agg(F.avg("gain").alias("importance"))
    ranked = per.join(F.broadcast(names), "feature_index").select(
        "feature",
        "importance",
        # At most one row per feature column, so one ordered window is small.
        F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int").alias("rank"),
    )
    return ranked.where(F.col("rank") <= top).select("rank", "feature", "importance")
