"""Distance, nearest-neighbour search and k-NN classification jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    posexplode,
    zeroifnull,
)

from shardlearn.jobs import inputs
from shardlearn.operators import metrics, neighbors
from shardlearn.operators.batches import Selection, as_condition
from shardlearn.operators.svm import local
from shardlearn.plans.ordering import number_rows
from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import Output, checkpoint
from shardlearn.sources import readings
from shardlearn.sources.digits import SHAPE
from shardlearn.sources.instances import (
    DATASET_KEYS,
    Catalogue,
    select_instance_results,
)
from shardlearn.sources.readings import STREAM_KEYS

# A DataFrame of instances or a Parquet path; None falls back to the catalogue's instances.
TableSource = DataFrame | str | None
FIVE_FOLDS = tuple(f"row_pos % 5 = {fold}" for fold in range(5))


def euclidean_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean distance from each dataset's first test instance to all its training instances."""
    catalogue = Catalogue(spark, data_dir)
    probes = (
        catalogue.test()
        .groupBy(*DATASET_KEYS)
        .agg(
            F.min("row_id").alias("probe_id"),
            min_by("features", "row_id").alias("probe"),
        )
    )
    return select_instance_results(
        neighbors.distances_to_probe(catalogue.train(), probes, DATASET_KEYS),
        "probe_id",
        "distance",
    )


def nearest_rows(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Find the ``k`` readings in each stream nearest to its latest reading, including that reading itself."""
    features = readings.float_vector(readings.LEVELS).alias("features")
    history = inputs.load_valid_readings(spark, data_dir).select(
        *readings.READING_KEYS, "label", features
    )
    probes = history.groupBy(*STREAM_KEYS).agg(max_by("features", "seq").alias("probe"))
    distances = neighbors.distances_to_probe(
        history, probes, STREAM_KEYS, len(readings.LEVELS)
    ).drop("features")
    nearest = neighbors.first_neighbors(
        neighbors.keep_nearest(distances, STREAM_KEYS, k, "seq"), k
    )
    return nearest.select(*STREAM_KEYS, "neighbor_pos", "seq", "label", "distance")


def knn_join(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Join each test instance to the ``k`` nearest training instances in its dataset, using exact search."""
    catalogue = Catalogue(spark, data_dir)
    nearest = neighbors.first_neighbors(
        neighbors.knn_join(catalogue.test(), catalogue.train(), DATASET_KEYS, k), k
    )
    return nearest.selectExpr(
        "row_id AS instance_id",
        "neighbor_pos",
        *DATASET_KEYS,
        "neighbor_id",
        "neighbor_label",
        "distance",
    )


def _resolve_train_and_queries(
    catalogue: Catalogue,
    train: TableSource,
    queries: TableSource,
    default_queries: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    return (
        (
            catalogue.train()
            if train is None
            else catalogue.own_rows(train, labelled=True)
        ),
        (
            default_queries
            if queries is None
            else catalogue.own_rows(queries).withColumn("label", lit(None).cast("int"))
        ),
    )


def _report_train_sizes(
    catalogue: Catalogue, train: DataFrame, k: int, out: Output
) -> Lookup:
    """Return a lookup of ``n_train`` per dataset, and write datasets with ``n_train < k`` to ``small_datasets``."""
    counts = catalogue.datasets.table.join(
        train.groupBy(*DATASET_KEYS).count(), DATASET_KEYS, "left"
    )
    train_sizes = Lookup(
        counts.select(*DATASET_KEYS, zeroifnull("count").alias("n_train")), DATASET_KEYS
    )
    out.write("small_datasets", train_sizes.table.filter(col("n_train") < k))
    return train_sizes


def knn_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    train: TableSource = None,
    queries: TableSource = None,
    k: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Classify the test instances, or ``queries`` if given, by majority vote of their ``k`` nearest training rows.

    Writes ``predictions``. Datasets with fewer than ``k`` training rows produce no predictions and are written to
    ``small_datasets``.
    """
    out = Output(spark, output)
    catalogue = Catalogue(spark, data_dir)
    train, queries = _resolve_train_and_queries(
        catalogue, train, queries, catalogue.test()
    )
    _report_train_sizes(catalogue, train, k, out)
    predictions = neighbors.predict(queries, train, DATASET_KEYS, k)
    return out.write(
        "predictions",
        select_instance_results(predictions, "label", "prediction", "n_votes"),
    )


def knn_svm_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    train: TableSource = None,
    queries: TableSource = None,
    k: int = 7,
    cost: float = 1.0,
    output: str | None = None,
) -> DataFrame:
    """Classify each test instance, or each row of ``queries``, with linear SVMs fitted on its nearest training rows.

    Fitting is skipped when all neighbours have the same label. Writes ``predictions``.
    """
    catalogue = Catalogue(spark, data_dir)
    train, queries = _resolve_train_and_queries(
        catalogue, train, queries, catalogue.test()
    )
    predictions = local.predict(queries, train, DATASET_KEYS, k, cost)
    return Output(spark, output).write(
        "predictions",
        select_instance_results(predictions, "label", "n_labels", "prediction"),
    )


def classify_unlabelled_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    train: TableSource = None,
    queries: TableSource = None,
    vote_k: int = 10,
    svm_k: int = 7,
    cost: float = 1.0,
    output: str | None = None,
) -> DataFrame:
    """Classify instances without a valid label, or ``queries`` if given, by both majority vote and a local SVM.

    A prediction is null if the dataset has too few training rows. Writes ``predictions`` and ``small_datasets``.
    """
    out = Output(spark, output)
    catalogue = Catalogue(spark, data_dir)
    k = max(vote_k, svm_k)
    train, queries = _resolve_train_and_queries(
        catalogue, train, queries, catalogue.unlabelled()
    )
    train_sizes = _report_train_sizes(catalogue, train, k, out)
    join_keys = [*DATASET_KEYS, "row_id"]
    nearest = checkpoint(
        neighbors.knn_join(queries, train, DATASET_KEYS, k, with_features=True)
    )
    knn_predictions = neighbors.majority_vote(
        neighbors.first_neighbors(nearest.drop("features"), vote_k)
    )
    results = train_sizes.join(queries.select(*join_keys))
    for name, predictions in {
        "knn_prediction": knn_predictions,
        "svm_prediction": local.vote(nearest, svm_k, cost),
    }.items():
        results = results.join(
            predictions.select(*join_keys, col("prediction").alias(name)),
            join_keys,
            "left",
        )
    return out.write(
        "predictions",
        select_instance_results(results, "n_train", "knn_prediction", "svm_prediction"),
    )


def dataset_folder_cross_validate(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "datasets",
    folds: Sequence[Selection] = FIVE_FOLDS,
    k: int = 10,
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Cross-validate a k-NN classifier on each labelled TSV file and report accuracy per fold.

    A fold is a (first, last) range of row positions or a predicate on ``row_pos``, ``n_rows``, ``features`` and
    ``label``. Its rows are held out and predicted from the file's remaining rows. Writes ``accuracies`` and
    ``quarantine``. Folds that leave fewer than ``k`` training rows are written to ``small_folds``.
    """
    out = Output(spark, output)
    fold_keys = ["file_path", "fold"]
    records = inputs.parse_labelled_rows(
        inputs.read_labelled_lines(spark, data_dir, folder, from_files), out
    )
    numbered = checkpoint(
        number_rows(records, ["file_path"], "row_id", "row_pos", total="n_rows")
    )
    fold_masks = array(
        *[as_condition(fold, "row_pos").eqNullSafe(True) for fold in folds]
    )
    fold_membership = posexplode(fold_masks).alias("fold", "held_out")
    rows = numbered.select(
        "file_path",
        fold_membership,
        col("row_pos").alias("row_id"),
        "features",
        "label",
    )
    train_sizes = checkpoint(
        rows.groupBy(*fold_keys).agg(expr("count_if(NOT held_out) AS n_train"))
    )
    out.write("small_folds", train_sizes.filter(col("n_train") < k))
    predictions = neighbors.predict(
        rows.filter("held_out"), rows.filter("NOT held_out"), fold_keys, k
    )
    return out.write(
        "accuracies",
        train_sizes.join(metrics.accuracy(predictions, fold_keys, "n_test"), fold_keys),
    )


def neighbor_purity(spark: SparkSession, data_dir: str, *, k: int = 7) -> DataFrame:
    """Flag training instances whose neighbours all share one label. Mixed labels indicate a class boundary."""
    train = Catalogue(spark, data_dir).train()
    nearest = neighbors.first_neighbors(
        neighbors.knn_join(train.drop("label"), train, DATASET_KEYS, k), k
    )
    return select_instance_results(
        neighbors.count_labels(nearest), "n_labels", "n_labels = 1 AS pure"
    )


def knn_k_sweep(
    spark: SparkSession, data_dir: str, *, ks: Sequence[int] = (1, 3, 5, 7, 9, 10)
) -> DataFrame:
    """Evaluate each value in ``ks`` using a single neighbour search, and flag the most accurate per dataset."""
    catalogue = Catalogue(spark, data_dir)
    nearest = neighbors.knn_join(
        catalogue.test(), catalogue.train(), DATASET_KEYS, max(ks)
    )
    nearest_per_k = neighbors.first_neighbors(
        nearest.withColumn("k", explode(lit(list(ks)))), col("k")
    )
    return metrics.mark_best(
        metrics.accuracy(
            neighbors.majority_vote(nearest_per_k), [*DATASET_KEYS, "k"], "n_test"
        ),
        DATASET_KEYS,
        "k",
    )


def _find_nearest_digits(
    spark: SparkSession, data_dir: str, k: int, **search: float
) -> DataFrame:
    train, test = inputs.load_digit_vectors(spark, data_dir)
    return neighbors.first_neighbors(
        neighbors.knn_join(test, train, SHAPE, k, **search), k
    )


def knn_digit_predict(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Classify each test digit by majority vote of its ``k`` nearest training images, using exact search."""
    predictions = neighbors.majority_vote(_find_nearest_digits(spark, data_dir, k))
    return predictions.selectExpr(
        "row_id AS image_id", "label", "prediction", "nearest_id"
    )


def knn_digit_outliers(
    spark: SparkSession, data_dir: str, *, k: int = 10, output: str | None = None
) -> DataFrame:
    """Compute each test digit's exact k-NN distances to the training images for outlier detection.

    ``n_agreeing`` counts the neighbours that share the digit's label. Writes ``outliers``, which also includes
    ``n_skipped``: the number of training images pruned using their sketches, without computing the full distance.
    """
    train, test = inputs.load_digit_vectors(spark, data_dir)
    nearest = neighbors.first_neighbors(
        neighbors.filtered_knn_join(test, train, SHAPE, k), k
    )
    neighbor_stats = nearest.groupBy(col("row_id").alias("image_id"), "label").agg(
        F.min("distance").alias("nearest_distance"),
        F.max("distance").alias("kth_distance"),
        expr("count_if(neighbor_label = label)").alias("n_agreeing"),
        F.max("n_skipped").alias("n_skipped"),
    )
    return Output(spark, output).write("outliers", neighbor_stats).drop("n_skipped")


def knn_join_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    reach: float = 0.35,
    cell_size: int = 1024,
) -> DataFrame:
    """Find each test digit's approximate ``k`` nearest training images, searching only the best candidate cells.

    The images are partitioned into cells of about ``cell_size`` rows. A larger ``reach``, up to 1, improves recall at
    a higher compute cost.
    """
    nearest = _find_nearest_digits(spark, data_dir, k, reach=reach, cell_size=cell_size)
    return nearest.selectExpr(
        "row_id AS image_id", "neighbor_pos", "neighbor_id", "distance"
    )
