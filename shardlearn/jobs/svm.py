"""Fit, update, tune and apply support-vector machines.

Use ``svm_predict_saved`` to score rows with the ``models`` table these jobs write, or
``dataset_folder_svm_predict`` to score files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, explode, expr, lit

from shardlearn.functions.vectors import all_finite
from shardlearn.jobs import inputs
from shardlearn.operators import batches, metrics
from shardlearn.operators.svm import incremental, multiclass, regional, scoring
from shardlearn.operators.svm.fitting import SvmFit, fit
from shardlearn.operators.svm.kernels import Kernel, SvmSettings
from shardlearn.operators.svm.saved import SavedModels
from shardlearn.plans.ordering import number_rows
from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import Output, checkpoint
from shardlearn.sources import labelled_files
from shardlearn.sources.digits import SHAPE
from shardlearn.sources.instances import (
    DATASET_KEYS,
    MULTICLASS_CONDITION,
    BINARY_CONDITION,
    Catalogue,
    with_binary_label,
    select_instance_results,
)
from shardlearn.sources.tables import read_table

RBF = SvmSettings(Kernel("rbf", gamma=3))
BROAD_RBF = SvmSettings(Kernel("rbf", gamma=2))
HIGH_COST_RBF = SvmSettings(Kernel("rbf", gamma=4), cost=10)
NARROW_RBF = SvmSettings(Kernel("rbf", gamma=50))
PIXEL_RBF = SvmSettings(Kernel("rbf", gamma=0.02))
QUADRATIC = SvmSettings(Kernel("poly", gamma=3, degree=2, coef0=2), cost=100)
SIGMOID = SvmSettings(Kernel("sigmoid", gamma=2))
PREDICTION_EXPR = "int(decision > 0) AS prediction"


def _fit_binary_datasets(
    catalogue: Catalogue, settings: SvmSettings, out: Output
) -> tuple[SvmFit, DataFrame]:
    svm_fit = fit(with_binary_label(catalogue.train()), DATASET_KEYS, settings)
    return svm_fit, out.write("models", svm_fit.models())


def svm_fit_rbf(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SvmSettings = RBF,
    output: str | None = None,
) -> DataFrame:
    """Fit an RBF-kernel SVM on each binary dataset and return every training row's coefficient and margin.

    Writes ``models`` and ``support_vectors``.
    """
    out = Output(spark, output)
    svm_fit, _ = _fit_binary_datasets(
        Catalogue(spark, data_dir, BINARY_CONDITION), settings, out
    )
    out.write("support_vectors", svm_fit.support_vectors())
    return select_instance_results(
        svm_fit.rows, "int(label) AS label", "abs(coef) AS alpha", "bias", "decision"
    )


def svm_fit_sigmoid(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SvmSettings = SIGMOID,
    output: str | None = None,
) -> DataFrame:
    """Fit a sigmoid-kernel SVM on each binary dataset. The kernel is indefinite, so the optimum is local.

    Writes ``models`` and ``support_vectors``.
    """
    return svm_fit_rbf(spark, data_dir, settings=settings, output=output)


def svm_fit_linear(
    spark: SparkSession, data_dir: str, *, cost: float = 1.0, output: str | None = None
) -> DataFrame:
    """Fit a linear SVM on each binary dataset and return its weights.

    Writes ``models``.
    """
    catalogue = Catalogue(spark, data_dir, BINARY_CONDITION)
    settings = SvmSettings(Kernel("linear"), cost)
    svm_fit, _ = _fit_binary_datasets(catalogue, settings, Output(spark, output))
    return svm_fit.summary().selectExpr(
        *DATASET_KEYS, "n_rows AS n_train", "weights", "bias", "objective"
    )


def svm_fit_poly(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SvmSettings = QUADRATIC,
    output: str | None = None,
) -> DataFrame:
    """Fit a polynomial-kernel SVM on each binary dataset and score its test instances.

    Writes ``models``.
    """
    catalogue = Catalogue(spark, data_dir, BINARY_CONDITION)
    _, models_df = _fit_binary_datasets(catalogue, settings, Output(spark, output))
    return select_instance_results(
        scoring.decide(catalogue.test(), models_df, DATASET_KEYS),
        "label",
        "decision",
        PREDICTION_EXPR,
    )


def svm_fit_multiclass(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SvmSettings = BROAD_RBF,
    output: str | None = None,
) -> DataFrame:
    """Fit one-vs-one SVMs on each dataset with three or more classes and classify its test instances by voting.

    Writes ``models``.
    """
    catalogue = Catalogue(spark, data_dir, MULTICLASS_CONDITION)
    models_df = Output(spark, output).write(
        "models",
        multiclass.fit_pairs(catalogue.train(), DATASET_KEYS, settings).models(),
    )
    scored_df = catalogue.datasets.join(
        multiclass.vote(catalogue.test(), models_df, DATASET_KEYS)
    )
    votes_expr = "transform(sequence(0, n_classes - 1), class -> coalesce(votes[class], 0)) AS votes"
    return select_instance_results(
        scored_df, "label", "n_models", votes_expr, "prediction"
    )


def _with_row_positions(train_df: DataFrame) -> DataFrame:
    return number_rows(
        train_df, DATASET_KEYS, "row_id", "row_pos", sparse=True, total="n_rows"
    )


def _assign_batches(train_df: DataFrame, batch_size: int | None) -> DataFrame:
    rows_per_batch = (
        expr("greatest(100, (n_rows + 9) div 10)") if batch_size is None else batch_size
    )
    batched_df = _with_row_positions(train_df).withColumns(
        {
            "batch_id": batches.batch_of("row_pos", rows_per_batch),
            "n_batches": batches.batch_of(col("n_rows") - 1, rows_per_batch) + 1,
        }
    )
    return checkpoint(batched_df.drop("n_rows"))


def _with_batch_count(test_df: DataFrame, last: SvmFit) -> DataFrame:
    return Lookup(
        last.rows.select(*DATASET_KEYS, col("n_batches").cast("int")).distinct(),
        DATASET_KEYS,
    ).join(test_df)


def svm_fit_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int | None = None,
    settings: SvmSettings = HIGH_COST_RBF,
    output: str | None = None,
) -> DataFrame:
    """Train an SVM incrementally on each binary dataset and score its test instances with the final model.

    Only support vectors are retained between batches. ``batch_size`` defaults to a tenth of the dataset's training
    rows, with a minimum of 100. Writes ``models`` and ``support_vectors``.
    """
    out = Output(spark, output)
    catalogue = Catalogue(spark, data_dir, BINARY_CONDITION)
    final_fit = incremental.fit_batches(
        _assign_batches(with_binary_label(catalogue.train()), batch_size),
        DATASET_KEYS,
        settings,
    )
    out.write("support_vectors", final_fit.support_vectors())
    scored_df = scoring.decide(
        _with_batch_count(catalogue.test(), final_fit),
        out.write("models", final_fit.models()),
        DATASET_KEYS,
    )
    return select_instance_results(
        scored_df, "label", "n_batches", "decision", PREDICTION_EXPR
    )


def svm_fit_incremental_multiclass(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: DataFrame | str | None = None,
    batch_size: int | None = None,
    settings: SvmSettings = HIGH_COST_RBF,
    output: str | None = None,
) -> DataFrame:
    """Train one-vs-one SVMs incrementally and classify test instances by voting across the final models.

    Uses the datasets with three or more classes, or ``rows`` if provided: a DataFrame or path with the columns of
    ``instances``, finite features, and labels of any orderable type. Only support vectors are retained between batches.
    ``batch_size`` defaults to a tenth of the dataset's training rows, with a minimum of 100. Writes ``models`` and
    ``support_vectors``.
    """
    out = Output(spark, output)
    if rows is None:
        instances_df = Catalogue(spark, data_dir, MULTICLASS_CONDITION).usable()
    else:
        instances_df = inputs.resolve_table(spark, rows).selectExpr(
            *DATASET_KEYS, "instance_id AS row_id", "features", "label", "split"
        )
    train_df, test_df = (
        instances_df.filter(col("split") == split).drop("split")
        for split in ("train", "test")
    )
    final_fit = incremental.fit_pair_batches(
        _assign_batches(train_df.dropna(subset="label"), batch_size),
        DATASET_KEYS,
        settings,
    )
    out.write("support_vectors", multiclass.support_rows(final_fit))
    scored_df = multiclass.vote(
        _with_batch_count(test_df, final_fit),
        out.write("models", final_fit.models()),
        DATASET_KEYS,
    )
    return select_instance_results(
        scored_df, "label", "n_batches", "model_labels", "decisions", "prediction"
    )


def svm_update_support_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SvmSettings = QUADRATIC,
    output: str | None = None,
) -> DataFrame:
    """Fit an SVM on the older half of each binary dataset, update it with the newer half, and return row lineage.

    ``source_pos`` is a row's position among the initial fit's support vectors or among the new rows. Each fit
    writes a ``version`` partition of ``models`` and ``support_vectors``. Version 2 supersedes version 1: it contains
    the support vectors retained after the update, oldest first.
    """
    out = Output(spark, output)
    row_keys = [*DATASET_KEYS, "row_id"]

    def write_version(svm_fit: SvmFit, version: int) -> DataFrame:
        out.write(f"models/version={version}", svm_fit.models())
        vectors_df = number_rows(
            svm_fit.support_vectors(), DATASET_KEYS, "row_id", "vector_pos", sparse=True
        )
        return out.write(f"support_vectors/version={version}", vectors_df)

    train_df = _with_row_positions(
        with_binary_label(Catalogue(spark, data_dir, BINARY_CONDITION).train())
    )
    origin_col = expr("if(2 * row_pos < n_rows, 'old', 'new')")
    tagged_df = checkpoint(
        train_df.withColumn("origin", origin_col).drop("row_pos", "n_rows")
    )
    initial_fit = fit(tagged_df.filter("origin = 'old'"), DATASET_KEYS, settings)
    updated_fit = incremental.update(
        write_version(initial_fit, version=1),
        tagged_df.filter("origin = 'new'"),
        DATASET_KEYS,
        settings,
    )
    write_version(updated_fit, version=2)

    initial_alphas_df = initial_fit.rows.select(
        *row_keys, "origin", F.abs("coef").alias("first_alpha")
    )
    updated_alphas_df = updated_fit.rows.select(
        *row_keys, "origin", F.abs("coef").alias("second_alpha")
    )
    numbered_df = number_rows(
        updated_alphas_df,
        [*DATASET_KEYS, "origin"],
        "row_id",
        "source_pos",
        sparse=True,
    )
    lineage_df = initial_alphas_df.join(numbered_df, [*row_keys, "origin"], "full")
    return select_instance_results(
        lineage_df, "origin", "first_alpha", "second_alpha", "source_pos"
    )


def svm_parameter_search(
    spark: SparkSession,
    data_dir: str,
    *,
    costs: Sequence[float] = (1, 10),
    gammas: Sequence[float] = (2, 3, 4),
    output: str | None = None,
) -> DataFrame:
    """Grid-search RBF SVM hyperparameters on each binary dataset and flag the combination with the best test accuracy.

    Writes each dataset's best model to ``models``.
    """
    catalogue = Catalogue(spark, data_dir, BINARY_CONDITION)
    param_cols = ["cost", "gamma"]
    train_with_costs_df = with_binary_label(catalogue.train()).withColumn(
        "cost", explode(lit(list(costs)))
    )
    models_df = fit(
        train_with_costs_df.withColumn("gamma", explode(lit(list(gammas)))),
        [*DATASET_KEYS, *param_cols],
        RBF,
    ).models()
    scored_df = scoring.decide(
        catalogue.test(), models_df, DATASET_KEYS, param_cols
    ).selectExpr("*", PREDICTION_EXPR)
    metrics_df = checkpoint(
        metrics.mark_best(
            metrics.accuracy(scored_df, [*DATASET_KEYS, *param_cols], "n_test"),
            DATASET_KEYS,
            *param_cols,
        )
    )
    best_params_lookup = Lookup(
        metrics_df.filter("best").select(*DATASET_KEYS, *param_cols),
        [*DATASET_KEYS, *param_cols],
    )
    Output(spark, output).write(
        "models", best_params_lookup.join(models_df, "left_semi")
    )
    return metrics_df.drop("accuracy")


def svm_predict(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply the stored kernel models to every instance of their datasets.

    Writes invalid models and their rejection reasons to ``quarantine``.
    """
    catalogue = Catalogue(spark, data_dir)
    validated_df = scoring.check_models(
        catalogue.datasets.join(read_table(spark, data_dir, "svm_models"), "left")
    )
    terms_df = scoring.to_terms(
        Output(spark, output).quarantine(validated_df, "model_id", *DATASET_KEYS),
        ["model_id", *DATASET_KEYS],
    )
    scored_df = scoring.decide(
        catalogue.scorable(), terms_df, DATASET_KEYS, ["model_id"]
    )
    return scored_df.selectExpr(
        "model_id", "row_id AS instance_id", "decision", PREDICTION_EXPR
    )


def svm_predict_saved(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    rows: DataFrame | str | None = None,
    max_error: float | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score every instance, or the provided unlabelled ``rows``, with a saved ``models`` table.

    If ``models`` is provided, fitting is skipped; otherwise ``svm_fit_rbf`` runs first. ``rows`` must contain
    ``instance_id``, ``features`` and the models' grouping key. Multiclass models predict by voting and produce no
    ``decision`` value. Setting ``max_error`` lets RBF models skip distant support vectors. Writes ``predictions``.
    """
    out = Output(spark, output)
    if models is None:
        svm_fit_rbf(spark, data_dir, output=out.folder)
    saved_models = SavedModels.read(spark, models or out.path("models"))
    if rows is None:
        queries_df = Catalogue(spark, data_dir).scorable()
    elif saved_models.keys == DATASET_KEYS:
        queries_df = Catalogue(spark, data_dir).own_rows(rows)
    else:
        input_df = (
            inputs.resolve_table(spark, rows)
            .filter(all_finite("features"))
            .withColumnRenamed("instance_id", "row_id")
        )
        queries_df = input_df.select(
            *[key for key in saved_models.keys if key in input_df.columns],
            "row_id",
            "features",
        )
    prediction_expr = "prediction" if saved_models.has_pairs else PREDICTION_EXPR
    scored_df = saved_models.score(queries_df, max_error).selectExpr(
        "row_id AS instance_id", *saved_models.keys, "decision", prediction_expr
    )
    return out.write("predictions", scored_df)


def svm_predict_nearby(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    settings: SvmSettings = NARROW_RBF,
    max_error: float = 0.001,
    output: str | None = None,
) -> DataFrame:
    """Score every instance to within ``max_error`` using only nearby support vectors, and count kernel evaluations.

    If RBF ``models`` are provided, fitting is skipped; otherwise ``svm_fit_rbf`` runs first with ``settings``. Narrower
    kernels reduce a row's ``n_kernels`` relative to the model's ``n_vectors``. Writes ``predictions``.
    """
    out = Output(spark, output)
    if models is None:
        svm_fit_rbf(spark, data_dir, settings=settings, output=out.folder)
    saved_models = SavedModels.read(spark, models or out.path("models"))
    scored_df = saved_models.score(Catalogue(spark, data_dir).scorable(), max_error)
    return out.write(
        "predictions",
        select_instance_results(
            scored_df, "decision", PREDICTION_EXPR, "n_vectors", "n_kernels"
        ),
    )


def dataset_folder_svm_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "datasets",
    settings: SvmSettings = RBF,
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Fit one SVM per labelled TSV file and summarise it.

    Writes ``models``, ``support_vectors`` with their ``row_pos`` in the file, and ``quarantine``.
    """
    out, keys = Output(spark, output), ["file_path"]
    train_df = inputs.parse_labelled_rows(
        inputs.read_labelled_lines(spark, data_dir, folder, from_files), out
    )
    svm_fit = fit(
        checkpoint(number_rows(train_df, keys, "row_id", "row_pos")), keys, settings
    )
    out.write("models", svm_fit.models())
    out.write("support_vectors", svm_fit.support_vectors())
    return svm_fit.summary().drop("bias", "weights")


def dataset_folder_svm_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    folder: str = "datasets",
    max_error: float | None = None,
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Score the lines of each TSV file with the SVM saved for that file, whether or not they have a valid label.

    If ``models`` is provided, fitting is skipped; otherwise ``dataset_folder_svm_fit`` runs first and writes under
    ``fit``. Writes ``predictions``, ``files_without_model``, and ``quarantine`` for lines that could not be scored.
    """
    out, keys = Output(spark, output), ["file_path"]
    if models is None:
        dataset_folder_svm_fit(
            spark,
            data_dir,
            folder=folder,
            from_files=from_files,
            output=out.path("fit"),
        )
    saved_models = SavedModels.read(spark, models or out.path("fit/models"))
    if saved_models.keys != keys:
        raise ValueError(
            f"these models were fitted per {', '.join(saved_models.keys)}, not per file"
        )
    lines_df = inputs.read_labelled_lines(spark, data_dir, folder, from_files)
    width_col = F.max(array_size("features")).alias("width")
    model_lookup = Lookup(
        saved_models.terms.groupBy(*keys)
        .agg(width_col)
        .withColumn("has_model", lit(True)),
        keys,
    )

    files_df = (
        lines_df.select(*keys)
        .distinct()
        .join(labelled_files.read_headers(lines_df), keys, "left")
    )
    reason_col = expr("if(target_pos IS NULL, 'no_target_column', 'no_model')").alias(
        "reason"
    )
    out.write(
        "files_without_model",
        model_lookup.join(files_df.select(*keys, reason_col), "left_anti"),
    )

    mismatch_expr = "CASE WHEN has_model IS NULL THEN 'no_model' WHEN size(features) != width THEN 'wrong_width' END"
    validated_df = model_lookup.join(labelled_files.validate_queries(lines_df), "left")
    validated_df = validated_df.withColumn(
        "reason", coalesce("reason", expr(mismatch_expr))
    )
    validated_df = checkpoint(
        validated_df.withColumn("line", expr("if(reason IS NULL, NULL, line)"))
    )
    queries_df = out.quarantine(validated_df, *keys, "line_no", "line").select(
        *keys, "line_no", "label", "features"
    )
    scored_df = saved_models.score(queries_df, max_error).select(
        *keys, "line_no", "label", "decision", "prediction"
    )
    return out.write("predictions", scored_df)


def svm_digit_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SvmSettings = PIXEL_RBF,
    region_size: int = 4096,
    output: str | None = None,
) -> DataFrame:
    """Train a ten-class RBF SVM on all training digits, partitioned into regions, and classify the test digits.

    Each region has at most ``region_size`` distinct images; larger regions cost more but better approximate an exact
    global fit. Writes ``region_centres`` and ``region_machines``, which can be loaded with ``RegionalSvm.load``.
    """
    train_df, test_df = inputs.load_digit_vectors(spark, data_dir)
    model = regional.RegionalSvm.fit(train_df, SHAPE, settings, region_size).save(
        Output(spark, output)
    )
    return model.predict(test_df).selectExpr(
        "row_id AS image_id", "label", "prediction"
    )
