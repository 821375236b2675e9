"""Score, grow and train cascade networks."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, size

from shardlearn.functions.vectors import all_finite, is_finite
from shardlearn.jobs import inputs
from shardlearn.ml import ArrayAssembler, CascadeClassifier, CyclicalEncoder
from shardlearn.operators import metrics
from shardlearn.operators.cascade import scoring, topology
from shardlearn.operators.cascade.network import TRANSFERS, Transfer
from shardlearn.operators.cascade.training import (
    BINARY_TRAINING,
    Training,
    extend,
    grow,
    loss_history,
    train,
)
from shardlearn.plans.ordering import number_rows
from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import Output, filter_accepted, checkpoint
from shardlearn.plans.tasks import local_table
from shardlearn.sources.digits import DIGITS, SHAPE, SIDE
from shardlearn.sources.instances import (
    DATASET_KEYS,
    MULTICLASS_CONDITION,
    BINARY_CONDITION,
    Catalogue,
    select_instance_results,
)
from shardlearn.sources.readings import (
    READING_KEYS,
    LEVELS,
    STREAM_KEYS,
    WEEKDAY,
    deduplicate_readings,
    raw_features,
)
from shardlearn.sources.tables import read_table

NETWORK_KEYS = ["network_id"]
HAS_HIDDEN_UNITS = "size(hidden_units) > 0"
FINE_TUNING = Training(max_epochs=5, learning_rate=0.01, min_change=1e-6, window_size=3)
SHORT_TRAINING = Training(
    max_epochs=10, learning_rate=0.001, min_change=1e-6, window_size=3
)
SHORT_HIGH_LR_TRAINING = Training(
    max_epochs=10, learning_rate=0.01, min_change=1e-6, window_size=3
)
SOFTSIGN = Transfer(lambda x: x / (1 + np.abs(x)), lambda x: 1 / (1 + np.abs(x)) ** 2)


def _transfer_kwargs(transfer: str | Transfer) -> dict:
    """Build the ``transfer`` and ``transfers`` kwargs, registering a user-defined function as ``custom``."""
    if isinstance(transfer, str):
        return {"transfer": transfer, "transfers": TRANSFERS}
    return {"transfer": "custom", "transfers": TRANSFERS | {"custom": transfer}}


def _load_valid_networks(
    spark: SparkSession, data_dir: str, catalogue: Catalogue, out: Output | None = None
) -> DataFrame:
    """Load the networks that pass validation. If ``out`` is provided, quarantine the invalid ones there."""
    stored_df = read_table(spark, data_dir, "cascade_networks")
    validated_df = topology.check_networks(catalogue.datasets.join(stored_df, "left"))
    return (
        out.quarantine(validated_df, *NETWORK_KEYS, *DATASET_KEYS)
        if out
        else filter_accepted(validated_df)
    ).select(*stored_df.columns)


def _score_stored_networks(
    spark: SparkSession, data_dir: str, condition: str, output: str | None
) -> DataFrame:
    catalogue = Catalogue(spark, data_dir)
    networks_df = _load_valid_networks(
        spark, data_dir, catalogue, Output(spark, output)
    ).filter(condition)
    return scoring.score(
        catalogue.scorable(), networks_df, DATASET_KEYS, NETWORK_KEYS
    ).selectExpr(
        *NETWORK_KEYS,
        "row_id AS instance_id",
        "hidden_values",
        "probabilities",
        "prediction",
    )


def linear_score(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score every instance with its dataset's networks that have no hidden units.

    Writes malformed networks to ``quarantine``.
    """
    return _score_stored_networks(
        spark, data_dir, f"NOT {HAS_HIDDEN_UNITS}", output
    ).drop("hidden_values")


def cascade_score(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score every instance with its dataset's networks that have hidden units.

    Writes malformed networks to ``quarantine``.
    """
    return _score_stored_networks(spark, data_dir, HAS_HIDDEN_UNITS, output)


def network_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's accuracy and cross-entropy on its dataset's train and test instances."""
    catalogue = Catalogue(spark, data_dir)
    scored_df = scoring.score(
        catalogue.usable(),
        _load_valid_networks(spark, data_dir, catalogue),
        DATASET_KEYS,
        NETWORK_KEYS,
    )
    return scoring.evaluate(scored_df, [*NETWORK_KEYS, "split"])


def cascade_grow(
    spark: SparkSession,
    data_dir: str,
    *,
    transfer: str = "sigmoid",
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Add a hidden unit to every stored network without changing its predictions.

    Writes ``networks`` with the input schema, and malformed networks to ``quarantine``.
    """
    out = Output(spark, output)
    networks_df = _load_valid_networks(spark, data_dir, Catalogue(spark, data_dir), out)
    return out.write(
        "networks", topology.add_unit(networks_df, NETWORK_KEYS, transfer, seed)
    ).selectExpr(
        *NETWORK_KEYS,
        "size(hidden_units) AS n_units",
        "size(element_at(hidden_units, -1).weights) AS n_inputs",
        "element_at(hidden_units, -1).weights AS new_weights",
        "output_units.weights AS output_weights",
        "output_units.bias AS output_biases",
    )


def _losses_by_epoch(trained_df: DataFrame) -> DataFrame:
    return loss_history(trained_df, NETWORK_KEYS).select(
        *NETWORK_KEYS, posexplode("losses").alias("epoch", "loss")
    )


def network_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Training = FINE_TUNING,
    output: str | None = None,
) -> DataFrame:
    """Train every stored network on its dataset's training instances and return the loss after each epoch.

    Writes the trained ``networks``; the source table is not modified.
    """
    out = Output(spark, output)
    catalogue = Catalogue(spark, data_dir)
    trained_df = train(
        catalogue.train(),
        _load_valid_networks(spark, data_dir, catalogue),
        DATASET_KEYS,
        training,
    )
    return _losses_by_epoch(out.write("networks", trained_df))


def network_fit_frozen(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Training = FINE_TUNING,
    output: str | None = None,
) -> DataFrame:
    """Train every network that has hidden units, freezing all but the last hidden unit and the output units.

    Writes the trained ``networks``.
    """
    out = Output(spark, output)
    catalogue = Catalogue(spark, data_dir)
    networks_df = _load_valid_networks(spark, data_dir, catalogue).filter(
        HAS_HIDDEN_UNITS
    )
    return _losses_by_epoch(
        out.write(
            "networks",
            train(catalogue.train(), networks_df, DATASET_KEYS, training, frozen=True),
        )
    )


def network_fit_custom_transfer(
    spark: SparkSession,
    data_dir: str,
    *,
    transfer: Transfer = SOFTSIGN,
    training: Training = FINE_TUNING,
    output: str | None = None,
) -> DataFrame:
    """Train every network that has hidden units, using a custom transfer (activation) function in those units.

    Writes the trained ``networks``, which record the function under the name ``custom``.
    """
    out = Output(spark, output)
    catalogue = Catalogue(spark, data_dir)
    networks_df = topology.with_transfer(
        _load_valid_networks(spark, data_dir, catalogue).filter(HAS_HIDDEN_UNITS),
        "custom",
    )
    trained_df = train(
        catalogue.train(),
        networks_df,
        DATASET_KEYS,
        training,
        transfers={"custom": transfer},
    )
    return _losses_by_epoch(out.write("networks", trained_df))


def cascade_extend_custom_transfer(
    spark: SparkSession,
    data_dir: str,
    *,
    networks: DataFrame | None = None,
    n_units: int = 2,
    transfer: str | Transfer = SOFTSIGN,
    training: Training = FINE_TUNING,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Extend and train the stored or provided ``networks``, using a custom transfer function in the new units.

    ``losses`` contains the loss after each epoch across all phases. Writes ``loss_history`` and the extended
    ``networks``, which record the function under the name ``custom``.
    """
    out = Output(spark, output)
    catalogue = Catalogue(spark, data_dir)
    input_df = (
        _load_valid_networks(spark, data_dir, catalogue)
        if networks is None
        else networks
    )
    initial_df = input_df.select(
        *NETWORK_KEYS, *DATASET_KEYS, "hidden_units", "output_units"
    )
    extended_df = extend(
        catalogue.train(),
        initial_df,
        DATASET_KEYS,
        NETWORK_KEYS,
        n_units,
        training,
        seed=seed,
        **_transfer_kwargs(transfer),
    )
    return _save_trained_networks(out, extended_df, NETWORK_KEYS)[0].selectExpr(
        *NETWORK_KEYS,
        "size(hidden_units) AS n_units",
        "history[0].losses[0] AS first_loss",
        "start_weights",
        "flatten(transform(history.losses, phase -> slice(phase, 2, size(phase)))) AS losses",
    )


def loss_plateau(
    spark: SparkSession,
    data_dir: str,
    *,
    window_size: int = 5,
    min_change: float = 1e-7,
) -> DataFrame:
    """Find the early-stopping point of each logged training run, where its loss plateaued."""
    losses_df = (
        read_table(spark, data_dir, "loss_log")
        .filter(is_finite("loss"))
        .dropDuplicates(["run_id", "epoch"])
    )
    return metrics.find_plateaus(losses_df, ["run_id"], window_size, min_change).drop(
        "loss"
    )


def _save_trained_networks(
    out: Output, trained_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    networks_df = out.write("networks", trained_df)
    return networks_df, out.write("loss_history", loss_history(networks_df, keys))


def dataset_folder_cascade_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "datasets",
    n_units: int = 4,
    transfer: str | Transfer = "tanh",
    training: Training = SHORT_TRAINING,
    seed: int = 0,
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Fit one cascade network per labelled TSV file and return the losses of every phase.

    Writes ``networks``, ``loss_history`` and ``quarantine``.
    """
    out, keys = Output(spark, output), ["file_path"]
    train_df = inputs.parse_labelled_rows(
        inputs.read_labelled_lines(spark, data_dir, folder, from_files), out
    )
    shapes_df = train_df.select(
        *keys, size("features").alias("n_features"), lit(2).alias("n_classes")
    ).distinct()
    _, history_df = _save_trained_networks(
        out,
        grow(
            train_df,
            shapes_df,
            keys,
            n_units,
            training,
            seed=seed,
            **_transfer_kwargs(transfer),
        ),
        keys,
    )
    return history_df.withColumn("losses", col("losses").cast("array<float>"))


def _train_and_score(
    catalogue: Catalogue,
    out: Output,
    n_units: int,
    transfer: str | Transfer,
    training: Training,
    seed: int,
) -> DataFrame:
    trained_df = grow(
        catalogue.train(),
        catalogue.datasets.table,
        DATASET_KEYS,
        n_units,
        training,
        seed=seed,
        **_transfer_kwargs(transfer),
    )
    networks_df, _ = _save_trained_networks(out, trained_df, DATASET_KEYS)
    return scoring.score(
        catalogue.test(),
        networks_df,
        DATASET_KEYS,
        transfers=_transfer_kwargs(transfer)["transfers"],
    )


def cascade_fit_binary(
    spark: SparkSession,
    data_dir: str,
    *,
    n_units: int = 2,
    transfer: str | Transfer = "sigmoid",
    training: Training = BINARY_TRAINING,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Fit a cascade network for each binary dataset and score its test instances.

    Writes ``networks`` and ``loss_history``.
    """
    catalogue = Catalogue(spark, data_dir, BINARY_CONDITION)
    scored_df = _train_and_score(
        catalogue, Output(spark, output), n_units, transfer, training, seed
    )
    return select_instance_results(
        scored_df, "label", "probabilities[0] AS probability", "prediction"
    )


def cascade_fit_multiclass(
    spark: SparkSession,
    data_dir: str,
    *,
    n_units: int = 4,
    transfer: str | Transfer = "tanh",
    training: Training = SHORT_HIGH_LR_TRAINING,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Fit a softmax cascade network for each dataset with three or more classes and score its test instances.

    Writes ``networks`` and ``loss_history``.
    """
    catalogue = Catalogue(spark, data_dir, MULTICLASS_CONDITION)
    scored_df = _train_and_score(
        catalogue, Output(spark, output), n_units, transfer, training, seed
    )
    return select_instance_results(scored_df, "label", "probabilities", "prediction")


def cascade_digit_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    n_units: int = 2,
    transfer: str | Transfer = "tanh",
    training: Training = SHORT_HIGH_LR_TRAINING,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Fit one ten-class cascade network on all training digits and classify the test digits.

    Writes ``networks`` and ``loss_history``.
    """
    digit_shape = {
        "height": SIDE,
        "width": SIDE,
        "n_features": SIDE * SIDE,
        "n_classes": len(DIGITS),
    }
    shape_df = local_table(
        spark, [digit_shape], "height int, width int, n_features int, n_classes int"
    )
    train_df, test_df = inputs.load_digit_vectors(spark, data_dir)
    trained_df = grow(
        train_df,
        shape_df,
        SHAPE,
        n_units,
        training,
        seed=seed,
        **_transfer_kwargs(transfer),
    )
    networks_df, _ = _save_trained_networks(Output(spark, output), trained_df, SHAPE)
    scored_df = scoring.score(
        test_df, networks_df, SHAPE, transfers=_transfer_kwargs(transfer)["transfers"]
    )
    return scored_df.selectExpr(
        "row_id AS image_id", "label", "probabilities", "prediction"
    )


def _clean_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with finite weekday and levels (as floats), default a missing label to null, and deduplicate."""
    label_col = (
        col("label")
        if "label" in readings.columns
        else lit(None).cast("int").alias("label")
    )
    return deduplicate_readings(
        readings.filter(all_finite(raw_features())).select(
            *READING_KEYS, WEEKDAY, *LEVELS, label_col
        )
    )


def stream_train_then_score(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    readings: DataFrame | str | None = None,
    n_units: int = 2,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Fit a weekday encoder and network on each stream's first half, then score the second with the saved model.

    A single ``pyspark.ml`` pipeline covers all streams. Pass its path as ``model`` to skip fitting. Pass raw
    ``readings`` (labels optional) to score them instead. Streams missing from the model are dropped, and unseen
    weekdays produce nulls. Writes ``model`` and ``predictions``.
    """
    out = Output(spark, output)
    if model is None or readings is None:
        cleaned_df = _clean_readings(read_table(spark, data_dir, "stream_readings"))
        history_df = checkpoint(
            number_rows(cleaned_df, STREAM_KEYS, "seq", "row_pos", total="n_rows")
        )
    if model is None:
        stages = [
            CyclicalEncoder(keyCols=STREAM_KEYS, inputCols=[WEEKDAY]),
            ArrayAssembler(inputCols=[f"{WEEKDAY}_sin", f"{WEEKDAY}_cos", *LEVELS]),
            CascadeClassifier(
                keyCols=STREAM_KEYS,
                idCol="seq",
                labelCol="rose",
                numUnits=n_units,
                seed=seed,
            ),
        ]
        train_df = history_df.filter(
            "2 * row_pos < n_rows AND label IN (0, 1)"
        ).withColumn("rose", col("label") == 1)
        Pipeline(stages=stages).fit(train_df).write().session(spark).save(
            out.path("model")
        )

    pipeline_model = (
        PipelineModel.read().session(spark).load(model or out.path("model"))
    )
    queries_df = (
        history_df.filter("2 * row_pos >= n_rows")
        if readings is None
        else _clean_readings(inputs.resolve_table(spark, readings))
    )
    scorable_df = Lookup(
        pipeline_model.stages[-1].tables["networks"].select(*STREAM_KEYS), STREAM_KEYS
    ).join(queries_df, "left_semi")
    output_exprs = "probability[true] AS probability", "int(prediction) AS prediction"
    return out.write(
        "predictions",
        pipeline_model.transform(scorable_df).selectExpr(
            *READING_KEYS, "label", "features", *output_exprs
        ),
    )
