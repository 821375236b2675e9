"""Hopfield network jobs for digits, datasets and image folders."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    transform,
)

from shardlearn.functions import images
from shardlearn.jobs import inputs
from shardlearn.operators import hopfield, hopfield_tiles, templates
from shardlearn.operators.batches import REST_LABEL, select_labels
from shardlearn.operators.noise import add_noise
from shardlearn.plans.ordering import number_rows
from shardlearn.plans.skew import salted_join, ensure_parallelism
from shardlearn.plans.storage import Output, checkpoint
from shardlearn.sources.digits import DIGITS, SHAPE, SIDE, TEST, TRAIN
from shardlearn.sources.instances import (
    DATASET_KEYS,
    Catalogue,
    select_instance_results,
)

FOLDER_KEYS = ["folder"]


def hopfield_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.5,
    output: str | None = None,
) -> DataFrame:
    """Fit one Hopfield network on all binarised training digits and return its weights.

    Writes ``memories``, which ``hopfield_recall_saved`` reads back.
    """
    bits = images.to_bit_string("pixels", threshold).alias("bits")
    train = inputs.usable_digits(spark, data_dir).filter(TRAIN)
    patterns = train.select(*SHAPE, col("image_id").alias("row_id"), bits)
    memories = Output(spark, output).write(
        "memories", hopfield.store(patterns, SHAPE, "bits")
    )
    return hopfield.weights(memories, SHAPE).drop(*SHAPE)


def hopfield_recall_saved(
    spark: SparkSession,
    data_dir: str,
    *,
    memories: str | None = None,
    grey_images: DataFrame | None = None,
    threshold: float = 0.5,
    output: str | None = None,
) -> DataFrame:
    """Run recall on the test digits, or on ``grey_images`` if given, using the ``memories`` saved by ``hopfield_fit``.

    If ``memories`` is given, no training images are read; otherwise ``hopfield_fit`` runs first. Images must have
    ``image_id``, ``height``, ``width`` and ``pixels`` columns. Writes ``recalled_images``.
    """
    out = Output(spark, output)
    if memories is None:
        hopfield_fit(spark, data_dir, threshold=threshold, output=out.folder)
    input_images = (
        inputs.usable_digits(spark, data_dir).filter(TEST)
        if grey_images is None
        else grey_images
    )
    states = input_images.select(
        *SHAPE, "image_id", images.to_bit_string("pixels", threshold).alias("bits")
    )
    recalled = hopfield.recall_with_weights(
        states, "bits", spark.read.parquet(memories or out.path("memories")), SHAPE
    )
    columns = [
        "image_id",
        "first_state",
        "recalled AS final_state",
        "n_updates",
        "unsettled AS two_cycle",
    ]
    return out.write("recalled_images", recalled.selectExpr(*columns))


def _recall_digits(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[int],
    threshold: float,
    max_updates: int | None,
) -> DataFrame:
    digits = inputs.usable_digits(spark, data_dir)
    (model,) = templates.fit_models(digits.filter(TRAIN), [(labels, threshold)])
    states = digits.select(
        "image_id", images.to_bit_string("pixels", threshold).alias("bits")
    )
    return hopfield.recall(states, "bits", model.memory(SIDE * SIDE), max_updates)


def hopfield_step_binary(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: Sequence[int] = (8, 2),
    threshold: float = 0.5,
) -> DataFrame:
    """Apply one update to each binarised digit, using a network fitted on the mean images of ``labels``."""
    updated = _recall_digits(spark, data_dir, labels, threshold, max_updates=1)
    return updated.select("image_id", col("recalled").alias("next_state"), "n_changed")


def hopfield_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: Sequence[int] = (8, 2),
    threshold: float = 0.5,
) -> DataFrame:
    """Update each binarised digit with the network for ``labels`` until it converges or enters a two-cycle."""
    recalled = _recall_digits(spark, data_dir, labels, threshold, max_updates=None)
    return recalled.selectExpr(
        "image_id", "recalled AS final_state", "n_updates", "unsettled AS two_cycle"
    )


def _lookup_by_model(values: Sequence[float]) -> Column:
    """Look up the entry of ``values`` at each row's ``model`` index."""
    return lit(list(values))[col("model")]


def hopfield_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: Sequence[int] = (8, 2),
    thresholds: Sequence[float] = (0.25, 0.375, 0.5, 0.625, 0.75),
) -> DataFrame:
    """Compare binarisation thresholds by the train and test accuracy of the Hopfield digit classifier."""
    digits = select_labels(inputs.usable_digits(spark, data_dir), labels)
    models = templates.fit_models(
        digits.filter(TRAIN), [(labels, threshold) for threshold in thresholds]
    )
    scores = templates.accuracy_by_split(templates.confusion_counts(digits, models))
    return scores.select(
        _lookup_by_model([model.threshold for model in models]).alias("threshold"), "*"
    ).drop("model")


def hopfield_digit_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: Sequence[int] = (8, 2),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute the train and test accuracy of classifying digits by the template they converge to.

    The templates are the binarised means of the training images. An image that converges to any other state counts
    as misclassified.
    """
    return hopfield_threshold_sweep(
        spark, data_dir, labels=labels, thresholds=[threshold]
    ).drop("threshold")


def hopfield_pair_accuracy(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Compute one-vs-one accuracy for each pair of digits, using a network fitted on their two templates."""
    digits = inputs.usable_digits(spark, data_dir)
    all_models = templates.fit_models(
        digits.filter(TRAIN), [(pair, threshold) for pair in combinations(DIGITS, 2)]
    )
    models = [model for model in all_models if len(model.classes) == 2]
    scores = templates.accuracy_by_split(templates.confusion_counts(digits, models))
    label_a, label_b = (
        _lookup_by_model([model.labels[i] for model in models]).cast("int")
        for i in (0, 1)
    )
    return scores.select(label_a.alias("label_a"), label_b.alias("label_b"), "*").drop(
        "model"
    )


def hopfield_one_vs_rest(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Compute one-vs-rest confusion counts for each digit, with all other digits merged into class -1.

    A failed recall also predicts -1; ``matched`` distinguishes it from a true match with the rest-class template.
    """
    digits = inputs.usable_digits(spark, data_dir)
    all_models = templates.fit_models(
        digits.filter(TRAIN), [((digit, REST_LABEL), threshold) for digit in DIGITS]
    )
    models = [model for model in all_models if model.labels[0] in model.classes]
    digit = _lookup_by_model([model.labels[0] for model in models]).cast("int")
    return (
        templates.confusion_counts(digits, models)
        .select(digit.alias("digit"), "*")
        .drop("model")
    )


def _rescale_to_patterns(instances: DataFrame) -> DataFrame:
    """Rescale features from [0, 1] to [-1, 1]."""
    return instances.select(
        *DATASET_KEYS,
        "row_id",
        transform("features", lambda value: 2 * value - 1).alias("pattern"),
    )


def hopfield_fit_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one network per dataset on its real-valued training instances and return the weights."""
    memories = hopfield.store(
        _rescale_to_patterns(Catalogue(spark, data_dir).train()),
        DATASET_KEYS,
        "pattern",
    )
    return hopfield.weights(memories, DATASET_KEYS)


def _recall_instances(
    spark: SparkSession, data_dir: str, max_updates: int | None
) -> DataFrame:
    catalogue = Catalogue(spark, data_dir)
    memories = hopfield.store(
        _rescale_to_patterns(catalogue.train()), DATASET_KEYS, "pattern"
    )
    return hopfield.recall_groups(
        _rescale_to_patterns(catalogue.test()),
        "pattern",
        memories,
        DATASET_KEYS,
        max_updates,
    )


def hopfield_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one update to each test instance with its dataset's network. State values are -1, 0 or 1."""
    return select_instance_results(
        _recall_instances(spark, data_dir, max_updates=1), "recalled AS next_state"
    )


def hopfield_recall_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each test instance with its dataset's network until it converges or enters a two-cycle."""
    recalled = _recall_instances(spark, data_dir, max_updates=None)
    return select_instance_results(
        recalled, "recalled AS final_state", "n_updates", "unsettled AS two_cycle"
    )


def _load_folder_patterns(
    spark: SparkSession, data_dir: str, resolution: int, from_files: bool, out: Output
) -> DataFrame:
    grey_images = inputs.decode_images(
        inputs.list_image_files(spark, data_dir, from_files), out, resolution
    )
    bits = images.to_bit_string("pixels", 0.5).alias("bits")
    return checkpoint(
        grey_images.select(*FOLDER_KEYS, col("file_id").alias("row_id"), bits)
    )


def _recall_in_folder(
    states: DataFrame, state_col: str, patterns: DataFrame
) -> DataFrame:
    return hopfield.recall_groups(
        states, state_col, hopfield.store(patterns, FOLDER_KEYS, "bits"), FOLDER_KEYS
    )


def hopfield_restore_masked(
    spark: SparkSession,
    data_dir: str,
    *,
    ratio: float = 0.25,
    resolution: int = 32,
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Fit one network per folder, mask the right side of each image and restore it by recall.

    Writes ``recalled_images``. Unreadable files are written to ``quarantine``.
    """
    out, bits = Output(spark, output), col("bits")
    patterns = _load_folder_patterns(spark, data_dir, resolution, from_files, out)
    masked = patterns.withColumn(
        "masked", images.mask_right(bits, lit(resolution), ratio)
    )
    restored = _recall_in_folder(masked, "masked", patterns).select(
        col("row_id").alias("file_id"),
        *FOLDER_KEYS,
        "recalled",
        "n_updates",
        images.hamming_distance(bits, col("masked")).alias("n_wrong_before"),
        images.hamming_distance(bits, col("recalled")).alias("n_wrong_after"),
    )
    return out.write("recalled_images", restored)


def hopfield_denoise_images(
    spark: SparkSession,
    data_dir: str,
    *,
    ratio: float = 0.1,
    resolution: int = 32,
    seed: int = 0,
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Fit one network per folder, flip a fraction of the folder's pixels and denoise the images by recall.

    Writes ``recalled_images``. Unreadable files are written to ``quarantine``.
    """
    out = Output(spark, output)
    patterns = _load_folder_patterns(spark, data_dir, resolution, from_files, out)
    noisy = checkpoint(add_noise(patterns, FOLDER_KEYS, ratio, seed))
    denoised = _recall_in_folder(noisy, "noisy", patterns).select(
        col("row_id").alias("file_id"),
        *FOLDER_KEYS,
        col("bits").alias("original"),
        "noisy",
        "recalled",
        images.hamming_distance(col("bits"), col("recalled")).alias("n_wrong"),
    )
    return out.write("recalled_images", denoised)


def hopfield_noise_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (0, 10, 25, 50),
    resolution: int = 32,
    seed: int = 0,
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Count the images that each folder's network restores exactly at each noise level."""
    patterns = _load_folder_patterns(
        spark, data_dir, resolution, from_files, Output(spark, output)
    )
    trials = patterns.withColumn("noise_percent", explode(lit(list(percents))))
    trial_keys = [*FOLDER_KEYS, "noise_percent"]
    noisy = checkpoint(add_noise(trials, trial_keys, col("noise_percent") / 100, seed))
    return (
        _recall_in_folder(noisy, "noisy", patterns)
        .groupBy(*trial_keys)
        .agg(
            count("*").alias("n_images"),
            F.sum("n_flipped").alias("n_flipped"),
            expr("count_if(recalled = bits)").alias("n_restored"),
        )
    )


def hopfield_random_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    resolution: int = 32,
    seed: int = 0,
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Probe each folder's network with random images, one per stored pattern, to find its spurious states.

    The ``outcome`` column is ``stored``, ``inverse`` (the negative of a stored pattern) or ``spurious``.
    """
    patterns = _load_folder_patterns(
        spark, data_dir, resolution, from_files, Output(spark, output)
    )
    probe = images.random_bits(
        resolution * resolution, seed, *FOLDER_KEYS, "probe_pos"
    ).alias("probe")
    numbered = number_rows(
        patterns.drop("bits"), FOLDER_KEYS, "row_id", "probe_pos", sparse=True
    )
    probes = numbered.select(*FOLDER_KEYS, "probe_pos", probe)

    variants = posexplode(array("bits", images.invert("bits"))).alias(
        "inverted", "recalled"
    )
    known_states = (
        patterns.select(*FOLDER_KEYS, variants)
        .groupBy(*FOLDER_KEYS, "recalled")
        .agg(F.min("inverted").alias("inverted"))
    )
    recalled = checkpoint(_recall_in_folder(probes, "probe", patterns))
    outcome = expr(
        "CASE inverted WHEN 0 THEN 'stored' WHEN 1 THEN 'inverse' ELSE 'spurious' END"
    ).alias("outcome")
    return salted_join(
        recalled, known_states, [*FOLDER_KEYS, "recalled"], "left"
    ).select(*FOLDER_KEYS, "probe_pos", "probe", "recalled", outcome)


def hopfield_collection_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: list[str] | None = None,
    resolution: int = 128,
    threshold: float = 0.5,
    ratio: float = 0.25,
    weights: str | None = None,
    masked_images: DataFrame | str | None = None,
    from_files: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Fit one network across all folders, mask the right side of each image and restore it from the saved weights.

    If a ``weights`` path is given, fitting is skipped. If ``masked_images`` is also given, no image files are read;
    it must have the columns ``file_id``, ``folder`` and ``masked`` (a binary image), and may have ``original``.
    Writes ``weights`` as a table of tiles, ``masked_images`` and ``recalled_images``. Unreadable files are written to
    ``quarantine``.
    """
    out = Output(spark, output)
    if weights is None or masked_images is None:
        grey_images = inputs.decode_images(
            inputs.list_image_files(spark, data_dir, from_files, folders),
            out,
            resolution,
        )
        bits = images.to_bit_string("pixels", threshold).alias("original")
        patterns = checkpoint(
            ensure_parallelism(grey_images, "file_id").select(
                "file_id", *FOLDER_KEYS, bits
            )
        )
    if weights is None:
        tiles = hopfield_tiles.store(
            patterns.withColumnRenamed("file_id", "row_id"), "original"
        )
        hopfield_tiles.save(tiles, out, "weights")
    if masked_images is None:
        masked_bits = images.mask_right(col("original"), lit(resolution), ratio)
        masked_images = out.write(
            "masked_images", patterns.withColumn("masked", masked_bits)
        )

    states = inputs.resolve_table(spark, masked_images)
    recalled = hopfield_tiles.recall(
        states, "masked", hopfield_tiles.load(spark, weights or out.path("weights"))
    )
    original = (
        col("original") if "original" in states.columns else lit(None).cast("string")
    )
    state_cols = {
        "n_wrong_before": "masked",
        "n_wrong_first": "first_state",
        "n_wrong_after": "recalled",
    }
    error_counts = [
        images.hamming_distance(original, col(state_col)).alias(name)
        for name, state_col in state_cols.items()
    ]
    return out.write(
        "recalled_images",
        recalled.select(
            "file_id", *FOLDER_KEYS, "recalled", "n_updates", *error_counts
        ),
    )
