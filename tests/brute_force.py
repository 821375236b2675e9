"""Brute-force reference implementations, written from the algorithms' definitions and sharing no library code."""

from itertools import combinations

import numpy as np


def squared_distances(rows, others):
    return sum(
        (rows[:, None, j] - others[None, :, j]) ** 2 for j in range(rows.shape[1])
    )


def nearest_neighbors(queries, points, k):
    distances = np.sqrt(squared_distances(queries, points))
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def first_to_top_count(labels):
    labels = list(labels)
    running_counts = [
        labels[: index + 1].count(label) for index, label in enumerate(labels)
    ]
    return labels[running_counts.index(max(running_counts))]


def resize(image, resolution):
    def resample(line):
        return np.interp(
            (np.arange(resolution) + 0.5) * len(line) / resolution - 0.5,
            np.arange(len(line)),
            line,
        )

    return np.apply_along_axis(resample, 0, np.apply_along_axis(resample, 1, image))


def hopfield_weights(patterns):
    weights = patterns.T.astype(float) @ patterns
    np.fill_diagonal(weights, 0)
    return weights


def hopfield_recall(weights, state, binary=True):
    """Return the final state, the number of updates, and whether the last update changed the state."""
    states = [np.asarray(state, float)]
    while not any(np.array_equal(states[-1], previous) for previous in states[-3:-1]):
        local_field = weights @ states[-1]
        states.append(
            np.where(local_field >= 0, 1.0, -1.0) if binary else np.sign(local_field)
        )
    return states[-1], len(states) - 1, not np.array_equal(states[-1], states[-2])


def rbf(gamma):
    return lambda rows, others: np.exp(-gamma * squared_distances(rows, others))


def linear(rows, others):
    return rows @ others.T


def quadratic(rows, others):
    return (3 * rows @ others.T + 2) ** 2


def sigmoid_kernel(rows, others):
    return np.tanh(2 * rows @ others.T)


class Svm:
    """Reference SVM that solves the dual as a dense quadratic programme with an interior-point method."""

    def __init__(self, kernel, cost, features, labels):
        self.kernel = kernel
        self.features = features
        self.signs = np.where(labels, 1.0, -1.0)
        self.alphas, self.bias, self.objective = (
            np.zeros(len(labels)),
            self.signs[0],
            0.0,
        )
        self.is_support = self.alphas > 0
        if abs(self.signs.sum()) < len(labels):
            gram = kernel(features, features)
            self.alphas, lower_duals = self._solve(
                gram * np.outer(self.signs, self.signs), cost
            )
            self.is_support = self.alphas * gram.max() > lower_duals
            kernel_sums = gram @ (self.alphas * self.signs)
            candidate_biases = self.signs - kernel_sums
            hinge_losses = np.maximum(
                1 - self.signs * (kernel_sums + candidate_biases[:, None]), 0
            ).sum(axis=1)
            best_biases = candidate_biases[hinge_losses <= hinge_losses.min() + 1e-7]
            self.bias = (best_biases.min() + best_biases.max()) / 2
            self.objective = (
                self.alphas * self.signs
            ) @ kernel_sums / 2 + cost * hinge_losses.min()

    def _solve(self, hessian, cost):
        signs, n = self.signs, len(self.signs)
        alphas = np.full(n, cost / 2)
        slack = np.full(n, cost / 2)
        lower_duals = np.ones(n)
        upper_duals = np.ones(n)
        bias = 0.0
        while (gap := (alphas @ lower_duals + slack @ upper_duals) / (2 * n)) * max(
            hessian.max(), 1
        ) > 1e-11:
            kkt_matrix = np.block(
                [
                    [
                        hessian
                        + np.diag(lower_duals / alphas + upper_duals / slack + 1e-12),
                        signs[:, None],
                    ],
                    [signs, 0],
                ]
            )
            residual = (
                1
                - hessian @ alphas
                - bias * signs
                + 0.15 * gap * (1 / alphas - 1 / slack)
            )
            *alpha_delta, bias_delta = np.linalg.solve(
                kkt_matrix, np.append(residual, -alphas @ signs)
            )
            alpha_delta = np.array(alpha_delta)
            deltas = (
                alpha_delta,
                -alpha_delta,
                (0.15 * gap - lower_duals * alpha_delta) / alphas - lower_duals,
                (0.15 * gap + upper_duals * alpha_delta) / slack - upper_duals,
            )
            values = (alphas, slack, lower_duals, upper_duals)
            step_size = 1 / max(
                1,
                *(
                    (-delta / value).max() / 0.95
                    for delta, value in zip(deltas, values)
                ),
            )
            alphas, slack, lower_duals, upper_duals = (
                value + step_size * delta for delta, value in zip(deltas, values)
            )
            bias += step_size * bias_delta
        return alphas, lower_duals

    def decide(self, rows):
        return self.kernel(rows, self.features) @ (self.alphas * self.signs) + self.bias


def last_pair_fits(kernel, cost, features, labels, batch_ids):
    """Train batch by batch, carrying support vectors forward, and return the final classes and one-vs-one SVMs."""
    support_indices = set()
    for batch_id in np.unique(batch_ids):
        train_indices, support_indices, models = (
            sorted(support_indices | set(np.flatnonzero(batch_ids == batch_id))),
            set(),
            [],
        )
        classes = sorted(set(labels[train_indices]))
        for pair in combinations(classes, 2):
            pair_indices = np.array(
                [index for index in train_indices if labels[index] in pair]
            )
            models.append(
                Svm(
                    kernel,
                    cost,
                    features[pair_indices],
                    labels[pair_indices] == pair[1],
                )
            )
            support_indices |= set(pair_indices[models[-1].is_support])
    return classes, models


def correct_count_bounds(decision_values, labels):
    """Return the min and max number of correct predictions, treating decision values within 0.02 of 0 as ambiguous."""
    margins = np.where(labels, decision_values, -decision_values)
    return (margins > 0.02).sum(), (margins >= -0.02).sum()


def assert_optimal(kernel, cost, features, labels, alphas, bias=None):
    """Assert the soft-margin SVM's KKT conditions and return the decision values. Infers ``bias`` if it is omitted."""
    signs, alphas = np.where(labels, 1.0, -1.0), np.asarray(alphas)
    assert ((alphas >= 0) & (alphas <= cost)).all()
    assert abs(alphas @ signs) <= 1e-6 * len(signs)
    is_support = alphas > 0
    blocks = np.array_split(features, len(features) // 1000 + 1)
    kernel_sums = np.concatenate(
        [
            kernel(block, features[is_support]) @ (alphas * signs)[is_support]
            for block in blocks
        ]
    )
    if bias is None:
        lower_bounds = (signs - kernel_sums)[
            np.where(labels, alphas < cost, is_support)
        ]
        bias = lower_bounds.max() if len(lower_bounds) else signs[0]
    margins = signs * (kernel_sums + bias)
    assert (margins[alphas < cost] >= 0.99).all() and (
        margins[is_support] <= 1.01
    ).all()
    return kernel_sums + bias


def expiring_series(kernel, cost, positions, batch_ids, features, labels, window_size):
    """Run test-then-train evaluation of an incremental SVM whose support vectors expire outside the window.

    Returns (batch ID, batch size, correct predictions, support vector count) for each batch after the first.
    """
    support_indices = np.zeros(0, int)
    series = []
    model = None
    for batch_id in np.unique(batch_ids):
        batch = np.flatnonzero(batch_ids == batch_id)
        if model:
            n_correct = ((model.decide(features[batch]) > 0) == labels[batch]).sum()
            series.append((batch_id, len(batch), n_correct, len(support_indices)))
        train_indices = np.concatenate(
            [
                support_indices[
                    positions[batch].max() - positions[support_indices] < window_size
                ],
                batch,
            ]
        )
        model = Svm(kernel, cost, features[train_indices], labels[train_indices])
        support_indices = train_indices[model.is_support]
    return series


ACTIVATIONS = {
    "sigmoid": lambda z: 1 / (1 + np.exp(-z)),
    "tanh": np.tanh,
    "softsign": lambda z: z / (1 + np.sign(z.real) * z),
}


class CascadeNetwork:
    """Reference cascade network. Parameters are stored in one flat vector: each unit's bias, then its weights."""

    def __init__(self, hidden_units, output_units, transfer=None):
        self.transfers = [
            ACTIVATIONS[transfer or unit["transfer"]] for unit in hidden_units
        ]
        unit_parameters = [
            np.append(unit["bias"], unit["weights"])
            for unit in [*hidden_units, *output_units]
        ]
        self.parameters = np.concatenate(unit_parameters)
        self.starts = np.cumsum([0, *map(len, unit_parameters)])[:-1]

    def forward(self, features, parameters=None):
        unit_parameters = np.split(
            self.parameters if parameters is None else parameters, self.starts[1:]
        )
        activations = np.column_stack([np.ones(len(features)), features])
        for transfer, weights in zip(self.transfers, unit_parameters):
            activations = np.column_stack(
                [activations, transfer(activations @ weights)]
            )
        exp_logits = np.exp(
            np.column_stack(
                [
                    activations @ weights
                    for weights in unit_parameters[len(self.transfers) :]
                ]
            )
        )
        denominator = (
            1 + exp_logits
            if exp_logits.shape[1] == 1
            else exp_logits.sum(axis=1, keepdims=True)
        )
        return activations[:, 1 + features.shape[1] :], exp_logits / denominator

    def predict(self, features):
        probabilities = self.forward(features)[1]
        return (
            (probabilities[:, 0] >= 0.5).astype(int)
            if probabilities.shape[1] == 1
            else probabilities.argmax(axis=1)
        )

    def loss(self, features, labels, parameters=None):
        probabilities = self.forward(features, parameters)[1]
        if probabilities.shape[1] == 1:
            probabilities = np.column_stack([1 - probabilities, probabilities])
        return -np.log(probabilities[np.arange(len(labels)), labels] + 2.0**-23).mean()

    def train(self, features, labels, epochs, learning_rate, frozen=False):
        """Train with Adam and complex-step gradients, and return the losses. Stops early if the last three plateau."""
        first_trainable = self.starts[len(self.transfers) - 1] if frozen else 0
        losses = [self.loss(features, labels)]
        moment1 = 0
        moment2 = 0
        for epoch in range(1, epochs + 1):
            if losses[-1] <= 0 or (
                epoch > 2 and np.ptp(losses[-3:]) / min(losses[-3:]) <= 1e-6
            ):
                break
            perturbed = (
                self.parameters
                + 1e-30j * np.eye(len(self.parameters))[first_trainable:]
            )
            gradient = np.array(
                [
                    self.loss(features, labels, parameters).imag / 1e-30
                    for parameters in perturbed
                ]
            )
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.999 * moment2 + 0.001 * gradient**2
            self.parameters[first_trainable:] -= (
                learning_rate
                * moment1
                / (1 - 0.9**epoch)
                / (np.sqrt(moment2 / (1 - 0.999**epoch)) + 1e-8)
            )
            losses.append(self.loss(features, labels))
        return losses
