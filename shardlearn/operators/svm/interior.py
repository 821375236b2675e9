"""An interior-point optimiser for kernels with few explicit features (Mehrotra 1992; Ferris and Munson 2002).

Each iteration needs only row aggregates whose size depends on the number of features, and a few dozen
iterations suffice regardless of the row count. Per-row variables can be recomputed from the short step history.
Each block checkpoints them every few steps and replays the rest, so losing an executor only requires
recomputing its partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from shardlearn.functions.nearest import squared_norms
from shardlearn.operators.svm.kernels import SvmSettings
from shardlearn.operators.svm.smo import to_signs
from shardlearn.plans.iteration import Block, Optimiser, Totals, optimise_block

MAX_EXPLICIT_FEATURES = 1024
MAX_ITERATIONS = 300
# Tolerance on the duality gap times the mean squared norm. This product limits how much snapping
# coefficients to their bounds can change a decision value.
GAP_TOLERANCE = 1e-9
# If a row's margin differs from 1 by more than this, its coefficient is at a bound.
MARGIN_TOLERANCE = 1e-4
# Keeps the linear system solvable in double precision as the free rows' weights in it grow without bound.
DAMPING = 1e-13
# Step length as a fraction of the distance to the nearest bound. CAUTIOUS_STEP breaks cycles after the gap grows.
STEP_TO_BOUNDARY = 0.99
CAUTIOUS_STEP = 0.7
STEPS_PER_CHECKPOINT = 3
STEP_TYPE = "struct<trial: array<double>, target: double, direction: array<double>, length: double>"


class Step(NamedTuple):
    """One iteration: the predictor direction (``trial``), centring target, corrected direction and step length."""

    trial: np.ndarray
    target: float
    direction: np.ndarray
    length: float = 0.0


class _RowDeltas(NamedTuple):
    """Changes to the per-row variables for a full step of the weights along ``direction``."""

    direction: np.ndarray
    duals: np.ndarray
    slacks: np.ndarray
    margins: np.ndarray


class _RowVariables:
    """Per-row state: ``duals`` (coefficient distance from each bound) and ``slacks`` (margin distance from 1)."""

    def __init__(self, block: Block, settings: SvmSettings):
        features = settings.kernel.explicit_features(block.features)
        with_bias = np.column_stack([features, np.ones(len(features))])
        self.design = np.multiply(with_bias, to_signs(block.labels)[:, None], order="C")
        self.norms = squared_norms(self.design)
        self.slacks = np.ones((2, len(features)))
        self.duals = self.slacks * block.counts * settings.cost / 2
        self.margins = np.zeros(len(features))
        self.n_steps = 0
        self._refresh()

    def _refresh(self) -> None:
        self.scaling = 1 / (
            (self.slacks / self.duals).sum(axis=0) + DAMPING * self.norms
        )
        # Two probes and the step itself share the cached deltas, which are valid until the variables change.
        self._tried = self._corrected = None

    def _along(self, direction: np.ndarray) -> np.ndarray:
        """Return the change in each margin along ``direction``.

        Late steps amplify rounding errors, so a row's result must be bitwise identical in any block.
        """
        return np.einsum("rf,f->r", self.design, direction)

    def pull(self, products: np.ndarray | float) -> np.ndarray:
        """Return each coefficient's adjustment for the target complementarity products (duals times slacks)."""
        ratios = products / self.duals
        return self.scaling * (ratios[0] - ratios[1])

    def _changes(
        self, direction: np.ndarray, products: np.ndarray | float
    ) -> _RowDeltas:
        d_margins = self._along(direction)
        d_alphas = self.scaling * (1 - self.margins - d_margins) + self.pull(products)
        d_duals = np.array([d_alphas, -d_alphas])
        return _RowDeltas(
            direction,
            d_duals,
            (products - self.slacks * d_duals) / self.duals - self.slacks,
            d_margins,
        )

    def trial_changes(self, trial: np.ndarray) -> _RowDeltas:
        """Return the row deltas for the predictor direction, which targets a zero duality gap."""
        if self._tried is None or self._tried.direction is not trial:
            self._tried = self._changes(trial, 0.0)
        return self._tried

    def corrected_changes(self, step: Step) -> _RowDeltas:
        """Return the row deltas for the step's target, corrected for the predictor's second-order error."""
        if self._corrected is None or self._corrected.direction is not step.direction:
            trial_deltas = self.trial_changes(step.trial)
            self._corrected = self._changes(
                step.direction, step.target - trial_deltas.duals * trial_deltas.slacks
            )
        return self._corrected

    def overshoot(self, deltas: _RowDeltas) -> float:
        """Return the largest relative decrease of any dual or slack. Above 1, a full step would make it negative."""
        return -min(
            (deltas.duals / self.duals).min(), (deltas.slacks / self.slacks).min()
        )

    def take(self, step: Step) -> None:
        """Apply one step to the variables."""
        deltas = self.corrected_changes(step)
        self.duals += step.length * deltas.duals
        self.slacks += step.length * deltas.slacks
        self.margins += step.length * deltas.margins
        self.n_steps += 1
        self._refresh()

    def state(self) -> np.ndarray:
        """Return the duals, slacks and margins as one matrix for checkpointing."""
        return np.vstack([self.duals, self.slacks, self.margins])

    def restore(self, state: np.ndarray, n_steps: int) -> None:
        """Restore the :meth:`state` that was checkpointed after ``n_steps``."""
        self.duals, self.slacks, (self.margins,) = np.split(state.copy(), [2, 4])
        self.n_steps = n_steps
        self._refresh()


@dataclass(frozen=True)
class Path:
    """The step history, which determines the weights, the bias and all per-row variables."""

    settings: SvmSettings
    steps: Sequence[Step] = ()

    def _variables(self, block: Block) -> _RowVariables:
        if "variables" not in block.memo:
            block.memo["variables"] = _RowVariables(block, self.settings)
        variables = block.memo["variables"]
        for n_steps in range(
            len(self.steps) - len(self.steps) % STEPS_PER_CHECKPOINT,
            variables.n_steps,
            -STEPS_PER_CHECKPOINT,
        ):
            if (state := block.recall(f"step-{n_steps}")) is not None:
                variables.restore(state, n_steps)
                break
        for step in self.steps[variables.n_steps :]:
            variables.take(step)
            if (
                block.shelf is not None
                and variables.n_steps % STEPS_PER_CHECKPOINT == 0
            ):
                block.save(f"step-{variables.n_steps}", variables.state())
        return variables

    def solution(self) -> np.ndarray:
        """Return the weights of the explicit features, followed by the bias."""
        return sum(step.length * np.asarray(step.direction) for step in self.steps)

    def coefs(self, block: Block) -> np.ndarray:
        """Return the signed dual coefficients of a block's rows."""
        variables = self._variables(block)
        cost = self.settings.cost
        excess = variables.margins - 1
        raw_alphas = variables.duals[0] / block.counts
        alphas = np.select(
            [excess > MARGIN_TOLERANCE, excess < -MARGIN_TOLERANCE],
            [0.0, cost],
            raw_alphas,
        )
        return np.minimum(alphas, cost) * to_signs(block.labels)

    def probe_system(self, block: Block) -> Totals:
        """Compute a block's partial aggregates for the Newton system.

        ``sums`` holds the row count, summed squared norms and duality gap, then the right-hand side and matrix.
        ``peak`` is the largest relative mismatch between a row's margin and its slacks.
        """
        variables = self._variables(block)
        stats = [
            len(variables.norms),
            variables.norms.sum(),
            np.vdot(variables.duals, variables.slacks),
        ]
        rhs = (
            variables.duals[0] + variables.scaling * (1 - variables.margins)
        ) @ variables.design
        curvature = (variables.design.T * variables.scaling) @ variables.design
        mismatch = np.abs(
            variables.margins - 1 - variables.slacks[0] + variables.slacks[1]
        ) / (1 + np.abs(variables.margins))
        return Totals(np.concatenate([stats, rhs, curvature.ravel()]), mismatch.max())

    def probe_trial(self, trial: np.ndarray, block: Block) -> Totals:
        """Compute the gap's second-order term along ``trial`` and both parts of the corrector's right-hand side."""
        variables = self._variables(block)
        deltas = variables.trial_changes(trial)
        products = deltas.duals * deltas.slacks
        sums = [
            [products.sum()],
            variables.pull(1.0) @ variables.design,
            variables.pull(products) @ variables.design,
        ]
        return Totals(np.concatenate(sums), variables.overshoot(deltas))

    def probe_step(self, step: Step, block: Block) -> Totals:
        """Compute the overshoot of the corrected direction, which limits the step length."""
        variables = self._variables(block)
        return Totals(
            np.zeros(0), variables.overshoot(variables.corrected_changes(step))
        )


class InteriorPointOptimiser(Optimiser):
    """Optimises a group, with three probes per step. The result holds the ``steps`` of its :class:`Path`.

    If ``has_both_labels`` is false, the group has a single label and no steps are taken.
    """

    def __init__(
        self, settings: SvmSettings, n_features: int, has_both_labels: bool = True
    ):
        self.path = Path(settings)
        self.size = settings.kernel.explicit_size(n_features) + 1
        self.gap = self.last_gap = np.inf
        self.solution = np.zeros(self.size)
        self.probe, self._on_answer = (
            self.path.probe_system if has_both_labels else None
        ), self._predict

    def advance(self, totals: Totals) -> None:
        """Pass the aggregated probe results to the current phase of the step."""
        self._on_answer(totals)

    def result(self) -> dict:
        """Return the steps as rows of ``STEP_TYPE``."""
        return {"steps": [step._asdict() for step in self.path.steps]}

    def _predict(self, totals: Totals) -> None:
        self.last_gap, penalty_mask, sums = (
            self.gap,
            np.arange(self.size) < self.size - 1,
            totals.sums,
        )
        (self.n_rows, norm_sum, self.gap), rhs, curvature = (
            sums[:3],
            sums[3 : 3 + self.size],
            sums[3 + self.size :],
        )
        self.enough = GAP_TOLERANCE * self.n_rows / norm_sum
        if self.gap <= self.enough and totals.peak <= MARGIN_TOLERANCE / 10:
            self.probe = None
            return
        if len(self.path.steps) == MAX_ITERATIONS:
            raise ArithmeticError(
                f"the SVM did not converge in {MAX_ITERATIONS} iterations; scale its features"
            )
        self.matrix = np.diag(penalty_mask) + curvature.reshape(self.size, self.size)
        self.wanted = rhs - penalty_mask * self.solution
        self.trial = np.linalg.solve(self.matrix, self.wanted)
        self.probe, self._on_answer = (
            partial(self.path.probe_trial, self.trial),
            self._correct,
        )

    def _correct(self, totals: Totals) -> None:
        second_order, (centring, correction) = totals.sums[0], totals.sums[1:].reshape(
            2, self.size
        )
        length, gap = 1 / max(totals.peak, 1), self.gap
        target = max(
            (1 - length + length**2 * second_order / gap) ** 3 * gap, self.enough / 10
        ) / (2 * self.n_rows)
        self.step = Step(
            self.trial,
            target,
            np.linalg.solve(self.matrix, self.wanted + target * centring - correction),
        )
        self.probe, self._on_answer = (
            partial(self.path.probe_step, self.step),
            self._take,
        )

    def _take(self, totals: Totals) -> None:
        step_fraction = STEP_TO_BOUNDARY if self.gap < self.last_gap else CAUTIOUS_STEP
        step = self.step._replace(
            length=step_fraction / max(totals.peak, step_fraction)
        )
        self.path = Path(self.path.settings, (*self.path.steps, step))
        self.solution = self.solution + step.length * step.direction
        self.probe, self._on_answer = self.path.probe_system, self._predict


def solve_central_path(settings: SvmSettings, block: Block) -> Path:
    """Optimise a single-block group that contains both labels, and return its path."""
    optimiser = InteriorPointOptimiser(settings, block.features.shape[1])
    optimise_block(optimiser, block)
    return optimiser.path
