"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from visitrisk.llm.texts import offsets_to_segment_ids


@dataclass(frozen=True)
class ChainModel:
    """A CRF with emission ``weights`` for label 1 and scores ``transitions[a, b]`` from label ``a`` to ``b``.

    Methods take a batch of concatenated sequences and the ``offsets`` of the sequence boundaries.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        prior: np.ndarray,
        penalty: float,
    ) -> "ChainModel":
        """Maximise the labels' conditional likelihood, with L2 regularisation towards the ``prior`` weights.

        Only one shared self-transition score is learnt. Unconstrained transitions would only add a bias
        at each end of a sequence, which reflects the training sample more than the items at those positions.
        """
        non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
        observed = np.append(
            labels @ features, (labels[non_initial - 1] == labels[non_initial]).sum()
        )
        prior_mean = np.append(prior, 0)

        def build_model(parameters: np.ndarray) -> "ChainModel":
            return cls(parameters[:-1], parameters[-1] * np.eye(2))

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            model = build_model(parameters)
            deviation = parameters - prior_mean
            emissions, forward, backward, log_z = model._forward_backward(
                features, offsets
            )
            suffix_scores = (emissions + backward - log_z[:, None])[non_initial]
            expected_self_transitions = np.exp(
                forward[non_initial - 1] + parameters[-1] + suffix_scores
            ).sum()
            marginals = np.exp(forward[:, 1] + backward[:, 1] - log_z)
            expected = np.append(marginals @ features, expected_self_transitions)
            loss = (
                np.delete(log_z, non_initial).sum()
                - parameters @ observed
                + penalty / 2 * deviation @ deviation
            )
            return loss, expected - observed + penalty * deviation

        return build_model(_minimise_bfgs(compute_loss_and_gradient, prior_mean))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        _, forward, backward, log_z = self._forward_backward(features, offsets)
        return np.exp(forward[:, 1] + backward[:, 1] - log_z).clip(0, 1)

    def _forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each item's log-space emission, forward and backward scores, and its sequence's log normaliser."""
        emissions = np.stack(
            [np.zeros(len(features)), (features * self.weights).sum(axis=1)], axis=1
        )
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for step, starts, ends in _iter_time_steps(offsets):
            path_scores = forward[starts + step - 1, :, None] + self.transitions
            forward[starts + step] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
            path_scores = (
                self.transitions
                + (emissions[ends - step] + backward[ends - step])[:, None, :]
            )
            backward[ends - step - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        final_forward = forward[offsets[1:][offsets_to_segment_ids(offsets)] - 1]
        return (
            emissions,
            forward,
            backward,
            np.logaddexp(final_forward[:, 0], final_forward[:, 1]),
        )


def _iter_time_steps(
    offsets: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each time step from 1, with the start and end offsets of the sequences still active at that step."""
    starts, ends = offsets[:-1], offsets[1:]
    for step in range(1, np.diff(offsets).max(initial=0)):
        active = ends - starts > step
        starts, ends = starts[active], ends[active]
        yield step, starts, ends


def _minimise_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Run BFGS with backtracking line search on a strictly convex ``objective`` returning (value, gradient)."""
    (value, gradient), identity = objective(x), np.eye(len(x))
    inv_hessian = identity
    for _ in range(max_iter):
        step = -inv_hessian @ gradient
        if -step @ gradient < 1e-4 * (1 + abs(value)) / len(x):
            break
        step /= max(1, np.abs(step).max() / 4)
        while (trial := objective(x + step))[0] > value + 1e-4 * step @ gradient:
            step /= 2
        gradient_diff = trial[1] - gradient
        projection = identity - np.outer(step, gradient_diff) / (step @ gradient_diff)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ gradient_diff
        )
        x, (value, gradient) = x + step, trial
    return x
