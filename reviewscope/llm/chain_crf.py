"""A batched linear-chain conditional random field (CRF) with the labels bad (0) and good (1).

Chains are concatenated into one feature matrix, and ``is_start`` marks the first row of each chain.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Logits are clipped to this magnitude to keep potentials well within the range of a double.
_MAX_LOGIT = 60.0


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    A label sequence's score is the sum of ``features @ weights`` over rows labelled good, plus the
    ``transitions`` score of each pair of adjacent labels.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each row's marginal probability of the good label, conditioned on its whole chain."""
        return self._forward_backward(features, is_start)[0][:, :, 1].sum(axis=1)

    def _forward_backward(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return each row's joint (previous, current) label marginals and the log partition function of all chains."""
        if not len(features):
            return np.zeros((0, 2, 2)), 0.0
        # A chain's first potential ignores the previous label, which keeps the chains independent.
        potentials = np.where(
            is_start[:, None, None],
            1.0,
            np.exp(self.transitions.clip(-_MAX_LOGIT, _MAX_LOGIT)),
        )
        potentials[:, :, 1] *= np.exp(
            (features @ self.weights).clip(-_MAX_LOGIT, _MAX_LOGIT)
        )[:, None]
        uniform = np.full((1, 2), 0.5)
        alpha = np.concatenate([uniform, _prefix_products(potentials).sum(axis=1)[:-1]])
        beta = np.concatenate(
            [
                uniform,
                _prefix_products(potentials[::-1].swapaxes(1, 2)).sum(axis=1)[:-1],
            ]
        )[::-1]
        forward = alpha[:, :, None] * potentials
        return _normalise_matrices(forward * beta[:, None, :]), float(
            np.log(forward.sum(axis=(1, 2))).sum()
        )


def fit_chain_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 1.0,
) -> ChainCrf:
    """Fit a CRF by maximising the conditional likelihood of ``labels`` with L2 regularisation."""
    transition_counts = np.bincount(
        (2 * labels[:-1] + labels[1:])[~is_start[1:]], minlength=4
    )
    observed = np.concatenate([labels @ features, transition_counts])

    def build_model(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        joint, log_partition = build_model(params)._forward_backward(features, is_start)
        expected = np.concatenate(
            [
                joint[:, :, 1].sum(axis=1) @ features,
                joint[~is_start].sum(axis=0).ravel(),
            ]
        )
        score = (
            labels @ (features @ params[:-4]).clip(-_MAX_LOGIT, _MAX_LOGIT)
            + transition_counts @ params[-4:]
        )
        loss = log_partition - score + l2_penalty * (params @ params) / 2
        return loss, expected - observed + l2_penalty * params

    return build_model(
        _minimise_lbfgs(compute_loss_and_gradient, np.zeros(len(observed)))
    )


def _normalise_matrices(matrices: np.ndarray) -> np.ndarray:
    return matrices / (matrices.reshape(-1, 4) @ np.ones(4))[:, None, None]


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the cumulative matrix products, each normalised to sum to 1, with a prefix scan in O(log n) steps."""
    products = _normalise_matrices(matrices)
    if len(products) > 1:
        pair_products = _prefix_products(products[:-1:2] @ products[1::2])
        products[2::2] = _normalise_matrices(
            pair_products[: len(products[2::2])] @ products[2::2]
        )
        products[1::2] = pair_products
    return products


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a positive, strongly convex ``objective`` with L-BFGS until the relative improvement is at most 1e-5."""
    loss, gradient = objective(params)
    history = deque(maxlen=20)
    while np.abs(gradient).max() > 1e-6:
        direction, alphas = gradient.copy(), []
        for step, gradient_delta in reversed(history):
            alphas.append(step @ direction / (step @ gradient_delta))
            direction -= alphas[-1] * gradient_delta
        step, gradient_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
        for step, gradient_delta in history:
            direction += (
                alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
            ) * step
        while (trial := objective(params - direction))[0] > loss - 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history.append((-direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params - direction,
            loss - trial[0],
            trial,
        )
        if improvement <= 1e-5 * loss:
            break
    return params
