"""Cumulative-link ordinal regression (McCullagh, *Regression Models for Ordinal Data*, 1980) on sparse binary features.

The ordered thresholds share one weight vector: P(grade > j) = sigmoid(score - thresholds[j]). An elastic net penalty
keeps the weights sparse. They are fitted by coordinate descent on a growing active set of features that would reduce
the loss.
"""

import numpy as np

from claimlake.llm.arrays import lengths_to_offsets

_INITIAL_ACTIVE_SET_SIZE = 16
_SWEEPS_PER_ACTIVE_SET = 15
_MAX_ACTIVE_SETS = 25
_TOLERANCE = 5e-3
# Clip Newton steps to this size, because the curvature vanishes where the grades are well separated.
_MAX_STEP_SIZE = 1.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_ordinal(
    rows: np.ndarray,
    features: np.ndarray,
    grades: np.ndarray,
    feature_count: int,
    lasso: float,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the non-negative weights and ascending thresholds that minimise the penalised log loss.

    Example ``rows[i]`` has feature ``features[i]``. ``grades`` must contain every integer from 0 to its maximum. The
    penalty for a weight w is ``lasso * w + ridge * w ** 2 / 2``.
    """
    cumulative_counts = np.cumsum(np.bincount(grades))[:-1]
    weights = np.zeros(feature_count)
    thresholds = np.log(cumulative_counts / (len(grades) - cumulative_counts))
    if not thresholds.size:
        return weights, thresholds
    scores = np.zeros(len(grades))
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])

    def compute_derivatives(
        examples: np.ndarray | slice,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of each example's loss with respect to its score."""
        grade, score = grades[examples], scores[examples]
        p_higher = sigmoid(score - cutpoints[grade + 1])
        p_lower = sigmoid(cutpoints[grade] - score)
        return p_higher - p_lower, p_higher * (1 - p_higher) + p_lower * (1 - p_lower)

    def update_weight(feature: int, examples: np.ndarray) -> float:
        gradient, curvature = (
            derivative.sum() for derivative in compute_derivatives(examples)
        )
        step = max(
            _newton_step(
                gradient + lasso + ridge * weights[feature], curvature + ridge
            ),
            -weights[feature],
        )
        weights[feature] += step
        scores[examples] += step
        return abs(step)

    def update_cutpoint(j: int) -> float:
        p_higher = sigmoid(scores[grades == j - 1] - cutpoints[j])
        p_lower = sigmoid(cutpoints[j] - scores[grades == j])
        gaps = np.diff(cutpoints[j - 1 : j + 2])
        counts = np.array([len(p_higher), len(p_lower)])
        # Each example's loss has a log-barrier term that keeps the two thresholds around its grade apart.
        barrier = 1 / np.expm1(gaps)
        gradient = (
            p_lower.sum()
            - p_higher.sum()
            + counts[1] * barrier[1]
            - counts[0] * barrier[0]
        )
        curvature = (
            p_higher @ (1 - p_higher)
            + p_lower @ (1 - p_lower)
            + counts @ (barrier * (1 + barrier))
        )
        step = np.clip(_newton_step(gradient, curvature), -gaps[0] / 2, gaps[1] / 2)
        cutpoints[j] += step
        return abs(step)

    max_change = np.inf
    for _ in range(_MAX_ACTIVE_SETS):
        gains = (
            -np.bincount(
                features, compute_derivatives(slice(None))[0][rows], feature_count
            )
            - lasso
        )
        candidates = np.flatnonzero((weights == 0) & (gains > _TOLERANCE))
        if not candidates.size and max_change < _TOLERANCE:
            break
        active = weights > 0
        ranked_candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        active[ranked_candidates[: max(_INITIAL_ACTIVE_SET_SIZE, active.sum())]] = True
        rows_by_feature = _index_rows_by_feature(rows, features, active)
        for _ in range(_SWEEPS_PER_ACTIVE_SET):
            steps = [
                update_weight(feature, examples)
                for feature, examples in rows_by_feature.items()
            ]
            if (
                max_change := max(
                    steps + [update_cutpoint(j) for j in range(1, len(cutpoints) - 1)]
                )
            ) < _TOLERANCE:
                break
    return weights, cutpoints[1:-1]


def _newton_step(gradient: float, curvature: float) -> float:
    return min(max(-gradient / max(curvature, 1e-12), -_MAX_STEP_SIZE), _MAX_STEP_SIZE)


def _index_rows_by_feature(
    rows: np.ndarray, features: np.ndarray, feature_mask: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each feature selected by ``feature_mask`` to the indices of the examples that have it."""
    entries = np.flatnonzero(feature_mask[features])
    entries = entries[np.argsort(features[entries], kind="stable")]
    feature_ids, counts = np.unique(features[entries], return_counts=True)
    return dict(
        zip(
            feature_ids.tolist(),
            np.split(rows[entries], lengths_to_offsets(counts)[1:-1]),
        )
    )
