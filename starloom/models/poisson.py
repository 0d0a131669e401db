"""Fit a small Poisson regression with Newton's method. Runs on executors, once per group."""

import numpy as np

from starloom.errors import StarloomError

MAX_STEPS = 200
TOLERANCE = 1e-10


def fit_poisson(design: np.ndarray, counts: np.ndarray) -> list[float] | None:
    """Return the maximum-likelihood coefficients under a log link, or None if no unique finite solution exists.

    The first column of the ``design`` matrix is the intercept. The submatrix of rows with positive counts
    may be rank-deficient by at most one.
    """
    scale = np.maximum(np.abs(design).max(axis=0), np.finfo(float).tiny)
    design = design / scale
    if not _has_maximum(design, counts):
        return None

    def log_likelihood(coefficients: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return (
                counts @ (design @ coefficients) - np.exp(design @ coefficients).sum()
            )

    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(counts.mean())
    for _ in range(MAX_STEPS):
        means = np.exp(design @ coefficients)
        step = np.linalg.lstsq(
            design.T @ (design * means[:, None]), design.T @ (counts - means)
        )[0]
        current_loglik = log_likelihood(coefficients)
        while log_likelihood(coefficients + step) < current_loglik - TOLERANCE * (
            1 + abs(current_loglik)
        ):
            step /= 2
        coefficients += step
        if np.abs(step).max() <= TOLERANCE * (1 + np.abs(coefficients).max()):
            return (coefficients / scale).tolist()
    raise StarloomError(f"a Poisson regression did not converge in {MAX_STEPS} steps")


def _has_maximum(design: np.ndarray, counts: np.ndarray) -> bool:
    """Return whether the likelihood has a unique finite maximum.

    If the positive-count rows are rank-deficient, the projections of the zero-count rows onto the null space
    must include both signs.
    """
    _, singular_values, right_vectors = np.linalg.svd(
        design[counts > 0], full_matrices=False
    )
    if singular_values[-1] > TOLERANCE * singular_values[0]:
        return True
    projections = design @ right_vectors[-1]
    return bool(projections.min() < -TOLERANCE and projections.max() > TOLERANCE)
