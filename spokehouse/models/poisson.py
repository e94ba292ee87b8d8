"""Log-linear Poisson regression, for the one daily series that a task holds."""

import numpy as np

_MAX_STEPS = 100
_MAX_LOG_MEAN = 40.0


def fit_means(
    design: np.ndarray, counts: np.ndarray, weights: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """The fitted mean of every row, by reweighted least squares with a ridge `penalty` per column.

    Rows of weight zero are predicted, but their counts are never looked at.
    """
    used = weights > 0
    if not used.any():
        return np.ones(len(design))
    x = design[used]
    y = counts[used]
    w = weights[used]
    log_mean = np.log((y + np.average(y, weights=w)) / 2 + 1e-3)
    for _ in range(_MAX_STEPS):
        mean = np.exp(log_mean)
        normal = x.T @ (x * (w * mean)[:, None]) + np.diag(penalty)
        coefficients = np.linalg.lstsq(
            normal, x.T @ (w * (mean * log_mean + y - mean)), rcond=1e-13
        )[0]
        previous = log_mean
        log_mean = np.clip(x @ coefficients, -_MAX_LOG_MEAN, _MAX_LOG_MEAN)
        if np.abs(log_mean - previous).max() < 1e-8:
            break
    return np.exp(np.clip(design @ coefficients, -_MAX_LOG_MEAN, _MAX_LOG_MEAN))


def fit_robust_means(
    design: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
    penalty: np.ndarray,
    passes: int = 4,
) -> tuple[np.ndarray, float]:
    """`fit_means`, refitted with less weight on outlying days such as outages.

    Also returns the dispersion: how many times larger the variance of ordinary days is than their mean.
    """
    used = weights > 0
    trust, dispersion = np.ones(len(design)), 1.0
    for _ in range(passes):
        means = fit_means(design, counts, weights * trust / dispersion, penalty)
        if not used.any():
            break
        # On the square-root scale a Poisson count has a standard deviation of about one half.
        deviations = 2 * np.abs(
            np.sqrt(counts[used] + 0.375) - np.sqrt(means[used] + 0.375)
        )
        dispersion = max(1.0, float(np.median(deviations) / 0.6745) ** 2)
        trust[used] = 1 / np.maximum(1, deviations**2 / (2.5**2 * dispersion))
    return means, dispersion
