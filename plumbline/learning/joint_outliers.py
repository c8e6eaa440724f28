"""Detect multivariate outliers: rows whose values are plausible alone but anomalous together."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.values import column, quoted

# A correlation matrix with an eigenvalue below this tolerance is numerically singular.
_SINGULARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class GaussianModel:
    """A multivariate Gaussian, represented by column means and a whitening matrix."""

    names: Sequence[str]
    means: np.ndarray
    whitening: np.ndarray

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance from the means, or null if any input is null."""
        deviations = [
            column(name).cast("double") - mean
            for name, mean in zip(self.names, self.means.tolist(), strict=True)
        ]
        whitened = [
            sum(
                deviation * weight
                for deviation, weight in zip(deviations, row, strict=True)
            )
            for row in self.whitening.tolist()
        ]
        return sum(component * component for component in whitened)


def fit_gaussian(df: DataFrame, names: Sequence[str]) -> GaussianModel | None:
    """Fit a Gaussian to the rows with no missing values, using a single aggregation.

    Return None if the sample covariance matrix is singular.
    """
    features = [column(name).cast("double") for name in names]
    count, means, covariance = (
        df.dropna(subset=[quoted(name) for name in names])
        .agg(
            F.count("*"),
            F.array(*map(F.avg, features)),
            F.array(
                *(F.array(*(F.covar_samp(x, y) for y in features)) for x in features)
            ),
        )
        .first()
    )
    if count <= len(names):
        return None
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(stddevs).all() and stddevs.all()):
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return None
    return GaussianModel(
        names, np.array(means), (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    )


def find_multivariate_outliers(
    baseline_df: DataFrame,
    current_df: DataFrame,
    names: Sequence[str],
    max_score: float,
) -> DataFrame:
    """Fit a model to the baseline and return current rows whose ``score`` exceeds ``max_score``.

    For normally distributed data, the score is chi-squared with one degree of freedom per column.
    """
    model = fit_gaussian(baseline_df, names)
    score = model.squared_distance() if model else F.lit(None).cast("double")
    return current_df.withColumn("score", score).filter(F.col("score") > max_score)
