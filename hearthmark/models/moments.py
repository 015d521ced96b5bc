"""Second moments of a training set, and closed-form ridge fits for any number of features.

The one-hot features of a categorical column are mutually exclusive, so their block of the Gram matrix
is diagonal. Eliminating the largest such block, in practice the neighbourhoods, leaves a dense system
(the Schur complement) over the remaining features only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Moments:
    """Second moments of the features ``x`` and the label ``y``, centred on the given means."""

    count: float
    mean_x: np.ndarray
    mean_y: float
    # Uncentred second moments of the features in sparse COO format (row, column, value), sorted by row.
    products: tuple[np.ndarray, np.ndarray, np.ndarray]
    xy: np.ndarray
    yy: float
    # Indices of a block of mutually exclusive one-hot features.
    exclusive: range

    @classmethod
    def from_sums(
        cls, sums: pa.Table, size: int, label_origin: float, exclusive: range
    ) -> Moments:
        """Build the moments from the upper triangle of the Gram matrix of (features, label - origin, 1)."""
        row, column, total = (
            sums[name].to_numpy() for name in ("row_no", "column_no", "total")
        )
        count = total[row == size + 1].item()
        label_moments, means = (
            np.bincount(row[column == term], total[column == term] / count, size + 2)[
                :-1
            ]
            for term in (size, size + 1)
        )
        covariances = label_moments - means * means[-1]
        upper = column < size
        lower = (column < size) & (row < column)
        products = (
            np.append(row[upper], column[lower]),
            np.append(column[upper], row[lower]),
            np.append(total[upper], total[lower]) / count,
        )
        sorted_products = tuple(
            part[np.argsort(products[0], kind="stable")] for part in products
        )
        mean_y = means[-1] + label_origin
        return cls(
            count,
            means[:-1],
            mean_y,
            sorted_products,
            covariances[:-1],
            covariances[-1],
            exclusive,
        )

    def about_zero(self) -> Moments:
        """Return the uncentred moments, for fitting a model without an intercept."""
        xy = self.xy + self.mean_x * self.mean_y
        yy = self.yy + self.mean_y**2
        return replace(
            self, mean_x=np.zeros_like(self.mean_x), mean_y=0.0, xy=xy, yy=yy
        )

    @cached_property
    def squares(self) -> np.ndarray:
        """The mean square of each feature."""
        row, column, value = self.products
        return np.bincount(row, value * (row == column), len(self.xy))

    def times_xx(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply each row of ``vectors`` by the feature covariance matrix."""
        if len(vectors) > 1 and len(self.xy) ** 2 <= _MATRIX_CELLS:
            return vectors @ self._xx
        row, column, value = self.products
        uncentred = [
            np.bincount(row, value * vector[column], len(vector)) for vector in vectors
        ]
        return uncentred - np.outer(vectors @ self.mean_x, self.mean_x)

    def ridge(self, l2: float) -> tuple[np.ndarray, float]:
        """Return the closed-form ridge weights and the effective degrees of freedom.

        The degrees of freedom are the sum of ``e / (e + l2)`` over the eigenvalues ``e``.
        Without a penalty, directions in the null space of the data get zero weight.
        """
        block = slice(self.exclusive.start, self.exclusive.stop)
        inv_diag = np.where(
            self.squares[block] > 0, 1 / np.maximum(self.squares[block] + l2, 1e-300), 0
        )
        # The last unknown of the reduced system is the intercept.
        schur = self._core.copy()
        rhs = np.append(self.xy[self._others], 0)
        gram = 0 * self._core
        for rows, off_diag in self._couplings():
            scaled = off_diag * inv_diag[rows, None]
            schur -= scaled.T @ off_diag
            rhs -= scaled.T @ self.xy[block][rows]
            gram += scaled.T @ scaled

        inv_pivot = 1 / schur[-1, -1] if schur[-1, -1] > 1e-13 else 0.0
        centring = np.vstack([np.eye(len(self._others)), -schur[-1, :-1] * inv_pivot])
        eigvals, eigvecs = np.linalg.eigh(centring.T @ schur @ centring)
        nonzero = eigvals > 1e-13 * max(eigvals[-1], 1)
        eigvals = eigvals[nonzero]
        eigvecs = centring @ eigvecs[:, nonzero]
        solution = eigvecs @ (rhs @ eigvecs / (eigvals + l2))
        solution[-1] += inv_pivot * rhs[-1]

        weights = np.zeros(len(self.xy))
        weights[self._others] = solution[:-1]
        for rows, off_diag in self._couplings():
            weights[block][rows] = inv_diag[rows] * (
                self.xy[block][rows] - off_diag @ solution
            )
        dof_correction = (
            (gram @ eigvecs) * eigvecs / (eigvals + l2)
        ).sum() + inv_pivot * gram[-1, -1]
        return (
            weights,
            self.squares[block] @ inv_diag
            + (eigvals / (eigvals + l2)).sum()
            - l2 * dof_correction,
        )

    def repeated_ridge(self, l2: float) -> tuple[np.ndarray, float]:
        """Compute ``ridge`` from a cached eigendecomposition, for callers that try many penalties.

        Falls back to ``ridge`` when the exclusive block makes the dense matrix too large to build.
        """
        if len(self.xy) ** 2 > max(_MATRIX_CELLS, 4 * len(self._others) ** 2):
            return self.ridge(l2)
        eigvals, eigvecs, projected_xy = self._spectrum
        return (
            eigvecs @ (projected_xy / (eigvals + l2)),
            (eigvals / (eigvals + l2)).sum(),
        )

    @cached_property
    def _spectrum(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nonzero covariance eigenvalues, their eigenvectors, and ``xy`` projected onto them."""
        eigvals, eigvecs = np.linalg.eigh(self._xx)
        nonzero = eigvals > 1e-13 * max(eigvals[-1], 1)
        return eigvals[nonzero], eigvecs[:, nonzero], self.xy @ eigvecs[:, nonzero]

    @cached_property
    def _xx(self) -> np.ndarray:
        row, column, value = self.products
        covariance = -np.outer(self.mean_x, self.mean_x)
        covariance[row, column] += value
        return covariance

    @cached_property
    def _others(self) -> np.ndarray:
        return np.r_[: self.exclusive.start, self.exclusive.stop : len(self.xy)]

    @cached_property
    def _core(self) -> np.ndarray:
        """The dense second-moment matrix of the non-exclusive features and the constant term."""
        before = self._band(0, self.exclusive.start)
        after = self._band(self.exclusive.stop, len(self.xy))
        return np.vstack([before, after, np.append(self.mean_x[self._others], 1)])

    def _couplings(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield bounded chunks of the off-diagonal block: exclusive features by the rest and the constant."""
        start = self.exclusive.start
        stop = self.exclusive.stop
        chunk_size = _MATRIX_CELLS // len(self._core) + 1
        for row in range(start, stop, chunk_size):
            yield slice(row - start, row - start + chunk_size), self._band(
                row, min(row + chunk_size, stop)
            )

    def _band(self, start: int, stop: int) -> np.ndarray:
        row, column, value = (
            part[slice(*np.searchsorted(self.products[0], [start, stop]))]
            for part in self.products
        )
        mask = (column < self.exclusive.start) | (column >= self.exclusive.stop)
        chunk = np.zeros((stop - start, len(self._others) + 1))
        chunk[row[mask] - start, np.searchsorted(self._others, column[mask])] = value[
            mask
        ]
        chunk[:, -1] = self.mean_x[start:stop]
        return chunk
