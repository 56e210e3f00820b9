"""The leading eigenpairs of a symmetric matrix (Golub and Van Loan, Matrix Computations, chapter 8).

Householder reflections reduce the matrix to tridiagonal form, bisection on Sturm counts finds the requested
eigenvalues, and inverse iteration finds their eigenvectors. Only the first step costs more than O(n^2) per pair.
"""

from typing import NamedTuple

import numpy as np

EPSILON = np.finfo(np.float64).eps
# Eigenvalues closer than this fraction of the matrix norm form a cluster, whose eigenvectors need reorthogonalization.
_CLUSTER_GAP = 1e-3
_BISECTION_STEPS = 64
_INVERSE_ITERATION_STEPS = 4


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its `diagonal` and its off-diagonal, `beside`."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """An upper bound on the absolute value of every eigenvalue."""
        return float(
            np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)
        )


def compute_top_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest eigenvalues in descending order, and their orthonormal eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude component is positive.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not (scale and k):
        return np.zeros(k), np.eye(k, len(matrix))
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    eigenvalues = compute_top_eigenvalues(tridiagonal, k)
    eigenvectors = inverse_iteration(tridiagonal, eigenvalues)
    for reflector in reversed(reflectors):
        trailing = eigenvectors[:, -len(reflector) :]
        trailing -= 2 * np.outer(trailing @ reflector, reflector)
    largest_components = eigenvectors[np.arange(k), np.abs(eigenvectors).argmax(axis=1)]
    return eigenvalues * scale, eigenvectors * np.sign(largest_components)[:, None]


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues, and the unit Householder vectors that produce it.

    Each reflection acts only on the trailing coordinates, so each vector is shorter than the previous one.
    """
    reduced = matrix.astype(np.float64)
    reflectors = []
    for step in range(1, len(reduced) - 1):
        column = reduced[step:, step - 1]
        submatrix = reduced[step:, step:]
        if not column[1:].any():
            continue
        reflector = column / np.abs(column).max()
        reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector /= np.linalg.norm(reflector)
        update = 2 * submatrix @ reflector
        update -= (reflector @ update) * reflector
        submatrix -= np.column_stack((reflector, update)) @ np.vstack(
            (update, reflector)
        )
        column -= 2 * (reflector @ column) * reflector
        reflectors.append(reflector)
    return (
        Tridiagonal(reduced.diagonal().copy(), reduced.diagonal(-1).copy()),
        reflectors,
    )


def sturm_counts(matrix: Tridiagonal, shifts: np.ndarray) -> np.ndarray:
    """Count the eigenvalues at or below each shift, by counting the negative pivots of the shifted matrix."""
    min_pivot = EPSILON**2 * matrix.norm
    pivots = np.ones(len(shifts))
    counts = np.zeros(len(shifts), np.int64)
    for diagonal_entry, off_diagonal_squared in zip(
        matrix.diagonal, np.append(0, matrix.beside**2), strict=True
    ):
        pivots = diagonal_entry - shifts - off_diagonal_squared / pivots
        pivots[np.abs(pivots) < min_pivot] = -min_pivot
        counts += pivots < 0
    return counts


def compute_top_eigenvalues(matrix: Tridiagonal, k: int) -> np.ndarray:
    """Find the `k` largest eigenvalues by vectorized bisection."""
    ranks = len(matrix.diagonal) - np.arange(k)
    low = np.full(k, -matrix.norm)
    high = np.full(k, matrix.norm)
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        in_lower_half = sturm_counts(matrix, middle) >= ranks
        low = np.where(in_lower_half, low, middle)
        high = np.where(in_lower_half, middle, high)
    return high


def inverse_iteration(matrix: Tridiagonal, eigenvalues: np.ndarray) -> np.ndarray:
    """Return a unit eigenvector for each of the descending eigenvalues, orthogonalized within each cluster."""
    vectors = np.random.default_rng(0).standard_normal(
        (len(eigenvalues), len(matrix.diagonal))
    )
    cluster_start = 0
    for index, (eigenvalue, vector) in enumerate(zip(eigenvalues, vectors)):
        if index and eigenvalues[index - 1] - eigenvalue > _CLUSTER_GAP * matrix.norm:
            cluster_start = index
        cluster_basis = vectors[cluster_start:index]
        for _ in range(_INVERSE_ITERATION_STEPS):
            # Perturb the shift: exactly at a repeated eigenvalue, rounding would let one direction dominate the others.
            vector[:] = _solve_shifted(
                matrix, eigenvalue + 16 * EPSILON * matrix.norm, vector
            )
            for _ in range(2):
                vector -= (cluster_basis @ vector) @ cluster_basis
            vector /= np.linalg.norm(vector)
    return vectors


def _solve_shifted(matrix: Tridiagonal, shift: float, target: np.ndarray) -> np.ndarray:
    """Solve by Gaussian elimination with partial pivoting. The system is nearly singular, so tiny pivots are clamped."""
    min_pivot = EPSILON * matrix.norm
    off_diagonal = [*matrix.beside.tolist(), 0.0]
    diagonal = (matrix.diagonal - shift).tolist()
    rhs = target.tolist()
    # Each row holds three entries starting at the pivot column, followed by its right-hand side.
    row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
    triangular_rows = []
    for next_row in (
        *zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:]),
        (0.0,) * 4,
    ):
        upper, lower = (
            (row, next_row) if abs(row[0]) >= abs(next_row[0]) else (next_row, row)
        )
        pivot = upper[0] if abs(upper[0]) >= min_pivot else min_pivot
        first, second, row_rhs = (
            entry - lower[0] / pivot * upper_entry
            for entry, upper_entry in zip(lower[1:], upper[1:])
        )
        triangular_rows.append((pivot, *upper[1:]))
        row = (first, second, 0.0, row_rhs)
    reversed_solution = [0.0, 0.0]
    for pivot, first, second, row_rhs in reversed(triangular_rows):
        reversed_solution.append(
            (row_rhs - first * reversed_solution[-1] - second * reversed_solution[-2])
            / pivot
        )
    return np.array(reversed_solution[:1:-1])
