"""Linear solvers for Newton steps with a bounded number of unknowns."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    rhs: np.ndarray,
    accuracy: float = 1e-8,
) -> np.ndarray:
    """Solve the positive definite system `A @ x = rhs` with Jacobi-preconditioned conjugate gradients.

    `matvec` computes the product of A with a vector, and `diagonal` is the diagonal of A.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(10 * len(rhs)):
        if error <= accuracy**2 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
