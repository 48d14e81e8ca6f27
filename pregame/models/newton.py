"""Newton's method for a convex loss whose derivatives are aggregated by the caller."""

from __future__ import annotations

import numpy as np

# Thresholds on the relative change in the objective: one for convergence, one for floating-point error.
_TOLERANCE = 1e-10
_NOISE_FLOOR = 1e-12


class NewtonOptimizer:
    """Minimizes `loss(point) + sum(penalty * point**2) / 2`, halving any step that increases the objective.

    Evaluate the loss at `point` and call `advance` repeatedly until `done` is true.
    """

    def __init__(
        self, start: np.ndarray, penalty: np.ndarray, max_steps: int = 1000
    ) -> None:
        self.point = start
        self.done = False
        self._penalty = penalty
        self._steps_left = max_steps
        self._best_point, self._best_value = start, np.inf

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Run one iteration, given the unpenalized loss and its derivatives at `point`."""
        objective = loss + self._penalty @ self.point**2 / 2
        if np.isnan(objective):
            raise ArithmeticError(
                "The loss is not a number; some input is too large to compute with."
            )
        self._steps_left -= 1
        self.done = self._steps_left <= 0
        if objective > self._best_value * (1 + _NOISE_FLOOR):
            self.point = (self.point + self._best_point) / 2
            return
        penalized_gradient = gradient + self._penalty * self.point
        step = np.linalg.solve(hessian + np.diag(self._penalty), penalized_gradient)
        self._best_point, self._best_value = self.point, objective
        self.point = self.point - step
        self.done = self.done or penalized_gradient @ step <= _TOLERANCE * objective
