"""Log loss gradients and Hessians, bit-packed into one 32-bit word per class and group of rows with equal margins.

From the most significant bit: 21 bits for the quantized class probability, 3 for the Hessian's offset from the lower
bound derived from that probability, and 8 for the number of rows in the group labelled with the class.
"""

from __future__ import annotations

import numpy as np

from pregame.models.examples import log_softmax

# Gradients are quantized to multiples of this so that their sums are exact in any order, which
# keeps tie-breaking between splits deterministic across runs.
QUANTIZATION_STEP = 2.0**-20
MAX_GROUP_ROWS = 255


def _hessian_lower_bound(probability: np.ndarray) -> np.ndarray:
    """Return a bound less than eight quantization steps below the Hessian of any value quantized to `probability`."""
    p = probability.astype(np.float32)
    return (p * (1 / QUANTIZATION_STEP - p) * (2 * QUANTIZATION_STEP)).astype(
        np.int32
    ) - 3


def pack_gradients(margins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the packed words from margins and row counts. All arrays are indexed by (class, group)."""
    p = np.exp(log_softmax(margins))
    probability = np.rint(p * (1 / QUANTIZATION_STEP)).astype(np.int32)
    # All classes are updated at once, so use twice the Hessian's diagonal, which bounds the full Hessian.
    hessian = np.rint(p * (1 - p) * (2 / QUANTIZATION_STEP)).astype(np.int32)
    return (
        probability << 11 | (hessian - _hessian_lower_bound(probability)) << 8 | counts
    )


def unpack_group_sizes(packed: np.ndarray) -> np.ndarray:
    """Return each group's row count from the packed words of all classes."""
    return packed.sum(axis=0, dtype=np.int32) & MAX_GROUP_ROWS


def unpack_gradients(packed: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return each group's gradient and Hessian, in quantization steps.

    They are stored as the real and imaginary parts of a complex number, so that one addition sums both.
    """
    probability = (packed.view(np.uint32) >> 11).view(np.int32)
    grad_hess = np.empty(len(packed), complex)
    grad_hess.real = group_sizes * probability - ((packed & MAX_GROUP_ROWS) << 20)
    grad_hess.imag = group_sizes * (
        _hessian_lower_bound(probability) + (packed >> 8 & 7)
    )
    return grad_hess
