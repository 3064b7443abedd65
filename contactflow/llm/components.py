"""Groups from links inside one task."""

from __future__ import annotations

import numpy as np


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge, in place, the trees of the linked positions a and b; ``roots`` names each position's tree."""
    while len(a):
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while not np.array_equal(above := roots[roots], roots):
            roots[:] = above
