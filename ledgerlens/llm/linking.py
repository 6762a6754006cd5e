"""Groups of linked rows inside one task, as a small forest instead of all pairs."""

from __future__ import annotations

import numpy as np


def link(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Note in ``root``, in place, that rows ``a`` and ``b`` are linked pairwise.

    ``root`` starts as each row's own number; it holds the lowest row that links lead to.
    """
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]
