"""Small helpers for graphs of similar items, used inside tasks."""

from __future__ import annotations

import numpy as np


def spanning_labels(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For items 0 to n-1 linked by pairs, the smallest item that each one is connected to."""
    labels = np.arange(n)
    while True:
        least = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new
