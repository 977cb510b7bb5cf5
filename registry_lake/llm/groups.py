"""Connected groups within a small block of rows."""

from __future__ import annotations

import numpy as np


def joined(links: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links with a true diagonal, the smallest
    position that each row reaches."""
    size = len(links)
    label = np.arange(size)
    while True:
        new = np.where(links, label[None, :], size).min(1, initial=size)
        new = new[new]
        if (new == label).all():
            return label
        label = new
