"""Merging members of one task into groups."""

from __future__ import annotations

import numpy as np


class Groups:
    """Groups of the numbers below ``n``; ``label`` is equal for members of one group."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self._members: dict[int, list[int]] = {}

    def join(self, items: np.ndarray) -> None:
        """Put the groups of all ``items`` together. The largest keeps its label, so few are rewritten."""
        labels = np.unique(self.label[items])
        if labels.size < 2:
            return
        groups = [self._members.pop(g, None) or [g] for g in labels.tolist()]
        into = max(range(len(groups)), key=lambda i: len(groups[i]))
        for i, group in enumerate(groups):
            if i != into:
                self.label[group] = labels[into]
                groups[into] += group
        self._members[int(labels[into])] = groups[into]

    def least(self, ids: np.ndarray) -> np.ndarray:
        """For each member the smallest of its group's ``ids``."""
        out = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(out, self.label, ids)
        return out[self.label]
