"""Highest scores between two large sets of rows, block by block.

Each set is dealt into parts; every part of one meets every part of the other in a task of its own, which keeps only the
highest scores of each row.  What is shuffled grows with the rows and the few parts, never with the pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 4_000_000  # scores held at once


def part_of(key: str, parts: int) -> Column:
    """The part that a row belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def every_part(parts: int) -> Column:
    """One copy of the row for each part of the other set."""
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def contenders(scores: np.ndarray, n: int, slack: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of at least the ``n`` highest scores of each column, with all that tie with them.

    ``slack`` is how far a score may be off; places at minus infinity never count.  The ``n``-th highest of the maxima of
    disjoint groups of rows is no higher than the ``n``-th highest score, so few other places pass.
    """
    groups = 8 * n
    width = len(scores) // groups
    tops = scores[:groups * width].reshape(groups, width, -1).max(axis=1) if width > 1 else scores
    passed = scores > -np.inf
    if len(tops) > n:
        passed &= scores >= np.partition(tops, len(tops) - n, axis=0)[len(tops) - n] - slack
    return np.divmod(np.flatnonzero(passed), scores.shape[1])


def first_of_each(owner: np.ndarray, score: np.ndarray, key: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` entries of each owner: highest score first, ties by the smaller key; sorted by owner."""
    order = np.lexsort((key, -score, owner))
    owner = owner[order]
    return order[np.arange(len(owner)) - np.searchsorted(owner, owner) < n]
