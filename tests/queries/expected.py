"""Brute-force reference results for queries that cannot be expressed in SQL."""

import math
import re

import numpy as np

from tests import brute_force
from tests.brute_force import Page
from tests.support import collect_rows

_SIGNALS = ("score", "pageview", "editcount", "descriptionsize")


def _top_k_per_group(k: int, groups: dict) -> list[tuple]:
    """Return (group, rank, *values) for each group's top k rows, sorted by their leading key."""
    return [
        (group, rank, *values)
        for group, rows in groups.items()
        for rank, (_, *values) in enumerate(sorted(rows)[:k], 1)
    ]


def _extract_plain_texts(pages: list[Page]) -> list[tuple[Page, str]]:
    articles = [page for page in pages if page.ns == 0 and page.wikitext is not None]
    return [(page, brute_force.plain_text(page.wikitext)) for page in articles]


def _fit_ridge_regression(examples: list) -> list[float]:
    """Fit the intercept and weights by least squares, adding one L2 penalty row per weight."""
    if not examples:
        return []
    rows = np.insert(np.array(examples, dtype=float), 0, 1, axis=1)
    augmented = np.vstack([rows, np.eye(rows.shape[1])[1:-1]])
    return np.linalg.lstsq(augmented[:, :-1], augmented[:, -1])[0].tolist()
