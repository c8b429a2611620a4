"""Prune low-importance nodes from a page using scores from its site's style tree."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from foldwise.llm.kernels.batches import find_sorted
from foldwise.llm.kernels.page_outline import (
    ARTICLE,
    BESIDE_ARTICLE,
    FURNITURE,
    IN_ARTICLE,
    Node,
    OutlineParser,
)

# Nodes scoring below this are template content, even if nothing on the page scores higher.
_MIN_IMPORTANCE = 0.25
# Boost a detected article and its descendants, so they must be more repetitive to be pruned.
_IN_ARTICLE_WEIGHT = 1.5
# Counters and dates also vary by page, so nodes outside the article need this length for full weight.
_PARAGRAPH_CHARS = 100


@dataclass(frozen=True)
class Pruner:
    """Keeps nodes that score close to the page's dominant node. Nodes unique to a page score 1."""

    min_importance: float
    furniture_weight: float

    def by_own_nodes(self, page: bytes, entries: list[dict] | None) -> str:
        """Extract the main text using this page's style tree entries (``path``, ``importance``)."""
        importances = {entry["path"]: entry["importance"] for entry in entries or ()}
        return self._main_text(OutlineParser(page), importances)

    def by_whole_tree(
        self, page: bytes, site: int, keys: np.ndarray, values: np.ndarray
    ) -> str:
        """Extract the main text using all node importances, keyed by sorted ``site ^ path``."""
        outline = OutlineParser(page)
        paths = np.array([node.path for node in outline.nodes if node.blocks], np.int64)
        found, indices = find_sorted(keys, paths ^ site)
        return self._main_text(
            outline, dict(zip(paths[found].tolist(), values[indices].tolist()))
        )

    def _main_text(
        self, outline: OutlineParser, importances: Mapping[int, float]
    ) -> str:
        scores = {
            node: self._weigh(node, importances.get(node.path))
            for node in outline.nodes
            if node.blocks
        }
        length_weighted = [
            (score * node.n_chars, score) for node, score in scores.items()
        ]
        _, dominant_score = max(length_weighted, default=(0.0, 0.0))
        cutoff = max(dominant_score * self.min_importance, _MIN_IMPORTANCE)
        return "\n".join(
            text for node, text in outline.blocks if scores[node] >= cutoff
        )

    def _weigh(self, node: Node, tree_importance: float | None) -> float:
        importance = 1.0 if tree_importance is None else tree_importance
        if node.role in (ARTICLE, IN_ARTICLE):
            return min(importance * _IN_ARTICLE_WEIGHT, 1.0)
        weight = (
            self.furniture_weight if node.role in (FURNITURE, BESIDE_ARTICLE) else 1.0
        )
        if node.role == BESIDE_ARTICLE and tree_importance is not None:
            weight = max(weight, min(node.n_chars / _PARAGRAPH_CHARS, 1.0))
        return importance * weight
