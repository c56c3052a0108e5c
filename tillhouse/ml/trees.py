"""Array-based decision trees for SQL scoring and SHAP explanations, which MLlib cannot run inside a task."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import SparkSession

POSITIVE_CLASS_FRACTION = "impurityStats[1] / rawCount"

# Gauss-Legendre points and weights on [-1, 1], sufficient for MLlib's maximum tree depth of 30.
_QUADRATURES = [
    np.polynomial.legendre.leggauss(num_points) for num_points in range(1, 17)
]
# A subtree's lookup table must fit in the CPU cache and be read often enough to amortize the cost of building it.
_MAX_CODE_BITS = 13
_VECTORS_PER_CODE = 8

_CoverFractions = dict[int, float]


@dataclass(frozen=True)
class Tree:
    """A decision tree as parallel node arrays, root first. A row goes ``left`` if its ``feature`` is <= ``threshold``.

    Leaves have child indices of -1. ``weight`` is a node's training row count, and ``value`` is its prediction.
    """

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    weight: np.ndarray
    value: np.ndarray

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's leaf value. All rows advance one level at a time, with leaves pointing to themselves."""
        is_leaf = self.left < 0
        children = np.where(
            is_leaf, np.arange(len(is_leaf)), [self.left, self.right]
        ).T.ravel()
        feature = np.maximum(self.feature, 0)
        row_offsets = np.arange(len(vectors)) * vectors.shape[1]
        nodes = np.zeros(len(vectors), dtype=np.intp)
        while not is_leaf.take(nodes).all():
            goes_right = vectors.take(
                row_offsets + feature.take(nodes)
            ) > self.threshold.take(nodes)
            nodes = children.take(2 * nodes + goes_right)
        return self.value.take(nodes)

    def shapley_values(
        self, vectors: np.ndarray, feature_to_player: np.ndarray
    ) -> np.ndarray:
        """Compute exact Shapley values with shape (players, vectors). A player is a group of one or more features.

        Splits on an absent player follow both branches, weighted by training cover (Lundberg et al., 2020). A leaf's
        contribution then depends only on which players would send a vector off the path to it. This off-path set is a
        short bitmask, so values are precomputed per mask and looked up per vector (Yang, 2021). For large inputs, the
        leaf contributions of a small subtree are summed into one lookup table covering every outcome of its splits.
        """
        columns = np.ascontiguousarray(vectors.T)
        result = np.zeros((feature_to_player.max() + 1, len(vectors)))
        code_bits = min(
            _MAX_CODE_BITS, (len(vectors) // _VECTORS_PER_CODE).bit_length() - 1
        )

        def goes_left(node: int) -> np.ndarray:
            return columns[self.feature[node]] <= self.threshold[node]

        @cache
        def list_splits(node: int) -> list[int]:
            return (
                []
                if self.left[node] < 0
                else [
                    node,
                    *list_splits(self.left[node]),
                    *list_splits(self.right[node]),
                ]
            )

        def fits_table(node: int, covers: _CoverFractions) -> bool:
            return len(covers) + len(list_splits(node)) <= code_bits

        root_masks = np.zeros(
            len(vectors), dtype=np.uint16 if len(result) <= 16 else np.uint32
        )
        for node, masks, covers in self._descend(
            0, root_masks, {}, feature_to_player, goes_left, fits_table
        ):
            if not fits_table(node, covers):
                for player, values in self._leaf_values(node, masks, covers):
                    result[player] += values
                continue
            split_bits = {
                split: bit for bit, split in enumerate(list_splits(node), len(covers))
            }
            codes = sum(
                (
                    goes_left(split) * masks.dtype.type(1 << bit)
                    for split, bit in split_bits.items()
                ),
                masks,
            )
            codes = codes.astype(np.intp)
            for player, values in self._subtree_table(
                node, covers, split_bits, feature_to_player
            ).items():
                result[player] += values.take(codes)
        return result

    def _descend(
        self,
        node: int,
        masks: np.ndarray,
        covers: _CoverFractions,
        feature_to_player: np.ndarray,
        goes_left: Callable[[int], np.ndarray],
        should_stop: Callable[
            [int, _CoverFractions], bool
        ] = lambda node, covers: False,
    ) -> Iterator[tuple[int, np.ndarray, _CoverFractions]]:
        """Yield each leaf or stopping node in a subtree, with its off-path bitmasks and per-player cover fractions."""
        if self.left[node] < 0 or should_stop(node, covers):
            yield node, masks, covers
            return
        player = feature_to_player[self.feature[node]]
        is_left = goes_left(node)
        for child, is_off_path in (
            (self.left[node], ~is_left),
            (self.right[node], is_left),
        ):
            child_covers = {
                **covers,
                player: covers.get(player, 1.0)
                * self.weight[child]
                / self.weight[node],
            }
            child_masks = masks | is_off_path * masks.dtype.type(
                1 << list(child_covers).index(player)
            )
            yield from self._descend(
                child,
                child_masks,
                child_covers,
                feature_to_player,
                goes_left,
                should_stop,
            )

    def _leaf_values(
        self, leaf: int, masks: np.ndarray, covers: _CoverFractions
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return a leaf's contribution to each player on its path, for each off-path bitmask in ``masks``."""
        use_lookup = 1 << len(covers) < len(masks)
        masks_to_compute = np.arange(1 << len(covers)) if use_lookup else masks
        values = self.value[leaf] * _leaf_shapley_values(
            np.array([*covers.values()]), masks_to_compute
        )
        return zip(covers, values.take(masks, axis=1) if use_lookup else values)

    def _subtree_table(
        self,
        node: int,
        covers: _CoverFractions,
        bits: dict[int, int],
        feature_to_player: np.ndarray,
    ) -> dict[int, np.ndarray]:
        """Sum a subtree's leaf contributions per player and lookup code (an off-path mask, then one bit per split)."""
        codes = np.arange(1 << len(covers) + len(bits))
        masks = codes & (1 << len(covers)) - 1
        table = defaultdict(float)
        for leaf in self._descend(
            node,
            masks,
            covers,
            feature_to_player,
            lambda split: codes & 1 << bits[split] > 0,
        ):
            for player, values in self._leaf_values(*leaf):
                table[player] += values
        return table


def _leaf_shapley_values(covers: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Compute Shapley values for the probability of reaching a leaf, per player on its path and off-path bitmask.

    ``covers`` holds the fraction of training rows that each player's splits keep on the path. If every player is
    present with probability t, the leaf probability is a product of one linear factor per player. A Shapley value is
    the integral over t of a partial derivative (Owen, 1972). The integrand is a polynomial, so quadrature is exact.
    """
    points, weights = _QUADRATURES[len(covers) // 2]
    on_path = 1 - (masks >> np.arange(len(covers))[:, None] & 1)
    gains = on_path - covers[:, None]
    factors = covers[:, None] + (points[:, None, None] + 1) / 2 * gains
    weighted_products = weights[:, None] / 2 * factors.prod(axis=1)
    return gains * (weighted_products[:, None] / factors).sum(axis=0)


def load_trees(
    spark: SparkSession, classifier_path: str, value_expr: str = POSITIVE_CLASS_FRACTION
) -> list[Tree]:
    """Load a saved classifier's trees from MLlib's node table as arrays, which are smaller than the MLlib model."""
    model_df = spark.read.parquet(f"{classifier_path}/model/data")
    model_df = model_df.selectExpr(
        ["treeID", "nodeData.*"]
        if "treeID" in model_df.columns
        else ["0 AS treeID", "*"]
    )
    nodes_df = model_df.selectExpr(
        "treeID",
        "id",
        "leftChild AS left",
        "rightChild AS right",
        "split.featureIndex AS feature",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "rawCount AS weight",
        f"{value_expr} AS value",
    )
    nodes_pdf = nodes_df.toArrow().to_pandas()
    return [
        Tree(**{name: tree[name].to_numpy() for name in nodes_pdf.columns[2:]})
        for _, tree in nodes_pdf.sort_values("id").groupby("treeID")
    ]
