"""A random forest as one SQL expression, so that scoring is a built-in function like any other."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_LEAF_PATTERN = re.compile(r"Predict: (\S+)")

# A leaf's share of positive examples; or a feature's name, a limit, and the trees for up to it and beyond it.
Tree = float | tuple[str, float, "Tree", "Tree"]


@dataclass(frozen=True)
class Forest:
    """Plain values only, so that a fitted forest can be kept as JSON and used again."""

    trees: Sequence[Tree]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        trees: int,
        depth: int,
        seed: int = 0,
    ) -> Forest:
        """Grow trees on bootstrap samples and random choices of the features. `label` is 0 or 1.

        On such a label, splitting by variance is splitting by Gini impurity, and the leaves hold probabilities.
        """
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples)
        learner = RandomForestRegressor(
            labelCol=label,
            numTrees=trees,
            maxDepth=depth,
            minInstancesPerNode=3,
            seed=seed,
        )
        described = (
            iter(tree.toDebugString.splitlines()[1:])
            for tree in learner.fit(vectors).trees
        )
        return cls([_parse_tree(lines, features) for lines in described])

    def sql(self, struct: str) -> str:
        """The probability of label 1, from a struct that has the features as its fields."""
        return f"({' + '.join(_tree_to_sql(tree, struct) for tree in self.trees)}) / {len(self.trees)}"


def _parse_tree(lines: Iterator[str], features: Sequence[str]) -> Tree:
    line = next(lines)
    if leaf := _LEAF_PATTERN.search(line):
        return float(leaf[1])
    feature, limit = _SPLIT_PATTERN.search(line).groups()
    up_to = _parse_tree(lines, features)
    next(lines)
    return features[int(feature)], float(limit), up_to, _parse_tree(lines, features)


def _tree_to_sql(tree: Tree, struct: str) -> str:
    if isinstance(tree, float):
        return f"{tree!r}D"
    feature, limit, up_to, beyond = tree
    return f"if({struct}.{feature} <= {limit!r}D, {_tree_to_sql(up_to, struct)}, {_tree_to_sql(beyond, struct)})"
