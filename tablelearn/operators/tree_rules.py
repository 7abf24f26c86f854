"""Fitted decision trees as tables of readable leaf rules.

Python exposes no node objects, so the rules are read from the model's debug description
(``toDebugString``), which lists nodes depth-first, left branch first. Leaves are numbered in
that same order, which is also how ``leafCol`` numbers them, so rules and per-row leaf indices
line up. The description is model-sized: parsing it on the driver touches no data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONDITION = re.compile(r"^(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")
_PREDICT = re.compile(r"^Predict: (\S+)$")


@dataclass(frozen=True)
class Condition:
    feature: int
    op: str          # "<=" or ">"
    threshold: float


@dataclass(frozen=True)
class Leaf:
    leaf: int
    conditions: tuple[Condition, ...]
    prediction: float


def parse_tree(debug_string: str) -> list[Leaf]:
    """Leaves of a single tree's debug description, in leaf-index order."""
    leaves: list[Leaf] = []
    path: list[tuple[int, Condition]] = []      # (indent, condition) from the root down
    for raw in debug_string.splitlines():
        line = raw.strip()
        if not line:
            continue
        indent = len(raw) - len(raw.lstrip())
        condition = _CONDITION.match(line)
        if condition:
            while path and path[-1][0] >= indent:
                path.pop()
            _, feature, op, threshold = condition.groups()
            path.append((indent, Condition(int(feature), op, float(threshold))))
            continue
        predict = _PREDICT.match(line)
        if predict:
            while path and path[-1][0] >= indent:
                path.pop()
            leaves.append(Leaf(len(leaves), tuple(c for _, c in path), float(predict.group(1))))
    return leaves


def rule_text(leaf: Leaf, names: Sequence[str]) -> str:
    """``'<name> <= <t> AND <name> > <t>'``, naming features by whole index."""
    return " AND ".join(f"{names[c.feature]} {c.op} {c.threshold}" for c in leaf.conditions)


def leaf_expression(leaves: Sequence[Leaf], features: str = "features") -> Column:
    """The leaf index a dense ``array<double>`` row falls into, by evaluating the rules."""
    expr = None
    for leaf in leaves:
        test = F.lit(True)
        for c in leaf.conditions:
            x = F.get(features, c.feature)
            test = test & (x <= F.lit(c.threshold) if c.op == "<=" else x > F.lit(c.threshold))
        expr = F.when(test, F.lit(leaf.leaf)) if expr is None else expr.when(test, F.lit(leaf.leaf))
    return expr if expr is not None else F.lit(None)
