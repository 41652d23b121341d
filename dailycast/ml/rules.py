"""A fitted tree as a list of rules in terms of budget, weekday and promotion."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from dailycast.spec import WEEKDAY_INDICATORS


@dataclass(frozen=True)
class Rule:
    """The conditions that lead to one leaf, and its forecast."""

    leaf: int
    budget_above: float | None
    budget_at_most: float | None
    weekdays: list[int]
    promo: list[int]
    forecast: float


def tree_rules(nodes: dict[int, dict], features: list[str], weekdays_seen: list[int]) -> list[Rule]:
    """One rule per leaf, from left (values at most the threshold) to right.

    ``weekdays_seen`` are those of the training rows; the indicators of any other weekday are all 0."""

    def leaves(node: int, bounds: dict[str, tuple[float, float]]) -> Iterator[tuple[int, dict[str, tuple[float, float]]]]:
        spec = nodes[node]
        if "feature" not in spec:
            yield node, bounds
            return
        name, threshold = features[spec["feature"]], spec["threshold"]
        above, at_most = bounds.get(name, (-math.inf, math.inf))
        yield from leaves(2 * node, {**bounds, name: (above, min(at_most, threshold))})
        yield from leaves(2 * node + 1, {**bounds, name: (max(above, threshold), at_most)})

    rules = []
    for leaf, bounds in leaves(1, {}):

        def meets(name: str, value: float) -> bool:
            above, at_most = bounds.get(name, (-math.inf, math.inf))
            return above < value <= at_most

        days = [d for d in range(7) if all(meets(name, float(i == d and d in weekdays_seen)) for i, name in enumerate(WEEKDAY_INDICATORS))]
        above, at_most = (None if math.isinf(b) else b for b in bounds.get("budget_imputed", (-math.inf, math.inf)))
        rules.append(Rule(leaf, above, at_most, days, [p for p in (0, 1) if meets("promo", float(p))], float(nodes[leaf]["value"])))
    return rules
