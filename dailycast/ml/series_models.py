"""A model of its own for every series, kept as one row of a table.

Each model is a small tree in an array: node i has its children at 2 i and 2 i + 1, counted from 1. A constant is a tree of
one node. So a table of models of different kinds scores any number of series with one join and one expression.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailycast.spec import SERIES_KEYS

TREE = "array<struct<feature: int, threshold: double, value: double>>"
MODEL = f"struct<budget_median: double, tree: {TREE}>"


def small_tree(x: np.ndarray, y: np.ndarray, depth: int) -> dict[int, dict]:
    """The tree that ``ml.tree`` grows over many rows, for the few rows of one series: same splits, ties and node numbers."""
    nodes, todo = {}, [(1, np.arange(len(y)))]
    for node, rows in todo:
        own, n, total = y[rows], len(rows), y[rows].sum()
        nodes[node] = {"value": float(total / n), "n": n}
        best, pick = total * total / n, None
        for f in range(x.shape[1]) if node < 2**depth else ():
            order = np.argsort(x[rows, f], kind="stable")
            values, sums = x[rows, f][order], own[order].cumsum()
            last = np.flatnonzero(values[1:] > values[:-1])
            if len(last):
                left = sums[last]
                score = left * left / (last + 1) + (total - left) * (total - left) / (n - last - 1)
                top = int(score.argmax())
                if score[top] > best:
                    best, pick = score[top], (f, float((values[last[top]] + values[last[top] + 1]) / 2))
        if pick:
            nodes[node] |= {"feature": pick[0], "threshold": pick[1]}
            low = x[rows, pick[0]] <= pick[1]
            todo += [(2 * node, rows[low]), (2 * node + 1, rows[~low])]
    return nodes


def as_array(nodes: dict[int, dict]) -> list[tuple | None]:
    """The nodes of a tree in the order of their numbers; None where a number has no node."""
    return [(nodes[i].get("feature"), nodes[i].get("threshold"), float(nodes[i]["value"])) if i in nodes else None for i in range(1, max(nodes) + 1)]


def fit_series(train: DataFrame, depth: int = 3, series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series ``training_days``, the models ``median`` (a constant) and ``own`` (a tree), learned from its rows alone.

    ``train`` has the keys, ``day_of_week``, ``promo``, ``planned_ad_spend_pln`` and ``orders``, which is never NULL. A series
    has one row per day at most, so its rows fit in a task. Missing budgets count as the series' median budget; without any
    budget, the tree is never split on it."""
    keys = list(series_keys)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        budget, y = rows["planned_ad_spend_pln"].to_numpy(np.float64), rows["orders"].to_numpy(np.float64)
        middle = None if np.isnan(budget).all() else float(np.nanmedian(budget))
        days = rows["day_of_week"].to_numpy()[:, None] == np.arange(7)
        x = np.column_stack([np.where(np.isnan(budget), middle or 0.0, budget), days, rows["promo"].to_numpy(np.float64)])
        models = [{"budget_median": m, "tree": [None if node is None else dict(zip(("feature", "threshold", "value"), node)) for node in tree]}
                  for m, tree in ((None, [(None, None, float(np.median(y)))]), (middle, as_array(small_tree(x, y, depth))))]
        return pd.DataFrame({**{k: [rows[k].iloc[0]] for k in keys}, "training_days": [len(rows)], "median": [models[0]], "own": [models[1]]})

    typed = train.select(*keys, F.col("day_of_week").cast("int"), F.col("promo").cast("double"), F.col("planned_ad_spend_pln").cast("double"), F.col("orders").cast("double"))
    names = ", ".join(f"`{k}` {train.schema[k].dataType.simpleString()}" for k in keys)
    return typed.groupBy(*keys).applyInPandas(fit, f"{names}, training_days bigint, median {MODEL}, own {MODEL}")


def forecast_by(model: str, depth: int = 3) -> Column:
    """The forecast of the model in column ``model`` for each row's weekday, promotion and budget."""
    budget = F.coalesce(F.col("planned_ad_spend_pln").cast("double"), F.col(f"{model}.budget_median"))
    x = F.array(budget, *((F.col("day_of_week") == d).cast("double") for d in range(7)), F.col("promo").cast("double"))
    tree = F.col(f"{model}.tree")

    def step(node: Column, _: Column) -> Column:
        at = F.get(tree, node - 1)
        low = F.get(x, at["feature"]) <= at["threshold"]
        return F.when(at["feature"].isNull(), node).when(low, 2 * node).otherwise(2 * node + 1)

    leaf = F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(1), step)
    return F.get(tree, leaf - 1)["value"]
