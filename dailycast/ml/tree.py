"""Exact greedy regression trees (squared error), trained level by level on Spark, any number of them at once.

Each level sums up the training rows, for all trees together, and shuffles little whatever their number:

1. Route every row to its current node in each tree with a CASE expression built from the
   splits chosen so far (no join, no lineage growth across levels).
2. Sum the targets per (tree, node). A feature that is 0 or 1 everywhere needs only the sums of its ones. The
   values of the others are cut into ranges, and each range is summed up.
3. These sums score every threshold between two ranges, and bound the score of those within a range: ``m`` of its
   ``n`` rows cannot sum up to more than their mean allows plus what the range's deviation allows.
4. Only ranges whose bound reaches the best score so far can hold a better threshold. Their rows are summed per value,
   and running sums score each threshold within. A threshold is the midpoint between consecutive distinct values
   *within the node*.
5. The best split of a node has the highest ``sum_left²/n_left + sum_right²/n_right``, ties to the lower feature index
   and then the lower threshold. A node splits only if that beats ``sum²/n``.
   The chosen split carries both children's counts and sums.

The sums of the ranges and the chosen splits reach the Spark driver, never values. A fitted
model is a nested CASE expression, so scoring is a projection inside
whole-stage code generation.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import Bucketizer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailycast.ml.features import FEATURE_COLUMNS
from dailycast.operators.ordered import value_cuts

#: Ranges that the values of a feature are cut into.
RANGES = 256
#: Share of a score by which rounding may lower a range's bound.
ROUNDING = 1e-9


class _TreeParams(Params):
    featuresCols = Param(Params._dummy(), "featuresCols", "feature columns in index order, JSON list",
                         typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "target column", typeConverter=TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column", typeConverter=TypeConverters.toString)
    maxDepth = Param(Params._dummy(), "maxDepth", "maximum depth; the root is depth 0", typeConverter=TypeConverters.toInt)

    def getFeatures(self) -> list[str]:
        return list(json.loads(self.getOrDefault(self.featuresCols)))

    def _defaults(self) -> None:
        self._setDefault(featuresCols=json.dumps(list(FEATURE_COLUMNS)), labelCol="orders",
                         predictionCol="forecast", maxDepth=3)


def route(nodes: dict[int, dict], features: list[str], node: int = 1) -> Column:
    """Expression giving the id of the deepest known node each row reaches."""
    spec = nodes.get(node)
    if spec is None or "feature" not in spec:
        return F.lit(node)
    col = F.col(features[spec["feature"]]).cast("double")
    return F.when(col <= F.lit(spec["threshold"]), route(nodes, features, 2 * node)).otherwise(
        route(nodes, features, 2 * node + 1))


def predict_expr(nodes: dict[int, dict], features: list[str], node: int = 1) -> Column:
    """Expression giving the leaf value each row reaches."""
    spec = nodes[node]
    if "feature" not in spec:
        return F.lit(float(spec["value"]))
    col = F.col(features[spec["feature"]]).cast("double")
    return F.when(col <= F.lit(spec["threshold"]), predict_expr(nodes, features, 2 * node)).otherwise(
        predict_expr(nodes, features, 2 * node + 1))


@dataclass(frozen=True)
class Growth:
    """What one tree is grown from: its feature columns, and the boolean column that marks its training rows (None: all)."""

    features: tuple[str, ...]
    rows: str | None = None


def _per_node(train: DataFrame, trees: list[Growth], grown: list[dict[int, dict]], frontiers: list[list[int]], flags: set[str]) -> DataFrame:
    """Each row once per open node that it reaches and feature ``f`` of that tree, with its value ``v`` and the ``range`` of it.

    Features in ``flags`` are left out; a tree that has no others gets ``f`` = -1."""
    entries, open_nodes = [], F.lit(False)
    for t, (tree, nodes, frontier) in enumerate(zip(trees, grown, frontiers)):
        if not frontier:
            continue
        node = route(nodes, list(tree.features))
        valued = [(F.lit(i), F.col(f"range_{c}"), F.col(c)) for i, c in enumerate(tree.features) if c not in flags]
        values = [F.struct(f.alias("f"), r.alias("range"), v.alias("v")) for f, r, v in valued or [(F.lit(-1), F.lit(0), F.lit(0.0))]]
        entries.append(F.struct(F.lit(t).alias("tree"), (node if tree.rows is None else F.when(F.col(tree.rows), node)).alias("node"), F.array(*values).alias("fv")))
        open_nodes |= (F.col("tree") == t) & F.col("node").isin(frontier)
    routed = train.select("y", *sorted(flags), F.inline(F.array(*entries))).filter(open_nodes)
    return routed.select("y", *sorted(flags), "tree", "node", F.inline("fv"))


def _score(n_left, s_left, n_right, s_right):
    return s_left * s_left / n_left + s_right * s_right / n_right


def _split(f: int, threshold: float, n_left: int, s_left: float, n: int, s: float) -> dict:
    n_right, s_right = n - n_left, s - s_left
    return {"f": f, "threshold": threshold, "score": _score(n_left, s_left, n_right, s_right),
            "n_left": n_left, "s_left": s_left, "n_right": n_right, "s_right": s_right}


def _rank(split: dict) -> tuple:
    return split["score"], -split["f"], -split["threshold"]


def _bound(part: dict, n_before: int, s_before: float, n: int, s: float) -> float:
    """No threshold within this range of values scores higher.

    The score is convex in the count and sum on the left, so its largest value over all that they can be lies at a corner."""
    if n_before == 0 or n_before + part["n"] == n:
        return math.inf
    spread = math.sqrt(max(0.0, part["n"] * part["squares"] - part["s"] ** 2)) / 2
    ends = ((n_before, s_before), (n_before + part["n"], s_before + part["s"]))
    return max(_score(k, left + d, n - k, s - left - d) for k, left in ends for d in (-spread, spread)) * (1 + ROUNDING)


def best_splits(train: DataFrame, trees: list[Growth], grown: list[dict[int, dict]], frontiers: list[list[int]],
                flags: set[str]) -> dict[tuple[int, int], dict]:
    """For a level: per (tree, frontier node) its (n, s) and the best split with both children's (n, s).

    Nodes without any candidate threshold (every feature constant) get no split. ``train`` has the target as ``y``, and a
    column ``range_<feature>``, which numbers the ranges of its values, for each feature that isn't in ``flags``."""
    rows = _per_node(train, trees, grown, frontiers, flags)
    ones = [f for i, c in enumerate(sorted(flags)) for f in (F.sum(c).alias(f"n{i}"), F.sum(F.col(c) * F.col("y")).alias(f"s{i}"))]
    summed = rows.groupBy("tree", "node", "f", "range").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("squares"), F.min("v").alias("low"), F.max("v").alias("high"), *ones)
    parts = defaultdict(lambda: defaultdict(list))
    for r in summed.collect():
        parts[r["tree"], r["node"]][r["f"]].append(r.asDict())
    found, unsure = {}, []
    for (t, node), by_feature in parts.items():
        any_feature = next(iter(by_feature.values()))
        n, s = (math.fsum(p[k] for p in any_feature) for k in ("n", "s"))
        splits, within = [], []
        for i, c in enumerate(sorted(flags & set(trees[t].features))):
            i = sorted(flags).index(c)
            n_ones, s_ones = (math.fsum(p[f"{k}{i}"] for p in any_feature) for k in ("n", "s"))
            if 0 < n_ones < n:
                splits.append(_split(trees[t].features.index(c), 0.5, int(n - n_ones), s - s_ones, int(n), s))
        for f, ranges in by_feature.items():
            n_before, s_before, last = 0, 0.0, None
            for part in sorted(ranges, key=lambda p: p["range"]):
                if last is not None:
                    splits.append(_split(f, (last + part["low"]) / 2, n_before, s_before, int(n), s))
                if part["low"] < part["high"]:
                    within.append((_bound(part, n_before, s_before, int(n), s), (t, node, f, part["range"], n_before, s_before, int(n), s)))
                n_before, s_before, last = n_before + part["n"], s_before + part["s"], part["high"]
        best = max(splits, key=_rank, default=None)
        found[t, node] = {"n": int(n), "s": s, "best": best}
        unsure += [place for bound, place in within if best is None or bound >= best["score"]]
    for r in _best_within(rows, unsure) if unsure else ():
        node = found[r["tree"], r["node"]]
        node["best"] = max(filter(None, (node["best"], r["b"].asDict())), key=_rank)
    return found


def _best_within(rows: DataFrame, places: list[tuple]) -> list:
    """The best split per (tree, node) at a threshold within the given ranges of values."""
    schema = "part int, tree int, node int, f int, range int, n_before bigint, s_before double, n_all bigint, s_all double"
    parts = F.broadcast(rows.sparkSession.createDataFrame([(i, *place) for i, place in enumerate(places)], schema))
    keys = ["tree", "node", "f", "range"]
    per_value = rows.join(parts.select("part", *keys), keys).groupBy("part", "v").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"))
    upto = Window.partitionBy("part").orderBy("v")
    sums = per_value.select("part", "v", F.lead("v").over(upto).alias("next"), F.sum("n").over(upto).alias("n"), F.sum("s").over(upto).alias("s"))
    n_left, s_left = F.col("n_before") + F.col("n"), F.col("s_before") + F.col("s")
    sides = sums.filter("next IS NOT NULL").join(parts, "part").select(
        "tree", "node", "f", ((F.col("v") + F.col("next")) / 2).alias("threshold"), n_left.alias("n_left"), s_left.alias("s_left"),
        (F.col("n_all") - n_left).alias("n_right"), (F.col("s_all") - s_left).alias("s_right"))
    scored = sides.withColumn("score", _score(*map(F.col, ("n_left", "s_left", "n_right", "s_right"))))
    split = F.struct("f", "threshold", "score", "n_left", "s_left", "n_right", "s_right")
    return scored.groupBy("tree", "node").agg(F.max_by(split, F.struct("score", -F.col("f"), -F.col("threshold"))).alias("b")).collect()


def grow_trees(train: DataFrame, trees: list[Growth], label: str, max_depth: int) -> list[dict[int, dict]]:
    """Grow all trees, level by level; each is ``{node_id: {"value", "n"[, "feature", "threshold"]}}`` with heap numbering.

    A node's count and target sum come from its parent's chosen split. A tree without training rows has no nodes."""
    columns = sorted({c for tree in trees for c in tree.features})
    marks = sorted({tree.rows for tree in trees if tree.rows is not None})
    train = train.select(F.col(label).cast("double").alias("y"), *(F.col(c).cast("double").alias(c) for c in columns), *marks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        own = [F.col("y") if tree.rows is None else F.when(F.col(tree.rows), F.col("y")) for tree in trees]
        root = train.agg(*[f(v).alias(f"{k}{t}") for t, v in enumerate(own) for k, f in (("n", F.count), ("s", F.sum))],
                         *(F.every(F.coalesce(F.col(c).isin(0.0, 1.0), F.lit(False))).alias(f"flag{i}") for i, c in enumerate(columns))).first()
        flags = {c for i, c in enumerate(columns) if root[f"flag{i}"]}
        grown = [{1: {"value": root[f"s{t}"] / root[f"n{t}"], "n": int(root[f"n{t}"])}} if root[f"n{t}"] else {} for t in range(len(trees))]
        frontiers = [list(nodes) for nodes in grown]
        ranged = _with_ranges(train, [c for c in columns if c not in flags]) if any(frontiers) else train
        for _depth in range(max_depth):
            if not any(frontiers):
                break
            found = best_splits(ranged, trees, grown, frontiers, flags)
            frontiers = [_split_nodes(nodes, frontier, {node: found.get((t, node)) for node in frontier})
                         for t, (nodes, frontier) in enumerate(zip(grown, frontiers))]
    finally:
        train.unpersist()
    return grown


def _with_ranges(train: DataFrame, columns: list[str]) -> DataFrame:
    """``train`` with ``range_<column>``, the number of the range that each value falls in."""
    if not columns:
        return train
    cuts = value_cuts(train, columns, RANGES)
    splits = [[-math.inf, *(filter(math.isfinite, cuts[c] or [0.0])), math.inf] for c in columns]
    ranges = [f"range_{c}" for c in columns]
    placed = Bucketizer(splitsArray=splits, inputCols=columns, outputCols=ranges, handleInvalid="keep").transform(train)
    return placed.withColumns({r: F.col(r).cast("int") for r in ranges})


def _split_nodes(nodes: dict[int, dict], frontier: list[int], found: dict[int, dict | None]) -> list[int]:
    """Add the chosen splits of a level to the tree; returns the new nodes."""
    added = []
    for node in frontier:
        info = found[node]
        pick = None if info is None else info["best"]
        if pick is None or not pick["score"] > info["s"] * info["s"] / info["n"]:
            continue
        nodes[node].update({"feature": int(pick["f"]), "threshold": float(pick["threshold"])})
        for child, side in ((2 * node, "left"), (2 * node + 1, "right")):
            n = int(pick[f"n_{side}"])
            nodes[child] = {"value": float(pick[f"s_{side}"]) / n, "n": n}
            added.append(child)
    return added


def grow_tree(train: DataFrame, features: list[str], label: str, max_depth: int) -> dict[int, dict]:
    """One tree over all rows, as ``grow_trees`` grows it."""
    return grow_trees(train, [Growth(tuple(features))], label, max_depth)[0]


def truncate(nodes: dict[int, dict], depth: int) -> dict[int, dict]:
    """The same tree cut at ``depth``: greedy growth makes its first levels identical to a shallower fit."""
    out = {}
    for node, spec in nodes.items():
        level = node.bit_length() - 1
        if level < depth:
            out[node] = dict(spec)
        elif level == depth:
            out[node] = {k: v for k, v in spec.items() if k in ("value", "n")}
    return out


class ExactTreeModel(Model, _TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    tree = Param(Params._dummy(), "tree", "fitted nodes as JSON", typeConverter=TypeConverters.toString)

    def __init__(self, featuresCols: str | None = None, labelCol: str = "orders", predictionCol: str = "forecast",
                 maxDepth: int = 3, tree: str = "{}"):
        super().__init__()
        self._defaults()
        self._setDefault(tree="{}")
        kw = dict(labelCol=labelCol, predictionCol=predictionCol, maxDepth=maxDepth, tree=tree)
        if featuresCols is not None:
            kw["featuresCols"] = featuresCols
        self._set(**kw)

    def nodes(self) -> dict[int, dict]:
        return {int(k): v for k, v in json.loads(self.getOrDefault(self.tree)).items()}

    def truncated(self, depth: int) -> "ExactTreeModel":
        """This tree cut at ``depth`` (exactly the tree a fit with ``maxDepth=depth`` grows)."""
        return ExactTreeModel(
            featuresCols=self.getOrDefault(self.featuresCols),
            labelCol=self.getOrDefault(self.labelCol),
            predictionCol=self.getOrDefault(self.predictionCol),
            maxDepth=depth,
            tree=json.dumps({str(k): v for k, v in sorted(truncate(self.nodes(), depth).items())}),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        expr = predict_expr(self.nodes(), self.getFeatures())
        return dataset.withColumn(self.getOrDefault(self.predictionCol), expr)


class ExactTreeRegressor(Estimator, _TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Squared-error regression tree with exhaustive, node-local thresholds."""

    def __init__(self, featuresCols: list[str] | None = None, labelCol: str = "orders",
                 predictionCol: str = "forecast", maxDepth: int = 3):
        super().__init__()
        self._defaults()
        kw = dict(labelCol=labelCol, predictionCol=predictionCol, maxDepth=maxDepth)
        if featuresCols is not None:
            kw["featuresCols"] = json.dumps(list(featuresCols))
        self._set(**kw)

    def _fit(self, dataset: DataFrame) -> ExactTreeModel:
        features = self.getFeatures()
        label = self.getOrDefault(self.labelCol)
        train = dataset.select(*features, label).filter(F.col(label).isNotNull())
        nodes = grow_tree(train, features, label, self.getOrDefault(self.maxDepth))
        return ExactTreeModel(
            featuresCols=json.dumps(features),
            labelCol=label,
            predictionCol=self.getOrDefault(self.predictionCol),
            maxDepth=self.getOrDefault(self.maxDepth),
            tree=json.dumps({str(k): v for k, v in sorted(nodes.items())}),
        )
