"""Conditional inference tree: splits only where a feature is significantly associated with the class.

At each node every numeric feature is tested against the class with the
statistic ``(n - 1) * SSB / SST`` (between-class over total sum of squares of the
feature, on the node's rows where the feature is present), referred to a
chi-squared distribution with ``k - 1`` degrees of freedom. P-values are
Bonferroni-adjusted over the features; the node splits on the most significant
feature when its adjusted p-value is below ``alpha`` and is a leaf otherwise.
The cut point of the chosen feature maximises the chi-squared statistic of the
two-way table of side against class, among the feature's quantile cut points,
with at least ``min_bucket`` rows on each side. Rows with the feature missing
follow the larger side.

The tree grows one level per two Spark aggregations, each with map-side
partial aggregation, so neither depends on the size of any node:

1. per (node, class): row count and count, sum and sum of squares of every
   feature (values centred on the feature's median to keep sums well
   conditioned) -- the association tests;
2. per (node, bin, class): row counts of each node's chosen feature -- the cut
   point.

Node ids are dense per level, so routing rows to the next level is a projection
over small array literals (node -> feature, cut, child ids); a level wider than
``literal_nodes`` joins a node table instead, broadcast only while it has at
most ``broadcast_nodes`` rows. The driver holds only the node table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .metrics import chi2_sf


@dataclass
class CNode:
    counts: list[float]
    feature: int | None = None
    threshold: float | None = None  # rows with value < threshold go left
    missing_left: bool = True
    p_value: float | None = None
    left: "CNode | None" = None
    right: "CNode | None" = None
    depth: int = 0

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    @property
    def prediction(self) -> int:
        best = max(self.counts)
        return self.counts.index(best)


@dataclass
class CTreeParams:
    alpha: float = 0.05
    min_split: int = 20
    min_bucket: int = 7
    bins: int = 256
    checkpoint_every: int = 4
    max_depth: int | None = None  # no limit, as the test alone decides; set one for very large data
    literal_nodes: int = 2048     # wider levels look up node routes by a join instead of array literals
    broadcast_nodes: int = 1_000_000  # node tables up to this many rows are broadcast to the join


@dataclass
class CTree:
    features: list[str]
    root: CNode
    levels: int = 0


def association_statistic(n: float, class_n: list[float], class_s: list[float], sq: float) -> float:
    """``(n - 1) * SSB / SST`` from per-class counts and sums and the total sum of squares."""
    if n < 2:
        return 0.0
    total = sum(class_s)
    sst = sq - total * total / n
    if sst <= 1e-12 * max(sq, 1e-300):
        return 0.0
    ssb = sum(s * s / c for c, s in zip(class_n, class_s) if c > 0) - total * total / n
    return max((n - 1) * ssb / sst, 0.0)


def table_chi2(left: list[float], right: list[float]) -> float:
    """Pearson chi-squared statistic of the 2 x k table (side, class)."""
    nl, nr = sum(left), sum(right)
    n = nl + nr
    stat = 0.0
    for a, b in zip(left, right):
        col = a + b
        if col <= 0:
            continue
        for obs, side in ((a, nl), (b, nr)):
            exp = side * col / n
            if exp > 0:
                stat += (obs - exp) ** 2 / exp
    return stat


def _cut_points(df: DataFrame, names: list[str], bins: int) -> tuple[list[list[float]], list[float]]:
    probs = [i / bins for i in range(1, bins)]
    qs = df.approxQuantile(names, [0.5] + probs, 1.0 / (bins * 10))
    centres, splits = [], []
    for q in qs:
        vals = [float(v) for v in q if v is not None and not math.isnan(v)]
        centres.append(vals[0] if vals else 0.0)
        cuts = sorted(set(vals[1:]))
        splits.append([-math.inf] + cuts + [math.inf])
    return splits, centres


def _with_node_columns(data: DataFrame, values: dict[str, list], params: CTreeParams) -> DataFrame:
    """Add per-node values (lists indexed by the dense node id) as columns of every row."""
    n = len(next(iter(values.values())))
    if n <= params.literal_nodes:
        return data.select("*", *[F.element_at(F.array(*[F.lit(v) for v in vals]), F.col("node") + 1).alias(name)
                                  for name, vals in values.items()])
    types = ", ".join(f"{name} {'boolean' if isinstance(vals[0], bool) else 'int'}" for name, vals in values.items())
    table = data.sparkSession.createDataFrame(list(zip(range(n), *values.values())), f"node int, {types}")
    return data.join(F.broadcast(table) if n <= params.broadcast_nodes else table, "node")


def fit(frame: DataFrame, features: list[str], label: str, k: int,
        params: CTreeParams | None = None) -> CTree:
    """Grow the tree on ``frame`` (feature columns and an integer class index in ``label``)."""
    params = params or CTreeParams()
    m = len(features)
    xs = [f"x{i}" for i in range(m)]
    raw = frame.select(F.col(label).cast("int").alias("y"),
                       *[F.col(f).cast("double").alias(x) for f, x in zip(features, xs)])
    raw = raw.select("y", *[F.when(~F.isnan(x), F.col(x)).alias(x) for x in xs])
    splits, centres = _cut_points(raw, xs, params.bins)
    nan_bin = [len(s) - 1 for s in splits]
    # bins are computed on the raw values, the sums on the centred ones
    with_raw = raw.select("y", *xs, *[F.coalesce(F.col(x), F.lit(float("nan"))).alias(f"r{i}")
                                      for i, x in enumerate(xs)])
    bucket = Bucketizer(splitsArray=splits, inputCols=[f"r{i}" for i in range(m)],
                        outputCols=[f"b{i}" for i in range(m)], handleInvalid="keep")
    binned = bucket.transform(with_raw).select(
        "y", *[(F.col(x) - F.lit(c)).alias(x) for x, c in zip(xs, centres)],
        *[F.col(f"b{i}").cast("int").alias(f"b{i}") for i in range(m)])
    data = cut_lineage(binned.withColumn("node", F.lit(0)))

    root = CNode(counts=[0.0] * k)
    level_nodes = [root]
    level = 0
    while level_nodes:
        stats = data.groupBy("node", "y").agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count(x).alias(f"n{i}") for i, x in enumerate(xs)],
            *[F.sum(x).alias(f"s{i}") for i, x in enumerate(xs)],
            *[F.sum(F.col(x) * F.col(x)).alias(f"q{i}") for i, x in enumerate(xs)]).collect()
        per_node: dict[int, dict[int, object]] = {}
        for r in stats:
            per_node.setdefault(r["node"], {})[r["y"]] = r
        chosen: dict[int, tuple[int, float]] = {}
        for nid, node in enumerate(level_nodes):
            by_class = per_node.get(nid, {})
            node.counts = [float(by_class[c]["rows"]) if c in by_class else 0.0 for c in range(k)]
            node.depth = level
            if params.max_depth is not None and level >= params.max_depth:
                continue
            if sum(node.counts) < params.min_split or max(node.counts) == sum(node.counts):
                continue
            best = None
            for i in range(m):
                cn = [float(by_class[c][f"n{i}"]) if c in by_class else 0.0 for c in range(k)]
                cs = [float(by_class[c][f"s{i}"] or 0.0) if c in by_class else 0.0 for c in range(k)]
                sq = sum(float(by_class[c][f"q{i}"] or 0.0) for c in by_class)
                stat = association_statistic(sum(cn), cn, cs, sq)
                p = min(1.0, chi2_sf(stat, k - 1) * m) if stat > 0 else 1.0
                if best is None or p < best[1] or (p == best[1] and stat > best[2]):
                    best = (i, p, stat)
            if best is not None and best[1] < params.alpha:
                chosen[nid] = (best[0], best[1])
        if not chosen:
            break

        feat_of = [chosen[n][0] if n in chosen else -1 for n in range(len(level_nodes))]
        bins_arr = F.array(*[F.col(f"b{i}") for i in range(m)])
        bin_col = F.element_at(bins_arr, F.greatest(F.col("_f"), F.lit(0)) + 1)
        hist = (_with_node_columns(data, {"_f": feat_of}, params).where(F.col("_f") >= 0)
                .groupBy("node", bin_col.alias("bin"), "y").agg(F.count(F.lit(1)).alias("rows")).collect())
        by_node: dict[int, dict[int, list[float]]] = {}
        for r in hist:
            by_node.setdefault(r["node"], {}).setdefault(r["bin"], [0.0] * k)[r["y"]] += float(r["rows"])

        next_nodes: list[CNode] = []
        cut_of = [0] * len(level_nodes)      # rows with bin < cut go left
        left_id = [-1] * len(level_nodes)
        right_id = [-1] * len(level_nodes)
        miss_left = [True] * len(level_nodes)
        for nid, (f, p) in chosen.items():
            table = by_node.get(nid, {})
            missing = table.pop(nan_bin[f], [0.0] * k)
            ordered = sorted(table.items())
            total = [sum(v[c] for _, v in ordered) for c in range(k)]
            left = [0.0] * k
            best = None
            for pos in range(len(ordered) - 1):
                left = [a + b for a, b in zip(left, ordered[pos][1])]
                right = [t - a for t, a in zip(total, left)]
                if sum(left) < params.min_bucket or sum(right) < params.min_bucket:
                    continue
                stat = table_chi2(left, right)
                if best is None or stat > best[0]:
                    best = (stat, ordered[pos + 1][0], sum(left), sum(right))
            if best is None:
                continue
            node = level_nodes[nid]
            node.feature, node.p_value = f, p
            node.threshold = splits[f][best[1]]
            node.missing_left = best[2] >= best[3]
            node.left, node.right = CNode(counts=[0.0] * k), CNode(counts=[0.0] * k)
            cut_of[nid], miss_left[nid] = best[1], node.missing_left
            left_id[nid] = len(next_nodes)
            right_id[nid] = len(next_nodes) + 1
            next_nodes += [node.left, node.right]
        if not next_nodes:
            break

        routes = _with_node_columns(data, {"_f": feat_of, "_nb": [nan_bin[max(f, 0)] for f in feat_of],
                                           "_ml": miss_left, "_cut": cut_of, "_l": left_id, "_r": right_id}, params)
        goes_left = F.when(bin_col == F.col("_nb"), F.col("_ml")).otherwise(bin_col < F.col("_cut"))
        routed = routes.withColumn("node", F.when(goes_left, F.col("_l")).otherwise(F.col("_r"))) \
            .drop("_f", "_nb", "_ml", "_cut", "_l", "_r")
        routed = routed.where(F.col("node") >= 0)
        level += 1
        data = cut_lineage(routed) if level % params.checkpoint_every == 0 else routed.persist()
        level_nodes = next_nodes
    return CTree(features=list(features), root=root, levels=level)


def predict_expression(tree: CTree, shares: bool = False) -> F.Column:
    """The tree as a nested CASE expression giving the class index of each row, or its leaf's class shares."""
    def build(node: CNode) -> F.Column:
        if node.is_leaf:
            return F.array(*[F.lit(c / sum(node.counts)) for c in node.counts]) if shares else F.lit(node.prediction)
        x = F.col(tree.features[node.feature]).cast("double")
        missing = x.isNull() | F.isnan(x)
        left, right = build(node.left), build(node.right)
        return F.when(missing, left if node.missing_left else right) \
            .when(x < F.lit(node.threshold), left).otherwise(right)
    return build(tree.root)


def node_count(tree: CTree) -> tuple[int, int]:
    """(internal nodes, leaves)."""
    def walk(node):
        if node.is_leaf:
            return 0, 1
        a, b = walk(node.left)
        c, d = walk(node.right)
        return a + c + 1, b + d
    return walk(tree.root)
