import math
import random

from rentsignal.operators import ctree as CT
from rentsignal.operators.metrics import chi2_sf


def _rows(n=360, seed=5):
    """Made-up rows: class depends on a and b, c is noise; a has nulls; few distinct values."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a = rng.randrange(12)
        b = rng.randrange(8)
        c = rng.randrange(20)
        y = 0 if a < 4 else (1 if b < 3 else 2)
        if rng.random() < 0.15:
            y = rng.randrange(3)
        rows.append((i, None if i % 23 == 0 else float(a), float(b), float(c), y))
    return rows


def _brute(rows, m, k, alpha=0.05, min_split=20, min_bucket=7):
    """Direct recursive statement of the same tree, on Python lists."""
    counts = [sum(1 for r in rows if r[-1] == c) for c in range(k)]
    if len(rows) < min_split or max(counts) == len(rows):
        return ("leaf", counts.index(max(counts)))
    best = None
    for f in range(m):
        present = [r for r in rows if r[f] is not None]
        n = len(present)
        if n < 2:
            continue
        mean = sum(r[f] for r in present) / n
        sst = sum((r[f] - mean) ** 2 for r in present)
        if sst <= 0:
            continue
        ssb = 0.0
        for c in range(k):
            xs = [r[f] for r in present if r[-1] == c]
            if xs:
                ssb += len(xs) * (sum(xs) / len(xs) - mean) ** 2
        stat = (n - 1) * ssb / sst
        p = min(1.0, chi2_sf(stat, k - 1) * m) if stat > 0 else 1.0
        if best is None or p < best[1] or (p == best[1] and stat > best[2]):
            best = (f, p, stat)
    if best is None or best[1] >= alpha:
        return ("leaf", counts.index(max(counts)))
    f = best[0]
    present = [r for r in rows if r[f] is not None]
    values = sorted({r[f] for r in present})
    cut = None
    for v in values[1:]:
        left = [r for r in present if r[f] < v]
        right = [r for r in present if r[f] >= v]
        if len(left) < min_bucket or len(right) < min_bucket:
            continue
        stat = CT.table_chi2([sum(1 for r in left if r[-1] == c) for c in range(k)],
                             [sum(1 for r in right if r[-1] == c) for c in range(k)])
        if cut is None or stat > cut[0]:
            cut = (stat, v, len(left) >= len(right))
    if cut is None:
        return ("leaf", counts.index(max(counts)))
    _, v, miss_left = cut
    left = [r for r in rows if (r[f] is None and miss_left) or (r[f] is not None and r[f] < v)]
    right = [r for r in rows if r not in left]
    return ("split", f, v, miss_left, _brute(left, m, k, alpha, min_split, min_bucket),
            _brute(right, m, k, alpha, min_split, min_bucket))


def _as_tuple(node: CT.CNode):
    if node.is_leaf:
        return ("leaf", node.prediction)
    return ("split", node.feature, node.threshold, node.missing_left, _as_tuple(node.left), _as_tuple(node.right))


def test_conditional_tree_matches_direct_statement(spark):
    rows = _rows()
    df = spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4]) for r in rows],
                               "id long, a double, b double, c double, y int")
    tree = CT.fit(df, ["a", "b", "c"], "y", 3)
    want = _brute([(r[1], r[2], r[3], r[4]) for r in rows], 3, 3)
    assert _as_tuple(tree.root) == want
    assert want[0] == "split" and want[1] == 0  # a is the strongest feature

    pred = df.select("y", CT.predict_expression(tree).alias("p")).collect()

    def walk(node, r):
        if node[0] == "leaf":
            return node[1]
        _, f, v, miss_left, left, right = node
        x = r[f]
        go_left = miss_left if x is None else x < v
        return walk(left if go_left else right, r)

    expected = [walk(want, (r[1], r[2], r[3])) for r in rows]
    assert [p.p for p in pred] == expected


def test_conditional_tree_stops_without_signal(spark):
    rng = random.Random(9)
    rows = [(float(rng.randrange(10)), float(rng.randrange(10)), rng.randrange(3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, y int")
    tree = CT.fit(df, ["a", "b"], "y", 3)
    want = _brute([(r[0], r[1], r[2]) for r in rows], 2, 3)
    assert _as_tuple(tree.root) == want


def test_association_statistic_equals_definition():
    xs = [1.0, 2.0, 2.5, 4.0, 7.0, 3.0]
    ys = [0, 0, 1, 1, 2, 2]
    n = len(xs)
    mean = sum(xs) / n
    sst = sum((x - mean) ** 2 for x in xs)
    ssb = sum(sum(1 for y in ys if y == c) * (sum(x for x, y in zip(xs, ys) if y == c) / 2 - mean) ** 2
              for c in range(3))
    cn = [2.0, 2.0, 2.0]
    cs = [sum(x for x, y in zip(xs, ys) if y == c) for c in range(3)]
    got = CT.association_statistic(n, cn, cs, sum(x * x for x in xs))
    assert math.isclose(got, (n - 1) * ssb / sst, rel_tol=1e-12)


def test_join_routing_equals_literal_routing(spark):
    rows = _rows()
    df = spark.createDataFrame([(r[1], r[2], r[3], r[4]) for r in rows], "a double, b double, c double, y int")
    literal = _as_tuple(CT.fit(df, ["a", "b", "c"], "y", 3).root)
    broadcast = _as_tuple(CT.fit(df, ["a", "b", "c"], "y", 3, CT.CTreeParams(literal_nodes=0)).root)
    shuffled = _as_tuple(CT.fit(df, ["a", "b", "c"], "y", 3,
                                CT.CTreeParams(literal_nodes=0, broadcast_nodes=0)).root)
    assert literal == broadcast == shuffled


def test_depth_limit_stops_growth(spark):
    rows = _rows()
    df = spark.createDataFrame([(r[1], r[2], r[3], r[4]) for r in rows], "a double, b double, c double, y int")
    stump = CT.fit(df, ["a", "b", "c"], "y", 3, CT.CTreeParams(max_depth=1)).root
    assert not stump.is_leaf and stump.left.is_leaf and stump.right.is_leaf
    assert CT.node_count(CT.CTree(["a", "b", "c"], stump)) == (1, 2)
