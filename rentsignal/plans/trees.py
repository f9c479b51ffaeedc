"""Tree and forest queries: hold-out reports, pruning table, error curve, importances."""

from __future__ import annotations

import math
import statistics
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rows import CLASSES, CLASSES_ALPHA, DEFAULT_SEED
from ..operators import logit as L
from ..operators import metrics as M
from ..operators import ctree as CT
from ..operators import forests as FR
from ..operators import trees as TR
from ..operators.sampling import stratified_folds, stratified_split
from ..session import cut_lineage
from .context import Context
from .modeling import TIME_LEVELS, amenity_names, feature_frame

FOREST_TREES = 150
CART_CP = 0.001

# the tuning grid: forest sizes and features tried per split; repeats of stratified k-fold
GRID_TREES = (150, 600)
GRID_FEATURES = (2, 4, 6, 8)
GRID_REPEATS = 3
GRID_FOLDS = 5


def _time_index() -> F.Column:
    return (F.array_position(F.array(*[F.lit(t) for t in TIME_LEVELS]), F.col("time_ofday")) - 1).cast("double")


def _index_label(df: DataFrame, classes) -> DataFrame:
    return L.with_label(df, "interest_level", classes)


class ForestRun:
    """The 150-tree forest on baseline features plus description word counts."""

    def __init__(self, spark: SparkSession, data_dir: str, trees: int = FOREST_TREES, seed: int = DEFAULT_SEED):
        self.ctx = Context(spark, data_dir)
        self.trees = trees
        self.seed = seed

    @cached_property
    def features(self) -> list[str]:
        return ["bedrooms", "bathrooms", "price", "created_month", "created_hour", "weekend", "time_ofday",
                "clean_wordcount", "numPh", "numFeat", "distance_city",
                *amenity_names(self.ctx.amenity_words), "plain_wordcount"]

    @cached_property
    def data(self) -> DataFrame:
        frame = feature_frame(self.ctx, self.ctx.listings, extended=False)
        words = self.ctx.descriptions.select("listing_id", F.col("plain_wordcount").cast("double"))
        frame = frame.join(words, "listing_id").withColumn("time_ofday", _time_index())
        return cut_lineage(stratified_split(frame))

    @cached_property
    def train(self) -> FR.Packed:
        return FR.pack(self.data.where("is_train"), self.features, CLASSES_ALPHA)

    @cached_property
    def model(self) -> FR.Forests:
        tried = math.ceil(math.sqrt(len(self.features)))
        return FR.fit_forests(self.train, [FR.Fit(self.trees, tried, self.seed)])

    def holdout(self) -> DataFrame:
        return self.data.where(~F.col("is_train"))

    def votes(self) -> DataFrame:
        """(id, label, votes) of the hold-out rows, one vote a tree."""
        return FR.tree_votes(self.model, FR.pack(self.holdout(), self.features, CLASSES_ALPHA, cuts=self.train.cuts, block_rows=FR.SCORED_ROWS))


def _class_name(index: F.Column, classes) -> F.Column:
    return F.array(*[F.lit(c) for c in classes])[index]


def train_eval_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    voted = ForestRun(spark, data_dir).votes()
    pred = voted.select(_class_name(F.col("label"), CLASSES_ALPHA).alias("interest_level"),
                        _class_name(TR.majority(F.col("votes"), 3), CLASSES_ALPHA).alias("predicted"))
    return M.confusion_report(cut_lineage(pred), "predicted", "interest_level", CLASSES_ALPHA)


def forest_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ForestRun(spark, data_dir)
    parts = TR.error_curve(run.votes(), "label", len(CLASSES_ALPHA), run.trees)
    by_cls = {c: F.max(F.when(F.col("cls") == i, F.col("errors") / F.col("rows")))
              for i, c in enumerate(CLASSES_ALPHA)}
    return parts.groupBy("trees").agg(
        (F.sum("errors") / F.sum("rows")).alias("error_all"),
        by_cls["low"].alias("error_low"), by_cls["medium"].alias("error_medium"),
        by_cls["high"].alias("error_high"))


def forest_impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    shares = FR.impurity_importance(ForestRun(spark, data_dir).model).collect()
    rows = sorted(((r.feature, r.importance) for r in shares), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def forest_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy lost when a feature's values are permuted among the hold-out rows.

    In a seeded random order, every row takes the values of the next one: one shuffle serves all features,
    and one pass scores each row with each feature replaced in turn.
    """
    run = ForestRun(spark, data_dir)
    lent = [f"lent_{f}" for f in run.features]
    rows = TR.with_lender(run.holdout(), "listing_id", dict(zip(run.features, lent)), run.seed)
    packed = FR.pack(rows, [*run.features, *lent], CLASSES_ALPHA, cuts=run.train.cuts * 2, block_rows=FR.SCORED_ROWS)
    found = {r["feature"]: r["correct"] / r["rows"] for r in FR.permuted_accuracy(run.model, packed).collect()}
    return spark.createDataFrame([(f, found[-1], found[i], found[-1] - found[i]) for i, f in enumerate(run.features)],
                                 "feature string, base_accuracy double, permuted_accuracy double, drop double")


# ------------------------------------------------------------------ CART

class CartRun:
    """Gini tree with complexity pruning on the extended features."""

    def __init__(self, spark: SparkSession, data_dir: str, cp: float = CART_CP):
        self.ctx = Context(spark, data_dir)
        self.cp = cp

    @cached_property
    def features(self) -> list[str]:
        cols = [c for c in self.ctx.extended.columns if c not in ("listing_id", "interest_level", "amenities")]
        return cols + amenity_names(self.ctx.amenity_words)

    @cached_property
    def data(self) -> DataFrame:
        ext = self.ctx.extended
        words = self.ctx.amenity_words
        cols = [F.col(c).cast("double").alias(c) for c in ext.columns
                if c not in ("listing_id", "interest_level", "amenities", "time_ofday")]
        frame = ext.select("listing_id", "interest_level", *cols, _time_index().alias("time_ofday"),
                           *[F.col("amenities")[w].cast("double").alias(a)
                             for w, a in zip(words, amenity_names(words))])
        split = stratified_split(_index_label(frame, CLASSES))
        return cut_lineage(L.assemble(split, self.features))

    @property
    def min_split(self) -> int:
        return len(self.features) - 1

    def fit(self, df: DataFrame):
        return TR.read_tree(TR.fit_tree(df, min_split=self.min_split), self.min_split)

    @cached_property
    def tree(self):
        return self.fit(self.data.where("is_train"))


def train_eval_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    run = CartRun(spark, data_dir)
    pruned = TR.prune_at(run.tree, run.cp)
    names = F.array(*[F.lit(c) for c in CLASSES])
    pred = run.data.where(~F.col("is_train")).select(
        "interest_level", names[TR.tree_expression(run.tree, run.features, pruned)].alias("predicted"))
    return M.confusion_report(pred, "predicted", "interest_level", CLASSES)


def cart_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned tree's leaves as SQL conditions on the extended features, with their training rows by class."""
    run = CartRun(spark, data_dir)
    words = dict(zip(amenity_names(run.ctx.amenity_words), run.ctx.amenity_words))

    def condition(feature: int, threshold: float, low: bool) -> str:
        name = run.features[feature]
        if name == "time_ofday":  # the tree splits the levels' numbers; a missing one counts as the first
            chosen = [lv for i, lv in enumerate(TIME_LEVELS) if (i <= threshold) == low]
            return f"coalesce(time_ofday, '{TIME_LEVELS[0]}') in ({', '.join(repr(lv) for lv in chosen)})"
        return f"coalesce(`{words.get(name, name)}`, 0) {'<=' if low else '>'} {threshold!r}D"

    leaves = TR.leaf_rules(run.tree, condition, TR.prune_at(run.tree, run.cp))
    rows = [(i, rule, int(sum(n)), *[int(n[CLASSES.index(c)]) for c in ("high", "medium", "low")], CLASSES[best])
            for i, (rule, best, n) in enumerate(leaves, 1)]
    return spark.createDataFrame(rows, "leaf int, rule string, rows bigint, high bigint, medium bigint, low bigint, predicted string")


def cart_complexity_table(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Pruning table with ten-fold cross-validated error on the training rows."""
    run = CartRun(spark, data_dir)
    table = TR.complexity_table(run.tree, run.cp)
    train = cut_lineage(stratified_folds(run.data.where("is_train").drop("features"), k=folds))
    train = L.assemble(train, run.features)
    root_err = run.tree.errors or 1.0
    cps = [r[0] for r in table]
    # each row is evaluated at the geometric mean of its cp and the next larger one
    probes = [math.sqrt(cps[i] * cps[i - 1]) if i > 0 and cps[i] > 0 else (cps[i] if i > 0 else float("inf"))
              for i in range(len(cps))]
    errors = [0.0] * len(table)
    sq = [0.0] * len(table)
    for f in range(1, folds + 1):
        tree = run.fit(train.where(F.col("fold") != f))
        steps = TR.pruning_sequence(tree)
        exprs = []
        for i, p in enumerate(probes):
            pr = TR.prune_at(tree, p, steps) if p != float("inf") else frozenset({tree.nid})
            wrong = (TR.tree_expression(tree, run.features, pr) != F.col("label").cast("int")).cast("double")
            exprs.append(F.sum(wrong).alias(f"e{i}"))
        r = train.where(F.col("fold") == f).agg(*exprs).first()
        for i in range(len(table)):
            errors[i] += float(r[f"e{i}"] or 0.0)
    n = train.count()
    rows = []
    for i, (cp, nsplit, rel, _) in enumerate(table):
        p = errors[i] / n if n else 0.0
        rows.append((float(cp), int(nsplit), float(rel), errors[i] / root_err,
                     math.sqrt(n * p * (1 - p)) / root_err))
    return spark.createDataFrame(rows, "cp double, nsplit int, rel_error double, xerror double, xstd double")


# ------------------------------------------------------------------ conditional inference tree

def train_eval_conditional_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significance-tested tree on the extended features, reported on the hold-out rows."""
    run = CartRun(spark, data_dir)
    data = run.data.drop("features")
    tree = CT.fit(data.where("is_train"), run.features, "label", len(CLASSES))
    names = F.array(*[F.lit(c) for c in CLASSES])
    pred = data.where(~F.col("is_train")).select(
        "interest_level", names[CT.predict_expression(tree)].alias("predicted"))
    return M.confusion_report(pred, "predicted", "interest_level", CLASSES)


# ------------------------------------------------------------------ forest tuning

def _settings_report(spark: SparkSession, rows: list[tuple], best: tuple, schema: str) -> DataFrame:
    return spark.createDataFrame([(*r, r is best) for r in rows], f"trees int, features_per_split int, {schema}, best boolean")


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated stratified cross-validation of forest size and features per split.

    Training rows of the split get one fold per repeat, each from its own seed. For each repeat, fold and
    number of features one forest of the largest size is grown, all of them in one pass; a smaller forest is
    its first trees, as trees do not depend on each other.
    """
    run = CartRun(spark, data_dir)
    folded, columns = run.data.where("is_train"), [f"fold{r}" for r in range(GRID_REPEATS)]
    for r, column in enumerate(columns):
        folded = stratified_folds(folded, k=GRID_FOLDS, seed=DEFAULT_SEED + r, salt=f"repeat{r}").withColumnRenamed("fold", column)
    packed = FR.pack(folded, run.features, CLASSES_ALPHA, marks=tuple(columns))
    fits = [FR.Fit(max(GRID_TREES), tried, DEFAULT_SEED + 1000 * r + fold, column, fold)
            for r, column in enumerate(columns) for fold in range(1, GRID_FOLDS + 1) for tried in GRID_FEATURES]
    scores = [(r["trees"], fits[r["fit"]].tried, r["correct"] / r["rows"])
              for r in FR.fitted_accuracy(packed, fits, GRID_TREES).collect() if r["rows"]]
    rows = []
    for size in GRID_TREES:
        for tried in GRID_FEATURES:
            found = sorted(a for t, m, a in scores if (t, m) == (size, tried))
            rows.append((size, tried, statistics.fmean(found), statistics.stdev(found)))
    best = max(rows, key=lambda r: (r[2], -r[0], -r[1]))
    return _settings_report(spark, rows, best, "mean_accuracy double, sd_accuracy double")


def grid_search_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same grid by out-of-bag error: one forest per setting on all training rows, each row judged by the trees that never drew it."""
    run = CartRun(spark, data_dir)
    packed = FR.pack(run.data.where("is_train"), run.features, CLASSES_ALPHA)
    fits = [FR.Fit(size, tried, DEFAULT_SEED + size) for size in GRID_TREES for tried in GRID_FEATURES]
    found = {r["fit"]: r for r in FR.fitted_accuracy(packed, fits, GRID_TREES, out_of_bag=True).collect()
             if r["trees"] == fits[r["fit"]].trees}
    rows = [(fit.trees, fit.tried, found[i]["rows"], 1 - found[i]["correct"] / found[i]["rows"]) for i, fit in enumerate(fits)]
    best = min(rows, key=lambda r: (r[3], r[0], r[1]))
    return _settings_report(spark, rows, best, "oob_rows bigint, oob_error double")
