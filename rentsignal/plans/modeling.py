"""Model queries: logit reports, naive Bayes ROC, class-prior baseline, cross-validation.

Model frames are single projections over the clean listings: features,
sentiment counts and term weights are computed per row from fitted word
lists, so assembling a frame needs no join.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rows import CLASSES, DEFAULT_SEED, seeded_uniform
from ..operators import features as feat
from ..operators import logit as L
from ..operators import metrics as M
from ..operators import profile as prof
from ..operators import text as T
from ..operators.sampling import stratified_folds, stratified_split
from ..session import cut_lineage, fresh_dir
from .context import Context
from .features import CLEAN_LISTINGS_SQL
from .text import TextModel

TIME_LEVELS = ("00-06", "06-12", "12-18", "18-23")
EXTENDED_NUMERIC = ["bathrooms", "bedrooms", "price", "clean_wordcount", "created_month", "weekend",
                    "created_hour", "numFeat", "numPh", "distance_city", "bed_price", "room_sum",
                    "room_diff", "room_price", "bed_ratio"]
BASELINE_NUMERIC = ["bedrooms", "bathrooms", "price", "created_month", "created_hour", "weekend",
                    "clean_wordcount", "numPh", "numFeat", "distance_city"]
SENTIMENT = [f"senti_{c}" for c in T.SENTIMENT_CATEGORIES]


# ------------------------------------------------------------------ frames

def amenity_names(words: list[str]) -> list[str]:
    return [f"amenity_{w}" for w in words]


def feature_frame(ctx: Context, listings: DataFrame, extended: bool = True, sentiment: bool = False,
                  term_idf: dict[str, float] | None = None, labelled: bool = True,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """listing_id, label columns and numeric model features, in one projection."""
    words = ctx.amenity_words
    cols = (feat.extended_columns(ctx.general_stop_words, words) if extended
            else feat._common_features(ctx.general_stop_words, words))
    if not extended:
        cols = dict(cols, price=F.col("price"))
    keep = ["listing_id"] + (["interest_level"] if labelled else []) + list(carry)
    exprs = [F.col(k).alias(k) for k in keep]
    raw = {"bathrooms": F.col("bathrooms"), "bedrooms": F.col("bedrooms").cast("double")}
    numeric = EXTENDED_NUMERIC if extended else BASELINE_NUMERIC
    for name in numeric:
        e = cols[name] if name in cols else raw[name]
        exprs.append(e.cast("double").alias(name))
    amen = cols["amenities"]
    exprs += [amen[w].cast("double").alias(a) for w, a in zip(words, amenity_names(words))]
    exprs.append(cols["time_ofday"].alias("time_ofday"))
    if sentiment:
        exprs += T.sentiment_columns(F.col("_lexwords"), ctx_lexicon(ctx))
    if term_idf:
        exprs += T.tfidf_columns(F.col("_terms"), term_idf, prefix="term_")
    staged = feat.stage_inputs(listings, ctx.general_stop_words, terms=bool(term_idf), lexicon=sentiment)
    if term_idf:
        staged = staged.withColumn("_terms", T.vocabulary_terms(F.col("_terms"), term_idf))
    return staged.select(*exprs)


def ctx_lexicon(ctx: Context) -> dict[str, list[str]]:
    if not hasattr(ctx, "_lexicon_sets"):
        ctx._lexicon_sets = T.lexicon_sets(ctx.table("sentiment_lexicon"))
    return ctx._lexicon_sets


def feature_names(ctx: Context, extended: bool = True, sentiment: bool = False,
                  term_idf: dict[str, float] | None = None, intercept: bool = True) -> list[str]:
    names = list(EXTENDED_NUMERIC if extended else BASELINE_NUMERIC) + amenity_names(ctx.amenity_words)
    names += [f"time_ofday_{lv}" for lv in (TIME_LEVELS[1:] if intercept else TIME_LEVELS)]
    if sentiment:
        names += SENTIMENT
    if term_idf:
        names += [f"term_{t}" for t in sorted(term_idf)]
    return names


def with_time_dummies(df: DataFrame) -> DataFrame:
    return df.select("*", *L.dummies("time_ofday", TIME_LEVELS, drop_first=False))


# ------------------------------------------------------------------ simple baselines

def class_prior_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss and accuracy of predicting the training class shares for every hold-out row."""
    ctx = Context(spark, data_dir)
    split = cut_lineage(stratified_split(ctx.listings.select("listing_id", "interest_level")))
    counts = {(r.is_train, r.interest_level): r.n for r in
              split.groupBy("is_train", "interest_level").agg(F.count(F.lit(1)).alias("n")).collect()}
    train_rows = sum(v for (t, _), v in counts.items() if t)
    hold_rows = sum(v for (t, _), v in counts.items() if not t)
    probs = {c: counts.get((True, c), 0) / train_rows for c in CLASSES}
    majority = sorted(CLASSES, key=lambda c: (-probs[c], c))[0]
    hold = split.where(~F.col("is_train")).select("interest_level", *[F.lit(probs[c]).alias(c) for c in CLASSES])
    ll = M.log_loss(hold, "interest_level", CLASSES)
    acc = counts.get((False, majority), 0) / hold_rows if hold_rows else None
    return spark.createDataFrame([(train_rows, hold_rows, probs["low"], probs["medium"], probs["high"], ll, acc)],
                                 "train_rows bigint, holdout_rows bigint, prob_low double, prob_medium double, "
                                 "prob_high double, log_loss double, accuracy double")


def confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion report of a fixed rule on the raw price per bedroom."""
    ext = Context(spark, data_dir).extended
    r = F.exp(F.col("bed_price")) - 1
    pred = F.when(r < 1500, "high").when(r < 2500, "medium").otherwise("low")
    return M.confusion_report(ext.select("interest_level", pred.alias("predicted")),
                              "predicted", "interest_level", CLASSES)


# ------------------------------------------------------------------ logit

def _split_frame(ctx: Context, frame: DataFrame) -> DataFrame:
    return cut_lineage(stratified_split(frame))


def holdout_logit(spark: SparkSession, data_dir: str):
    """The full logit fitted on the training rows, and its class probabilities of the hold-out rows."""
    ctx = Context(spark, data_dir)
    idf = TextModel(ctx).class_idf()
    frame = with_time_dummies(feature_frame(ctx, ctx.listings, sentiment=True, term_idf=idf))
    names = feature_names(ctx, sentiment=True, term_idf=idf)
    data = _split_frame(ctx, L.assemble(L.with_label(frame, "interest_level", CLASSES), names))
    model = L.fit_logit(data.where("is_train"), max_iter=100, tol=1e-7)
    return model, L.probabilities(model, data.where(~F.col("is_train")), CLASSES, ["listing_id", "interest_level"])


def train_eval_logit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the fitted model and the hold-out probabilities to ``out`` and reports on the latter."""
    out = out or fresh_dir(spark, "logit")
    model, scored = holdout_logit(spark, data_dir)
    model.write().overwrite().save(f"{out}/model")
    scored.write.mode("overwrite").parquet(f"{out}/holdout_probabilities")
    hold = spark.read.parquet(f"{out}/holdout_probabilities").withColumn("predicted", M.most_probable(CLASSES))
    extra = [("log_loss", None, M.log_loss(hold, "interest_level", CLASSES))]
    return M.confusion_report(hold, "predicted", "interest_level", CLASSES, extra)


def _single_feature_logit(frame: DataFrame, feature: str):
    data = L.assemble(L.with_label(frame, "interest_level", CLASSES), [feature])
    data = cut_lineage(data)
    model = L.fit_logit(data.where("is_train"), max_iter=1000, tol=1e-12)
    return data, model


def logit_summary(spark: SparkSession, data_dir: str, feature: str = "price") -> DataFrame:
    """Coefficients against the low class, standard errors, deviance and AIC."""
    ctx = Context(spark, data_dir)
    frame = stratified_split(ctx.listings.select("listing_id", "interest_level",
                                                 F.col(feature).cast("double").alias(feature)))
    data, model = _single_feature_logit(frame, feature)
    train = L.probabilities(model, data.where("is_train"), CLASSES, ["interest_level", feature])
    coef = L.relative_coefficients(model, 0)
    info = L.information_matrix(train, [feature], CLASSES, 0)
    cov = np.linalg.pinv(info)
    se = np.sqrt(np.clip(np.diag(cov), 0, None))
    deviance = -2 * L.log_likelihood(train, "interest_level", CLASSES)
    k_params = (len(CLASSES) - 1) * 2
    rows = []
    for ai, c in enumerate(["medium", "high"]):
        ci = CLASSES.index(c)
        for j, term in enumerate(["(Intercept)", feature]):
            rows.append((c, term, float(coef[ci, j]), float(se[ai * 2 + j]), deviance, deviance + 2 * k_params))
    return spark.createDataFrame(rows, "class string, term string, coefficient double, std_error double, "
                                       "deviance double, aic double")


def _sampled_report(frame: DataFrame, feature: str, seed: int = DEFAULT_SEED, with_auc: bool = False) -> DataFrame:
    data, model = _single_feature_logit(frame, feature)
    hold = L.probabilities(model, data.where(~F.col("is_train")), CLASSES, ["listing_id", "interest_level"])
    u = seeded_uniform(seed, F.col("listing_id"), "draw")
    c1, c2 = F.col("low"), F.col("low") + F.col("medium")
    c3 = c2 + F.col("high")
    idx = F.least(1 + (c1 < u).cast("int") + (c2 < u).cast("int") + (c3 < u).cast("int"), F.lit(3))
    sampled = hold.withColumn("sampled", F.array(*[F.lit(c) for c in CLASSES])[idx - 1])
    extra = []
    if with_auc:
        auc = prof.pairwise_auc(hold.withColumn("score", F.col("high")), ["score"]).first()
        extra.append(("pairwise_auc", None, float(auc.auc) if auc and auc.auc is not None else None))
    return M.confusion_report(sampled, "sampled", "interest_level", CLASSES, extra)


def price_logit_sampled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    frame = stratified_split(ctx.listings.select("listing_id", "interest_level",
                                                 F.col("price").cast("double").alias("price")))
    return _sampled_report(frame, "price")


def wordcount_logit_sampled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    docs = ctx.descriptions.where(F.col("clean_wordcount") > 0).select(
        "listing_id", "interest_level", F.col("clean_wordcount").cast("double").alias("clean_wordcount"))
    return _sampled_report(stratified_split(docs), "clean_wordcount", with_auc=True)


def naive_bayes_roc_auc(spark: SparkSession, data_dir: str, feature: str = "price") -> DataFrame:
    """One-vs-rest Gaussian naive Bayes on one feature; ROC and AUC per class on hold-out rows."""
    ctx = Context(spark, data_dir)
    split = cut_lineage(stratified_split(ctx.listings.select(
        "listing_id", "interest_level", F.col(feature).cast("double").alias("x"))))
    train = split.where("is_train")
    stats = train.groupBy("interest_level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("ss")).collect()
    by = {r.interest_level: (r.n, r.s, r.ss) for r in stats}
    total_n = sum(v[0] for v in by.values())
    hold = split.where(~F.col("is_train"))
    curves = []
    aucs = []
    for c in CLASSES:
        groups = {}
        for flag in (True, False):
            parts = [v for k, v in by.items() if (k == c) == flag]
            n = sum(p[0] for p in parts)
            s = sum(p[1] for p in parts)
            ss = sum(p[2] for p in parts)
            mean = s / n
            var = (ss - n * mean * mean) / (n - 1)
            groups[flag] = (n / total_n, mean, var)
        def logdens(g):
            prior, mu, var = g
            return (F.lit(math.log(prior)) - 0.5 * F.lit(math.log(2 * math.pi * var))
                    - (F.col("x") - F.lit(mu)) ** 2 / F.lit(2 * var))
        post = 1 / (1 + F.exp(logdens(groups[False]) - logdens(groups[True])))
        scored = hold.select(post.alias("score"), (F.col("interest_level") == c).alias("_pos"))
        curve = M.roc_curve(scored, "score", F.col("_pos"))
        auc = curve.select("auc").first()
        aucs.append(auc.auc if auc else None)
        curves.append(curve.select(F.lit(c).alias("class"), "threshold", "tpr", "fpr", "auc"))
    out = curves[0]
    for cdf in curves[1:]:
        out = out.unionByName(cdf)
    valid = [a for a in aucs if a is not None]
    mean = spark.createDataFrame([("mean", None, None, None, sum(valid) / len(valid) if valid else None)],
                                 "class string, threshold double, tpr double, fpr double, auc double")
    return out.unionByName(mean)


# ------------------------------------------------------------------ cross-validation

def _cv_frame(ctx: Context, sentiment: bool = False, term_idf=None) -> DataFrame:
    frame = with_time_dummies(feature_frame(ctx, ctx.listings, extended=False, sentiment=sentiment,
                                            term_idf=term_idf))
    return L.with_label(stratified_folds(frame), "interest_level", CLASSES)


def cross_validate_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    frame = _cv_frame(ctx)
    res = L.cross_validated_accuracy(frame, feature_names(ctx, extended=False), CLASSES)
    rows = [(f, n, a) for f, n, a in res]
    accs = [a for _, _, a in res if a is not None]
    rows.append((0, sum(n for _, n, _ in res), sum(accs) / len(accs)))
    return spark.createDataFrame(rows, "fold int, rows bigint, accuracy double")


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    idf = TextModel(ctx).class_idf()
    frame = _cv_frame(ctx, sentiment=True, term_idf=idf)
    every = feature_names(ctx, extended=False, sentiment=True, term_idf=idf, intercept=False)
    packed = L.pack_folds(frame, every)
    rows = []
    for name, senti, terms in [("base", False, None), ("base_sentiment", True, None),
                               ("base_sentiment_terms", True, idf)]:
        for intercept in (True, False):
            names = feature_names(ctx, extended=False, sentiment=senti, term_idf=terms, intercept=intercept)
            res = L.folded_accuracy(packed, names, CLASSES, intercept=intercept)
            accs = [a for _, _, a in res if a is not None]
            rows.append((name, intercept, len(names), sum(accs) / len(accs)))
    return spark.createDataFrame(rows, "feature_set string, intercept boolean, features int, mean_accuracy double")


def sweep_term_cutoff(spark: SparkSession, data_dir: str,
                      cutoffs=(0.10, 0.15, 0.20, 0.25, 0.30, 0.35)) -> DataFrame:
    ctx = Context(spark, data_dir)
    tm = TextModel(ctx)
    folds = stratified_folds(ctx.listings.select("listing_id", "interest_level", "description", "features"))
    chosen = {pct: tm.class_idf(pct) for pct in cutoffs}
    # a term weighs the same whatever the cutoff: the rows are packed once, with the terms of all cutoffs
    idf = {term: weight for found in chosen.values() for term, weight in found.items()}
    terms = feat.stage_inputs(folds, ctx.general_stop_words, terms=True).withColumn("_terms", T.vocabulary_terms(F.col("_terms"), idf))
    frame = L.with_label(terms.select("interest_level", "fold", *T.tfidf_columns(F.col("_terms"), idf, prefix="term_")), "interest_level", CLASSES)
    packed = L.pack_folds(frame, [f"term_{t}" for t in sorted(idf)]) if idf else None
    rows = []
    for pct, found in chosen.items():
        names = [f"term_{t}" for t in sorted(found)]
        res = L.folded_accuracy(packed, names, CLASSES) if names else []
        accs = [a for _, _, a in res if a is not None]
        rows.append((float(pct), len(names), sum(accs) / len(accs) if accs else None))
    return spark.createDataFrame(rows, "pct double, vocabulary int, mean_accuracy double")


# DuckDB statements stating the results of the split queries, used as tests.

STRATIFIED_SPLIT_SQL = CLEAN_LISTINGS_SQL + """
, ranked AS (
  SELECT listing_id, interest_level,
         row_number() OVER (PARTITION BY interest_level
                            ORDER BY CAST(('0x' || substr(md5('11080:' || CAST(listing_id AS VARCHAR)), 1, 13)) AS BIGINT),
                                     listing_id) - 1 AS r,
         count(*) OVER (PARTITION BY interest_level) AS n
  FROM clean
)
SELECT listing_id, interest_level, r < ceil(0.8 * n) AS is_train FROM ranked
"""

STRATIFIED_FOLDS_SQL = CLEAN_LISTINGS_SQL + """
, ranked AS (
  SELECT listing_id, interest_level,
         row_number() OVER (PARTITION BY interest_level
                            ORDER BY CAST(('0x' || substr(md5('11080:' || CAST(listing_id AS VARCHAR)), 1, 13)) AS BIGINT),
                                     listing_id) - 1 AS r
  FROM clean
)
SELECT listing_id, interest_level, CAST(r % 10 + 1 AS INTEGER) AS fold FROM ranked
"""


def stratified_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return stratified_split(ctx.listings.select("listing_id", "interest_level"))


def stratified_folds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return stratified_folds(ctx.listings.select("listing_id", "interest_level"))


def quantile_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.sampling import quantile_split
    ctx = Context(spark, data_dir)
    frame = ctx.listings.select("listing_id", F.col("interest_level_num"))
    return quantile_split(frame, "listing_id", "interest_level_num").select(
        "listing_id", "interest_level_num", "stratum", "is_train")
