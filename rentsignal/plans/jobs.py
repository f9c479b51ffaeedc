"""Jobs that write feature tables, splits and fitted models, for training and scoring later.

Every job takes (spark, data folder, output folder), replaces its own tables there and returns
nothing. Tables are Parquet; fitted word lists, codes and weights are tables as well.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from ..operators import forests as FR
from ..operators.sampling import stratified_split
from . import features, scoring, text
from .context import Context
from .modeling import ctx_lexicon
from .trees import ForestRun, cart_leaf_rules


def _write(table: DataFrame, path: str) -> None:
    table.write.mode("overwrite").parquet(path)


def write_split(table: DataFrame, out: str) -> None:
    """The exact 80/20 split of ``table`` by class, as ``train`` and ``holdout``."""
    split = stratified_split(table)
    _write(split.where("is_train").drop("is_train"), f"{out}/train")
    _write(split.where("not is_train").drop("is_train"), f"{out}/holdout")


def write_feature_tables(spark: SparkSession, data_dir: str, out: str) -> None:
    """Baseline, extended and unlabelled feature tables, the first with its split, and the codes and words they use."""
    ctx = Context(spark, data_dir)
    _write(ctx.baseline, f"{out}/baseline/all")
    write_split(spark.read.parquet(f"{out}/baseline/all"), f"{out}/baseline")
    _write(ctx.codes, f"{out}/factor_codes")
    _write(spark.createDataFrame([(w,) for w in ctx.amenity_words], "word string"), f"{out}/amenity_words")
    _write(ctx.extended, f"{out}/extended")
    _write(ctx.test_extended, f"{out}/unlabelled")


def write_text_tables(spark: SparkSession, data_dir: str, out: str) -> None:
    """Descriptions, emotion counts and both sets of term weights, with the class terms' vocabulary and idf."""
    _write(features.description_table(spark, data_dir), f"{out}/descriptions")
    _write(text.description_sentiment(spark, data_dir), f"{out}/sentiment")
    _write(text.frequent_term_tfidf(spark, data_dir), f"{out}/frequent_terms")
    _write(text.class_term_tfidf(spark, data_dir), f"{out}/class_terms")
    idf = text.TextModel(Context(spark, data_dir)).class_idf()
    _write(spark.createDataFrame(sorted(idf.items()), "term string, idf double"), f"{out}/class_term_idf")


def save_logit(spark: SparkSession, data_dir: str, out: str) -> None:
    """Fits the logit on all labelled listings and saves it with everything that its features need."""
    scorer = scoring.LogitScorer(spark, data_dir)
    scorer.model.write().overwrite().save(f"{out}/model")
    state = {"names": scorer.names, "idf": scorer.idf, "amenity_words": scorer.ctx.amenity_words,
             "general_stop_words": scorer.ctx.general_stop_words, "lexicon": ctx_lexicon(scorer.ctx)}
    _write(spark.createDataFrame([(json.dumps(state),)], "state string"), f"{out}/state")


def load_logit(spark: SparkSession, data_dir: str, path: str) -> scoring.LogitScorer:
    """The scorer that ``save_logit`` wrote; nothing is fitted again."""
    state = json.loads(spark.read.parquet(f"{path}/state").first()["state"])
    scorer = scoring.LogitScorer.__new__(scoring.LogitScorer)
    scorer.ctx = Context(spark, data_dir)
    scorer.ctx.amenity_words, scorer.ctx.general_stop_words = state["amenity_words"], state["general_stop_words"]
    scorer.ctx._lexicon_sets = state["lexicon"]
    scorer.names, scorer.idf = state["names"], state["idf"]
    scorer.model = LogisticRegressionModel.load(f"{path}/model")
    return scorer


def save_trees(spark: SparkSession, data_dir: str, out: str) -> None:
    """The forest on the training part (groups of trees, and the features in order with their bins' upper ends), and the pruned classification tree as a table of leaf rules."""
    run = ForestRun(spark, data_dir)
    FR.write_groups(run.model.table, f"{out}/forest/trees", mode="overwrite")
    _write(spark.createDataFrame([(f, cuts.tolist()) for f, cuts in zip(run.features, run.train.cuts)], "feature string, cuts array<double>"),
           f"{out}/forest/features")
    _write(cart_leaf_rules(spark, data_dir), f"{out}/tree_leaves")
