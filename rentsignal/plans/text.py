"""Queries over listing descriptions: term tables, term selection, TF-IDF, sentiment.

Term selection is fitted on the labelled listings; the fitted vocabulary and
idf are applied unchanged to unlabelled listings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import text as T
from ..session import cut_lineage, fresh_dir
from .context import Context


@dataclass
class TextModel:
    """Document statistics of the labelled corpus and the vocabularies chosen from it."""

    ctx: Context
    pct: float = 0.25
    top_k: int = 50

    @cached_property
    def descriptions(self) -> DataFrame:
        """Cleaned text, materialised once: every statistic below reads it."""
        return cut_lineage(self.ctx.descriptions.select(
            "listing_id", "interest_level", "clean_des", "clean_wordcount"))

    @cached_property
    def n_docs(self) -> int:
        return T.document_count(self.descriptions)

    @cached_property
    def tf(self) -> DataFrame:
        return cut_lineage(T.term_counts(self.descriptions))

    @cached_property
    def term_stats(self) -> DataFrame:
        return cut_lineage(T.document_frequencies(self.tf))

    @cached_property
    def doc_terms(self) -> DataFrame:
        n = float(self.n_docs)
        return (self.tf.join(self.term_stats.select("term", "df"), "term")
                .select("listing_id", "interest_level", "term", "tf", "df",
                        (F.col("tf") * F.log2(F.lit(n) / F.col("df"))).alias("tfidf")))

    @cached_property
    def class_totals(self) -> DataFrame:
        return cut_lineage(T.class_term_totals(self.doc_terms))

    def uncommon(self, pct: float | None = None) -> DataFrame:
        return T.uncommon_terms(self.term_stats, self.n_docs, self.pct if pct is None else pct)

    def top_terms(self, pct: float | None = None) -> DataFrame:
        return T.top_terms_by_class(self.class_totals, self.uncommon(pct), self.top_k)

    def class_idf(self, pct: float | None = None) -> dict[str, float]:
        vocab = T.vocabulary_of(self.top_terms(pct))
        return T.idf_table(self.term_stats, self.n_docs, vocab)

    @cached_property
    def frequent_idf(self) -> dict[str, float]:
        vocab = T.frequent_vocabulary(self.term_stats, self.n_docs)
        return T.idf_table(self.term_stats, self.n_docs, vocab)


def text_model(spark: SparkSession, data_dir: str) -> TextModel:
    return TextModel(Context(spark, data_dir))


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_model(spark, data_dir).doc_terms


def frequent_term_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    m = text_model(spark, data_dir)
    return T.tfidf_long(m.descriptions, m.frequent_idf)


def uncommon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_model(spark, data_dir).uncommon()


def class_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_model(spark, data_dir).class_totals


def class_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = text_model(spark, data_dir)
    return T.class_vocabulary_sizes(m.descriptions, m.tf)


def top_terms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_model(spark, data_dir).top_terms()


def class_term_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    m = text_model(spark, data_dir)
    return T.tfidf_long(m.descriptions, m.class_idf())


def exclusive_class_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.exclusive_class_terms(text_model(spark, data_dir).top_terms())


def unshared_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.unshared_term_totals(text_model(spark, data_dir).class_totals)


def test_descriptions(ctx: Context) -> DataFrame:
    d = feat.description_columns(F.col("description"), ctx.general_stop_words)
    return ctx.test_listings.select("listing_id", d["clean_des"].alias("clean_des"))


def test_term_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    m = text_model(spark, data_dir)
    return T.tfidf_long(test_descriptions(m.ctx), m.class_idf(), labelled=False)


def description_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return T.row_sentiment(ctx.listings, T.lexicon_sets(ctx.table("sentiment_lexicon")))


@dataclass
class Components:
    """Principal components of the class terms' weights: a loading for each term, the terms' means and the variances."""
    terms: list[str]
    means: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total: float


def term_weights(m: TextModel, idf: dict[str, float]) -> DataFrame:
    """(listing_id, weights): tf-idf by term, without the terms that a listing lacks."""
    words = T.vocabulary_terms(T.space_terms(F.col("clean_des")), idf)
    per_term = F.filter(F.array(*[F.struct(F.lit(i).alias("term"), w.alias("weight")) for i, w in enumerate(T.tfidf_columns(F.col("_words"), idf))]),
                        lambda x: x["weight"] != 0)
    return m.descriptions.select("listing_id", words.alias("_words")).select("listing_id", per_term.alias("weights"))


def components(m: TextModel, k: int = 5) -> tuple[Components, DataFrame]:
    """The first ``k`` components with the listings' weights they come from.

    Products of two terms' weights are summed over the listings that hold both, so zeros cost nothing;
    taking off the product of the means turns them into covariances.
    """
    idf = m.class_idf()
    terms, weights = sorted(idf), cut_lineage(term_weights(m, idf))
    size, count = len(terms), weights.count()
    products, sums = np.zeros((size, size)), np.zeros(size)
    one = weights.select("weights", F.explode("weights").alias("a"))
    for r in one.groupBy("a.term").agg(F.sum("a.weight").alias("s")).collect():
        sums[r["term"]] = r["s"]
    pairs = one.select("a", F.explode("weights").alias("b")).where("b.term >= a.term")
    for r in pairs.groupBy(F.col("a.term").alias("i"), F.col("b.term").alias("j")).agg(F.sum(F.col("a.weight") * F.col("b.weight")).alias("s")).collect():
        products[r["i"], r["j"]] = products[r["j"], r["i"]] = r["s"]
    means = sums / max(count, 1)
    covariance = products / max(count, 1) - np.outer(means, means)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = np.clip(variances[::-1][:k], 0, None), axes[:, ::-1][:, :k]
    if size:
        axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)
    return Components(terms, means, axes, variances, float(np.trace(covariance))), weights


def description_pca(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Variance, share and loadings of the principal components of the class-term weights (covariance over N)."""
    found, _ = components(text_model(spark, data_dir), k)
    rows = [(j + 1, term, float(v), float(v / found.total) if found.total else 0.0, float(w))
            for j, v in enumerate(found.variances) for term, w in zip(found.terms, found.loadings[:, j])]
    return spark.createDataFrame(rows, "component int, term string, variance double, share double, loading double")


def description_component_scores(spark: SparkSession, data_dir: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Writes to ``out``, and returns, where each listing's description lies on the first ``k`` components."""
    found, weights = components(text_model(spark, data_dir), k)
    scores = []
    for j in range(k):
        if j < len(found.variances):
            loading = F.array(*[F.lit(float(w)) for w in found.loadings[:, j]])
            score = F.aggregate("weights", F.lit(0.0), _added(loading)) - F.lit(float(found.means @ found.loadings[:, j]))
        else:
            score = F.lit(None).cast("double")
        scores.append(score.alias(f"pc{j + 1}"))
    out = out or fresh_dir(spark, "description-scores")
    weights.select("listing_id", *scores).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _added(loading: F.Column):
    return lambda total, w: total + w["weight"] * loading[w["term"]]
