"""Document-term statistics, term selection and TF-IDF features for descriptions.

The long document-term table is built with one explode and one aggregation;
the per-(document, term) counts reduce map-side because a document's tokens
live in a single row. Selected vocabularies are small by construction (top
terms per class, or terms whose total count is a fixed share of the corpus),
so they are collected with their idf and applied by projection: feature rows
need no join against the long table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rows import CLASSES, label_code
from ..functions.text import lexicon_words, space_terms
from .ranking import running_sums

SENTIMENT_CATEGORIES = ("anger", "anticipation", "disgust", "fear", "joy", "sadness",
                        "surprise", "trust", "negative", "positive")


def non_empty_documents(descriptions: DataFrame) -> DataFrame:
    return descriptions.where(F.col("clean_wordcount") > 0)


def document_count(descriptions: DataFrame) -> int:
    return non_empty_documents(descriptions).count()


def term_counts(descriptions: DataFrame) -> DataFrame:
    """(listing_id, interest_level, term, tf) for non-empty cleaned descriptions."""
    docs = non_empty_documents(descriptions)
    tokens = docs.select("listing_id", "interest_level", F.explode(space_terms(F.col("clean_des"))).alias("term"))
    return tokens.groupBy("listing_id", "interest_level", "term").agg(F.count(F.lit(1)).alias("tf"))


def document_frequencies(tf: DataFrame) -> DataFrame:
    """(term, df, total): documents containing the term and its total count."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))


def document_terms(descriptions: DataFrame, n_docs: int | None = None) -> DataFrame:
    """(listing_id, interest_level, term, tf, df, tfidf) with tfidf = tf * log2(N / df)."""
    n = n_docs if n_docs is not None else document_count(descriptions)
    tf = term_counts(descriptions)
    dfs = document_frequencies(tf).select("term", "df")
    out = tf.join(dfs, "term")
    return out.select("listing_id", "interest_level", "term", "tf", "df",
                      (F.col("tf") * F.log2(F.lit(float(n)) / F.col("df"))).alias("tfidf"))


def idf_table(term_stats: DataFrame, n_docs: int, vocabulary: list[str]) -> dict[str, float]:
    rows = term_stats.where(F.col("term").isin(vocabulary)).select("term", "df").collect()
    return {r.term: math.log2(n_docs / r.df) for r in rows}


def frequent_vocabulary(term_stats: DataFrame, n_docs: int, share: float = 0.2026) -> list[str]:
    """Terms whose total count reaches ceil(share * N)."""
    threshold = math.ceil(share * n_docs)
    rows = term_stats.where(F.col("total") >= threshold).select("term").collect()
    return sorted(r.term for r in rows)


def uncommon_terms(term_stats: DataFrame, n_docs: int, pct: float = 0.25) -> DataFrame:
    """Terms in strictly fewer than ``pct * N`` documents; ``0 < pct < 1`` is required."""
    if not 0 < pct < 1:
        raise ValueError("pct must lie strictly between 0 and 1")
    return term_stats.where(F.col("df") < F.lit(n_docs * pct)).select("term", "df", "total")


def class_term_totals(doc_terms: DataFrame) -> DataFrame:
    return doc_terms.groupBy("interest_level", "term").agg(
        F.sum("tf").alias("total"), F.count(F.lit(1)).alias("documents"),
        F.sum("tfidf").alias("tfidf_total"))


def class_vocabulary_sizes(descriptions: DataFrame, tf: DataFrame) -> DataFrame:
    docs = (non_empty_documents(descriptions).groupBy("interest_level")
            .agg(F.count(F.lit(1)).alias("documents")))
    vocab = tf.groupBy("interest_level").agg(F.count_distinct("term").alias("vocabulary"))
    per_class = docs.join(vocab, "interest_level", "left").select(
        "interest_level", "documents", F.coalesce("vocabulary", F.lit(0)).cast("long").alias("vocabulary"))
    n_classes = docs.count()
    per_term = tf.groupBy("term").agg(F.count_distinct("interest_level").alias("k"))
    shared = per_term.where(F.col("k") == n_classes).agg(F.count(F.lit(1)).alias("vocabulary"))
    n_docs = docs.agg(F.sum("documents").alias("documents")).first().documents or 0
    shared_row = shared.select(F.lit("all_shared").alias("interest_level"),
                               F.lit(int(n_docs)).cast("long").alias("documents"), "vocabulary")
    return per_class.unionByName(shared_row)


def top_terms_by_class(totals: DataFrame, uncommon: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` largest totals per class among uncommon terms, ties by term.

    A row-number filter over a class window is planned with a per-partition
    group limit, so each class ships only its local top ``k`` to the final sort.
    """
    kept = totals.join(uncommon.select("term"), "term", "left_semi")
    w = Window.partitionBy("interest_level").orderBy(F.desc("total"), F.asc("term"))
    ranked = kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("interest_level", F.col("rank").cast("int"), "term", "total")


def vocabulary_of(top_terms: DataFrame) -> list[str]:
    rows = top_terms.select("term").distinct().collect()
    return sorted(r.term for r in rows)


def exclusive_class_terms(top_terms: DataFrame) -> DataFrame:
    n_classes = top_terms.select("interest_level").distinct().count()
    g = top_terms.groupBy("term").agg(
        F.count_distinct("interest_level").cast("int").alias("classes"),
        F.min("interest_level").alias("_only"),
        F.sum("total").alias("total"))
    kind = (F.when(F.col("classes") == 1, "exclusive")
            .when(F.col("classes") == n_classes, "shared").otherwise("partial"))
    return g.select("term", "classes", kind.alias("kind"),
                    F.when(F.col("classes") == 1, F.col("_only")).alias("only_class"), "total")


def unshared_term_totals(totals: DataFrame) -> DataFrame:
    n_classes = totals.select("interest_level").distinct().count()
    everywhere = (totals.groupBy("term").agg(F.count_distinct("interest_level").alias("k"))
                  .where(F.col("k") == n_classes).select("term"))
    kept = totals.join(everywhere, "term", "left_anti")
    ordered = kept.select("interest_level", "term", "total", F.struct((-F.col("total")).alias("total"), "term").alias("_order"),
                          F.lit(1).alias("_one"))
    ranked = running_sums(ordered, ["interest_level"], "_order", ["_one"])
    return ranked.select("interest_level", "term", "total", F.col("cum__one").cast("int").alias("rank"))


# ------------------------------------------------------------ features by projection

def tfidf_columns(terms: F.Column, idf: dict[str, float], prefix: str = "") -> list[F.Column]:
    """One tf * idf column per vocabulary term, from the row's array of cleaned terms."""
    cols = []
    for term in sorted(idf):
        tf = F.size(F.filter(terms, _equals(term)))
        cols.append((tf.cast("double") * F.lit(idf[term])).alias(prefix + term))
    return cols


def vocabulary_terms(terms: F.Column, idf: dict[str, float]) -> F.Column:
    """A row's terms without those outside the vocabulary: one pass over the text, however many terms there are."""
    return F.filter(terms, lambda t: t.isin(*idf)) if idf else terms


def _equals(term: str):
    return lambda t: t == F.lit(term)


def tfidf_long(descriptions: DataFrame, idf: dict[str, float], labelled: bool = True) -> DataFrame:
    """One row per listing and vocabulary term; 0 where the term or the text is absent."""
    terms = sorted(idf)
    if not terms:
        schema = "listing_id bigint, interest_level string, interest_Nbr int, term string, tfidf double"
        return descriptions.sparkSession.createDataFrame([], schema)
    staged = descriptions.withColumn("_terms", vocabulary_terms(space_terms(F.col("clean_des")), idf))
    wide = staged.select("listing_id", *(["interest_level"] if labelled else []),
                         F.array(*tfidf_columns(F.col("_terms"), idf)).alias("_w"))
    pairs = F.arrays_zip(F.array(*[F.lit(t) for t in terms]).alias("term"), F.col("_w").alias("tfidf"))
    out = wide.select("*", F.inline(pairs))
    if labelled:
        return out.select("listing_id", "interest_level",
                          label_code(F.col("interest_level"), CLASSES).alias("interest_Nbr"),
                          "term", "tfidf")
    return out.select("listing_id", "term", "tfidf")


def tfidf_wide(descriptions: DataFrame, idf: dict[str, float], keep: list[str], prefix: str = "term_") -> DataFrame:
    staged = descriptions.withColumn("_terms", vocabulary_terms(space_terms(F.col("clean_des")), idf))
    return staged.select(*keep, *tfidf_columns(F.col("_terms"), idf, prefix))


# ------------------------------------------------------------ lexicon sentiment

def lexicon_sentiment(listings: DataFrame, lexicon: DataFrame, text_col: str = "description",
                      keep: tuple[str, ...] = ("listing_id", "interest_level")) -> DataFrame:
    """Per listing, the number of distinct words listed under each lexicon category.

    Words are exploded with ``explode_outer`` and left-joined to the
    lexicon, so listings without matches keep a row of zeros and a
    single aggregation keyed by listing finishes the job.
    """
    lex = lexicon.select("word", "category").distinct()
    words = listings.select(*keep, F.explode_outer(lexicon_words(F.col(text_col))).alias("word"))
    matched = words.join(lex, "word", "left")
    aggs = [F.count_if(F.col("category") == c).cast("int").alias(f"senti_{c}") for c in SENTIMENT_CATEGORIES]
    return matched.groupBy(*keep).agg(*aggs)


def row_sentiment(listings: DataFrame, sets: dict[str, list[str]], text_col: str = "description",
                  keep: tuple[str, ...] = ("listing_id", "interest_level")) -> DataFrame:
    """``lexicon_sentiment`` counted within each row, without a shuffle; ``sets`` are the lexicon's words by category."""
    staged = listings.select(*keep, F.coalesce(lexicon_words(F.col(text_col)), F.array().cast("array<string>")).alias("_words"))
    return staged.select(*keep, *sentiment_columns(F.col("_words"), sets))


def lexicon_sets(lexicon: DataFrame) -> dict[str, list[str]]:
    """Word lists per category of a (bounded) lexicon table, for use in projections."""
    rows = lexicon.select("word", "category").distinct().collect()
    sets: dict[str, list[str]] = {c: [] for c in SENTIMENT_CATEGORIES}
    for r in rows:
        if r.category in sets and r.word is not None:
            sets[r.category].append(r.word)
    return {c: sorted(ws) for c, ws in sets.items()}


def sentiment_columns(words: F.Column, sets: dict[str, list[str]]) -> list[F.Column]:
    """The ``senti_<category>`` counts of ``lexicon_sentiment`` from a row's distinct words."""
    cols = []
    for c in SENTIMENT_CATEGORIES:
        lit = F.array(*[F.lit(w) for w in sets.get(c, [])]).cast("array<string>")
        cols.append(F.size(F.array_intersect(words, lit)).cast("int").alias(f"senti_{c}"))
    return cols
