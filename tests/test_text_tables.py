"""Term tables, term selection and emotion counts, with values worked out by hand for four short descriptions."""

import math

import pytest

from rentsignal.operators import text as T

DOCS = [(1, "low", "sunny sunny loft", 3), (2, "low", "sunny garden", 2), (3, "high", "garden gym sunny", 3), (4, "medium", "gym", 1), (5, "high", "", 0)]
N = 4  # non-empty ones


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "listing_id long, interest_level string, clean_des string, clean_wordcount int")


def rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_document_terms(docs):
    found = {(r["listing_id"], r["term"]): (r["tf"], r["df"], r["tfidf"]) for r in T.document_terms(docs).collect()}
    rare, common = math.log2(N / 1), math.log2(N / 3)
    assert found == {(1, "sunny"): (2, 3, pytest.approx(2 * common)), (1, "loft"): (1, 1, rare), (2, "sunny"): (1, 3, pytest.approx(common)),
                     (2, "garden"): (1, 2, 1.0), (3, "garden"): (1, 2, 1.0), (3, "gym"): (1, 2, 1.0), (3, "sunny"): (1, 3, pytest.approx(common)),
                     (4, "gym"): (1, 2, 1.0)}


def test_term_selection(docs):
    stats = T.document_frequencies(T.term_counts(docs))
    assert T.frequent_vocabulary(stats, N, share=0.5) == ["garden", "gym", "sunny"]
    assert T.frequent_vocabulary(stats, N, share=0.51) == ["sunny"]
    assert rows(T.uncommon_terms(stats, N, 0.75), "term", "df", "total") == [("garden", 2, 2), ("gym", 2, 2), ("loft", 1, 1)]
    with pytest.raises(ValueError):
        T.uncommon_terms(stats, N, 1.0)


def test_class_terms(docs):
    totals = T.class_term_totals(T.document_terms(docs))
    assert rows(totals, "interest_level", "term", "total", "documents") == [
        ("high", "garden", 1, 1), ("high", "gym", 1, 1), ("high", "sunny", 1, 1), ("low", "garden", 1, 1), ("low", "loft", 1, 1), ("low", "sunny", 3, 2),
        ("medium", "gym", 1, 1)]
    top = T.top_terms_by_class(totals, totals.select("term").distinct(), k=2)
    assert rows(top, "interest_level", "rank", "term") == [("high", 1, "garden"), ("high", 2, "gym"), ("low", 1, "sunny"), ("low", 2, "garden"), ("medium", 1, "gym")]
    assert T.vocabulary_of(top) == ["garden", "gym", "sunny"]
    assert rows(T.exclusive_class_terms(top), "term", "classes", "kind", "only_class") == [
        ("garden", 2, "partial", None), ("gym", 2, "partial", None), ("sunny", 1, "exclusive", "low")]
    sizes = T.class_vocabulary_sizes(docs, T.term_counts(docs))
    assert rows(sizes, "interest_level", "documents", "vocabulary") == [("all_shared", 4, 0), ("high", 1, 3), ("low", 2, 3), ("medium", 1, 1)]


def test_term_features_have_a_value_for_every_listing(docs):
    idf = {"gym": 1.0, "sunny": 0.5}
    assert rows(T.tfidf_long(docs, idf), "listing_id", "term", "tfidf") == [
        (i, term, {(1, "sunny"): 1.0, (2, "sunny"): 0.5, (3, "sunny"): 0.5, (3, "gym"): 1.0, (4, "gym"): 1.0}.get((i, term), 0.0))
        for i in range(1, 6) for term in ("gym", "sunny")]
    assert rows(T.tfidf_wide(docs, idf, ["listing_id"]), "listing_id", "term_gym", "term_sunny") == [
        (1, 0.0, 1.0), (2, 0.0, 0.5), (3, 1.0, 0.5), (4, 1.0, 0.0), (5, 0.0, 0.0)]


def test_emotions_count_each_word_once(spark):
    listings = spark.createDataFrame([(1, "low", "Happy, happy and SAD!"), (2, "high", None), (3, "low", "nothing")], "listing_id long, interest_level string, description string")
    lexicon = spark.createDataFrame([("happy", "joy"), ("happy", "positive"), ("happy", "joy"), ("sad", "sadness"), ("glad", "joy")], "word string, category string")
    wanted = [(1, 1, 1, 1), (2, 0, 0, 0), (3, 0, 0, 0)]
    columns = ("listing_id", "senti_joy", "senti_positive", "senti_sadness")
    assert rows(T.row_sentiment(listings, T.lexicon_sets(lexicon)), *columns) == wanted == rows(T.lexicon_sentiment(listings, lexicon), *columns)
