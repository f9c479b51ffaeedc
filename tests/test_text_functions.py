from pyspark.sql import functions as F

from rentsignal.functions.tags import normalize_tags, tag_tokens
from rentsignal.functions.text import clean_text, stop_word_pattern, strip_html, word_count

STOP = ["a", "it", "it's", "the", "is", "w"]


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


def test_strip_html_keeps_attribute_text(spark):
    assert _one(spark, strip_html(F.col("s")), "one<br />two") == "one two"
    assert _one(spark, strip_html(F.col("s")), "one<br>two") == "onetwo"
    assert _one(spark, strip_html(F.col("s")), '<p class="x">hi</p>') == ' class="x"hi'
    assert _one(spark, strip_html(F.col("s")), "end<a  website_redacted ") == "end" + " " * 5


def test_word_count(spark):
    assert _one(spark, word_count(F.col("s")), "") == 0
    assert _one(spark, word_count(F.col("s")), "it's a 2-bed") == 5
    assert _one(spark, word_count(F.col("s")), "café au lait") == 3
    assert _one(spark, word_count(F.col("s")), None) == 0


def test_clean_text_order_of_steps(spark):
    out = _one(spark, clean_text(F.col("s"), STOP), "It's a HUGE 2BR w/ views!")
    assert out.split() == ["huge", "br", "views"]
    assert "  " not in out


def test_longer_stop_word_wins(spark):
    out = _one(spark, clean_text(F.col("s"), ["it", "it's"]), "it's here")
    assert out.split() == ["here"]


def test_stop_words_share_their_beginnings(spark):
    words = ["a", "an", "and", "any", "he", "he'd", "\\E"]
    assert stop_word_pattern(words).count("\\Qa\\E") == 1
    out = _one(spark, clean_text(F.col("s"), words), "an ant and andy, any he'd he'dd he")
    assert out.split() == ["ant", "andy", "he", "dd"]


def test_normalize_tags_example(spark):
    tags = ["Hardwood Floors", "Pre-War", "Laundry in Building", "Laundry In Unit"]
    out = _one(spark, normalize_tags(F.col("s")), tags, "s array<string>")
    assert out == ["hardwoods", "war", "laundry in unit"]
    assert _one(spark, normalize_tags(F.col("s")), None, "s array<string>") == []


def test_tag_tokens_keep_decimal_numbers(spark):
    out = _one(spark, tag_tokens(F.col("s")), ["1.5 baths", "pre-war/doorman", "no fee"], "s array<string>")
    assert out == ["1.5", "baths", "pre", "war", "doorman", "no", "fee"]
