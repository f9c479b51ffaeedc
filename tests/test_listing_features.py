"""Feature tables, profiles and model helpers, with values worked out by hand for a few made-up listings."""

import datetime as dt
import math

import numpy as np
import pytest

from rentsignal.functions.rows import CITY_CENTRE, CLASSES
from rentsignal.operators import features as feat
from rentsignal.operators import logit as L
from rentsignal.operators import metrics as M
from rentsignal.operators import profile as P

LISTINGS = [  # Saturday and Monday
    (1, 1.0, 3, "b", dt.datetime(2016, 4, 2, 13, 5), "<p>Big <b>loft</b> with the view</p>", "Main St", ["Doorman", "doorman fitness"], CITY_CENTRE[0] + 0.03,
     CITY_CENTRE[1] + 0.04, "m", ["x"] * 3, 3000.0, "1 Main St", "low"),
    (2, 0.0, 0, "a", dt.datetime(2016, 6, 6, 6, 0), None, "Oak Ave", None, *CITY_CENTRE, "m", None, 1000.0, "2 Oak Ave", "high")]
SCHEMA = ("listing_id long, bathrooms double, bedrooms int, building_id string, created timestamp, description string, display_address string, features array<string>, "
          "latitude double, longitude double, manager_id string, photos array<string>, price double, street_address string, interest_level string")


@pytest.fixture(scope="module")
def listings(spark):
    return spark.createDataFrame(LISTINGS, SCHEMA)


def by_id(frame):
    return {r["listing_id"]: r.asDict() for r in frame.collect()}


def test_baseline_features(listings):
    found = by_id(feat.baseline_feature_table(listings, ["the", "with"], ["doorman", "fitness"]))
    first, second = found[1], found[2]
    assert [first[c] for c in ("created_month", "created_hour", "weekend", "time_ofday", "numPh", "numFeat", "interest_level_num")] == [4, 13, True, "12-18", 3, 2, 1]
    assert first["distance_city"] == pytest.approx(0.05) and first["amenities"] == {"doorman": 2, "fitness": 1} and first["clean_wordcount"] == 3
    assert [second[c] for c in ("created_month", "created_hour", "weekend", "time_ofday", "numPh", "numFeat", "interest_level_num")] == [6, 6, False, "00-06", 0, 0, 3]
    assert second["distance_city"] == 0 and second["amenities"] == {"doorman": 0, "fitness": 0} and second["clean_wordcount"] == 0


def test_extended_features(listings):
    found = by_id(feat.extended_feature_table(listings, feat.factor_codes(listings), [], ["doorman"]))
    logs = {"price": 3000, "bed_price": 1000, "room_price": 750, "numFeat": 2, "numPh": 3}
    assert {c: found[1][c] for c in logs} == pytest.approx({c: math.log1p(v) for c, v in logs.items()})
    assert [found[1][c] for c in ("room_sum", "room_diff", "bed_ratio", "building_id", "manager_id", "street_address")] == [4, 2, 0.75, 2, 1, 1]
    assert [found[2][c] for c in ("room_sum", "room_diff", "bed_ratio", "building_id")] == [0, 0, 0, 1]
    assert found[2]["bed_price"] == found[2]["room_price"] == pytest.approx(math.log1p(1000))  # no rooms: the whole price


def test_codes_of_unseen_values(spark, listings):
    other = spark.createDataFrame([(3, "a", "new", None, "2 Oak Ave")], "listing_id long, building_id string, manager_id string, display_address string, street_address string")
    row = feat.apply_codes(other, feat.factor_codes(listings), unseen=0).first()
    assert (row["building_id"], row["manager_id"], row["display_address"], row["street_address"]) == (1, 0, None, 2)


def test_amenity_words(spark):
    tags = spark.createDataFrame([(1, ["gym pool", "no fee"]), (2, ["gym"]), (3, [])], "listing_id long, tags array<string>")
    counts = feat.amenity_word_counts(tags, spark.createDataFrame([("no", "tags")], "word string, list string"))
    assert [tuple(r) for r in feat.top_amenity_words(counts, 2).orderBy("rank").collect()] == [(1, "gym", 2), (2, "fee", 1)]


def test_profiles(spark):
    table = spark.createDataFrame([("low", 1, 1.0), ("low", 1, 2.0), ("high", 2, 3.0), ("high", None, 5.0)], "interest_level string, beds int, price double")
    counts = {(r["value"], r["interest_level"]): r["n"] for r in P.value_counts(table, ["beds"]).collect()}
    assert counts[("1", "low")] == 2 and counts[("2", "high")] == 1
    found = P.correlations(table, "price", ["beds", "price"]).collect()
    assert [(r["column_name"], r["n"]) for r in found] == [("beds", 3), ("price", 4)]
    assert [r["correlation"] for r in found] == [pytest.approx(3 ** 0.5 / 2), pytest.approx(1)]


def test_rates_by_class():
    rates = {(m, c): v for m, c, v in M.confusion_statistics([[5, 1, 0], [2, 3, 1], [0, 0, 4]], CLASSES)}
    assert rates["sensitivity", "low"] == 5 / 7 and rates["ppv", "low"] == 5 / 6 and rates["specificity", "high"] == 11 / 11
    assert rates["balanced_accuracy", "medium"] == pytest.approx((3 / 4 + 9 / 12) / 2) and rates["accuracy", None] == 12 / 16


def test_class_pairs_by_rank(spark):
    rows = [("low", 1.0), ("low", 2.0), ("medium", 2.0), ("medium", 3.0), ("high", 0.0), ("high", 9.0)]
    found = P.pairwise_auc(spark.createDataFrame(rows, "interest_level string, price double"), ["price"]).first()
    assert (found["auc_low_medium"], found["auc_low_high"], found["auc_medium_high"]) == (0.875, 0.5, 0.5) and found["auc"] == pytest.approx(0.625)


def test_most_probable_class_and_ties(spark):
    shares = spark.createDataFrame([(0.4, 0.4, 0.2), (0.1, 0.2, 0.7)], ["low", "medium", "high"])
    assert [r[0] for r in shares.select(M.most_probable(CLASSES)).collect()] == ["low", "high"]
    assert [r[0] for r in shares.select(M.most_probable(CLASSES, ties="last")).collect()] == ["medium", "high"]


def test_cross_validation_judges_rows_left_out(spark):
    rows = [(float(i % 3), i % 5 + 1, float(i % 3) + (i % 7) / 10) for i in range(150)]
    found = L.cross_validated_accuracy(spark.createDataFrame(rows, "label double, fold int, x double"), ["x"], CLASSES, folds=5)
    assert [(f, n) for f, n, _ in found] == [(f, 30) for f in range(1, 6)] and all(a == 1 for *_, a in found)


def test_features_are_chosen_from_rows_packed_once(spark):
    rows = [(float(i % 3), i % 5 + 1, float(i % 3), float(i % 2) if i % 4 else None) for i in range(150)]
    packed = L.pack_folds(spark.createDataFrame(rows, "label double, fold int, tells double, noise double"), ["noise", "tells"])
    assert all(a == 1 for *_, a in L.folded_accuracy(packed, ["tells"], CLASSES, folds=5))
    assert all(a < 0.7 for *_, a in L.folded_accuracy(packed, ["noise"], CLASSES, folds=5))
    assert all(a == 1 for *_, a in L.folded_accuracy(packed, ["noise", "tells"], CLASSES, folds=5))
