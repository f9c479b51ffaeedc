"""Listings' places and local prices on rows made up here."""

import math
import random
import statistics

from rentsignal.operators import places
from rentsignal.plans import places as plans
from rentsignal.session import fresh_dir

NAN = float("nan")


def test_places_follow_the_address_book(spark):
    book = spark.createDataFrame([("1 Main  Street, new york", 40.7, -74.0), ("1 main street, New York", 40.6, -74.1), ("2 oak avenue, new york", 40.8, -73.9)],
                                 "address string, latitude double, longitude double")
    cases = {1: (" 1  MAIN st. ", 0.0, 0.0, "filled", 40.6, -74.1), 2: ("1 main St", 40.6, -74.105, "kept", 40.6, -74.105),
             3: ("2 Oak Ave", 40.8, -73.8, "corrected", 40.8, -73.9), 4: ("9 elm pl", NAN, -73.0, "unknown", None, None),
             5: (None, 40.0, -73.0, "kept", 40.0, -73.0), 6: (None, None, -73.0, "unknown", None, None), 7: ("2 oak avenue", float("inf"), 1.0, "filled", 40.8, -73.9)}
    listings = spark.createDataFrame([(i, True, *c[:3]) for i, c in cases.items()], "listing_id long, labelled boolean, street_address string, latitude double, longitude double")
    found = {r["listing_id"]: r for r in places.locate(listings, book).collect()}
    assert {i: (r["status"], r["latitude"], r["longitude"]) for i, r in found.items()} == {i: c[3:] for i, c in cases.items()}
    assert found[1]["address"] == "1 main street, new york" and found[4]["address"] == "9 elm place, new york" and found[5]["address"] is None


def test_local_prices_equal_direct_medians(spark):
    rng = random.Random(5)
    rows = [(i, i % 2 == 0, rng.choice([None, NAN, -1.0, 1000.0, 1000.0, 1500.0, float(rng.randint(900, 3000))]), rng.choice([None, 1, 1, 1, 2, 3]),
             rng.choice([40.711, 40.712, 40.75, 0.0]), -74.001) for i in range(300)] + [(900, True, 5.0, 8, 40.7, -74.0)]
    listings = spark.createDataFrame(rows, "listing_id long, labelled boolean, price double, bedrooms int, latitude double, longitude double")

    def sound(price):
        return price is not None and not math.isnan(price) and price > 0

    found = {r["listing_id"]: r for r in places.nearby_prices(listings).collect()}
    assert len(found) == len(rows)
    for i, _, price, beds, lat, lon in rows:
        near = [r[2] for r in rows if r[0] != i and beds is not None and lat and r[3] == beds and r[4] and math.floor(r[4] / 0.01) == math.floor(lat / 0.01) and sound(r[2])]
        median = statistics.median(near) if near else None
        ratio = price / median if near and sound(price) else None
        assert (found[i]["comparables"], found[i]["median_price"], found[i]["price_ratio"]) == (len(near), median, ratio), i


def test_tables_are_written(spark, sf0001):
    out = fresh_dir(spark, "places")
    located = plans.locate_listings(spark, sf0001, f"{out}/located")
    counted = {r["status"]: r["listings"] for r in spark.read.parquet(f"{out}/located/statuses").collect()}
    assert sum(counted.values()) == located.count() and counted["kept"] > counted["filled"] > 0
    prices = plans.neighbourhood_prices(spark, sf0001, f"{out}/prices")
    assert prices.count() == located.count() and prices.where("comparables > 0 and median_price is null").count() == 0
