import json

from pyspark.sql import functions as F

from rentsignal.sources import json_shards, train_feed
from rentsignal.sources.tables import LISTING_COLUMNS

SCHEMA = ("listing_id bigint, bathrooms double, bedrooms int, building_id string, created string, "
          "description string, display_address string, features array<string>, latitude double, "
          "longitude double, manager_id string, photos array<string>, price double, "
          "street_address string, interest_level string")


def _row(i, created="2016-05-01 10:00:00", price=2000.0, level="low", desc="nice"):
    return (i, 1.0, 1, "0", created, desc, "Alder St", ["Doorman"], 40.7, -73.9, "m1", [], price,
            "12 Alder St", level)


def test_intake_rules_collapse_and_relisting(spark):
    rows = [
        _row(1), _row(1),                                    # exact repeat counts once
        _row(2, created="2016-05-01 10:00:00", price=3000.0),
        _row(2, created="2016-06-01 10:00:00", price=2500.0),  # relisted later: kept
        _row(3, level=None), _row(4, level="HIGH"),           # bad labels
        _row(5, created="2016-13-01 00:00:00"),               # not a real time
        _row(6, price=float("nan")), _row(7, price=0.0), _row(8, price=None),
        _row(9, created="2016-05-01 10:00:00", price=100.0),
        _row(9, created="2016-05-01 10:00:00", price=200.0),  # same time: highest price
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    clean = {r.listing_id: r for r in train_feed.clean_listings(raw).collect()}
    assert sorted(clean) == [1, 2, 9]
    assert clean[2].price == 2500.0 and clean[9].price == 200.0
    assert clean[1].interest_level_num == 1
    q = {r.listing_id: r.failed_rule for r in train_feed.quarantined(raw).collect()}
    assert q == {3: "interest_level", 4: "interest_level", 5: "created", 6: "price", 7: "price", 8: "price"}
    counts = train_feed.intake_counts(raw)
    assert counts == {"read": 12, "quarantined": 6, "collapsed": 3, "written": 3}
    assert list(train_feed.clean_listings(raw).columns) == list(LISTING_COLUMNS) + ["interest_level", "interest_level_num"]


def _body(rows: dict, escape=True):
    cols = {}
    for key, rec in rows.items():
        for c, v in rec.items():
            cols.setdefault(c, {})[key] = v
    return json.dumps(cols, ensure_ascii=escape)


def test_json_shards_parse_resolve_and_quarantine(spark):
    # made-up listing files: one escapes non-ASCII, one writes it raw, one is cut short
    a = _body({"1": {"listing_id": 10, "price": 1500, "description": "café", "features": ["A", "B"],
                     "created": "2016-05-01 01:02:03"},
               "4": {"listing_id": 11, "price": None, "features": None, "created": "bad"}})
    b = _body({"2": {"listing_id": 10, "price": 9999, "description": "later copy"},
               "3": {"listing_id": 12, "bathrooms": 1.5, "description": "naïve ☃"}}, escape=False)
    cut = a[: len(a) // 2]
    files = spark.createDataFrame([("f/b.json", b), ("f/a.json", a), ("f/c.json", cut)], "file_name string, body string")
    parsed = {r.listing_id: r for r in json_shards.parse_listing_files(files).collect()}
    assert sorted(parsed) == [10, 11, 12]
    assert parsed[10].file_name == "f/a.json" and parsed[10].price == 1500.0
    assert parsed[10].description == "café" and parsed[10].features == ["A", "B"]
    assert parsed[11].price is None and parsed[11].features is None and parsed[11].created is None
    assert parsed[12].description == "naïve ☃" and parsed[12].bathrooms == 1.5 and parsed[12].display_address is None
    assert [r.file_name for r in json_shards.quarantined_files(files).collect()] == ["f/c.json"]


def test_json_bodies_are_judged_whole(spark):
    # Made-up bodies, some of them broken on purpose.
    bodies = {
        "two": '{"listing_id": {"1": 5}} {"listing_id": {"1": 6}}',
        "tail": '{"listing_id": {"1": 5}} x',
        "comma": '{"listing_id": {"1": 7}, "price": {"1": 7,,}}',
        "word": '{"listing_id": {"1": 8}, "price": {"1": abc}}',
        "nan": '{"listing_id": {"1": 8}, "price": {"1": NaN}}',
        "null": None,
        "space": ' {"listing_id": {"1": 9}, "bedrooms": {"1": 2.0}, "price": {"1": 1e3}}',
        "other": '{"price": {"1": 7}}',
        "half": '{"listing_id": {"1": 10}, "description": {"1": "a\\ud83d b"}}',
    }
    files = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    broken = {r.file_name for r in json_shards.quarantined_files(files).collect()}
    assert broken == {"two", "tail", "comma", "word", "nan", "null"}
    rows = {r.listing_id: r for r in json_shards.parse_listing_files(files).collect()}
    assert sorted(rows) == [9, 10] and (rows[9].bedrooms, rows[9].price) == (2, 1000.0)
    assert rows[10].description == "a? b"


def test_one_large_file(spark):
    n = 50_000
    body = json.dumps({c: {str(i): i for i in range(n)} for c in ("listing_id", "price", "bedrooms", "description")})
    files = spark.createDataFrame([("large", body)], "file_name string, body string")
    rows = json_shards.parse_listing_files(files)
    assert rows.where("price = listing_id and description = cast(listing_id as string)").count() == n
