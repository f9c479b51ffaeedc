from rentsignal.plans.context import Context, release_shared
from rentsignal.session import fresh_dir


def test_changed_tables_are_read_anew(spark, sf0001):
    folder = fresh_dir(spark, "changing")
    rows = spark.read.parquet(f"{sf0001}/train_listings.parquet")
    rows.write.parquet(f"{folder}/train_listings.parquet")
    before = Context(spark, folder).listings.count()
    rows.limit(40).write.mode("overwrite").parquet(f"{folder}/train_listings.parquet")
    assert 0 < Context(spark, folder).listings.count() <= 40 < before


def test_queries_of_a_session_share_persisted_tables(spark, sf0001):
    a, b = Context(spark, sf0001), Context(spark, sf0001)
    assert a.listings is b.listings and a.amenity_words is b.amenity_words
    assert a.listings.storageLevel.useMemory
    first = a.listings
    release_shared(spark, sf0001)
    assert not first.storageLevel.useMemory
    fresh = Context(spark, sf0001).listings
    assert fresh is not first and fresh.count() == first.count()
