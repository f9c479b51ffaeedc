"""Places and local prices of all listings, labelled or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import places
from ..session import fresh_dir
from .context import Context


def all_listings(ctx: Context, columns: list[str]) -> DataFrame:
    """The clean labelled and the parsed unlabelled listings, told apart by ``labelled``."""
    return (ctx.listings.select(*columns, F.lit(True).alias("labelled"))
            .unionByName(ctx.test_listings.select(*columns, F.lit(False).alias("labelled"))))


def locate_listings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes to ``out``, and returns, every listing's checked coordinates; the number of listings per status goes beside them."""
    ctx, out = Context(spark, data_dir), out or fresh_dir(spark, "located-listings")
    listings = all_listings(ctx, ["listing_id", "street_address", "latitude", "longitude"])
    places.locate(listings, ctx.table("address_book")).write.mode("overwrite").parquet(f"{out}/listings")
    located = spark.read.parquet(f"{out}/listings")
    located.groupBy("status").agg(F.count(F.lit(1)).alias("listings")).write.mode("overwrite").parquet(f"{out}/statuses")
    return located


def neighbourhood_prices(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes to ``out``, and returns, how every listing's rent compares with that of equally large listings nearby."""
    out = out or fresh_dir(spark, "local-prices")
    listings = all_listings(Context(spark, data_dir), ["listing_id", "price", "bedrooms", "latitude", "longitude"])
    places.nearby_prices(listings).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
