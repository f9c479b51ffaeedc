"""Where listings are, by their address, and what comparable ones nearby cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import running_sums

# Short forms of street kinds in listings, and how the address book writes them.
STREET_KINDS = {"st": "street", "ave": "avenue", "pl": "place", "rd": "road", "ln": "lane"}
TOLERANCE = 0.01  # degrees between a listing and its address that still count as the same place
CELL = 0.01


def plain_text(text: Column) -> Column:
    """Lower case, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def full_address(street: Column, city: str = ", new york") -> Column:
    """The address as the book writes it: a last word such as ``st`` or ``st.`` in full, and the city."""
    address = plain_text(street)
    for short, full in STREET_KINDS.items():
        address = F.regexp_replace(address, rf"(^| ){short}\.?$", f"$1{full}")
    return F.concat(address, F.lit(city))


def is_number(value: Column) -> Column:
    """Whether a value is neither null nor NaN nor infinite."""
    return F.coalesce(F.abs(value.cast("double")) < float("inf"), F.lit(False))


def known_place() -> Column:
    """Whether both coordinates are finite and not 0, the feed's mark for an unknown place."""
    return is_number(F.col("latitude")) & is_number(F.col("longitude")) & (F.col("latitude") != 0) & (F.col("longitude") != 0)


def locate(listings: DataFrame, book: DataFrame) -> DataFrame:
    """(listing_id, labelled, address, status, latitude, longitude): each listing's place, checked by its address.

    ``filled``: unknown, now the address's; ``unknown``: unknown and not in the book; ``corrected``: more than
    ``TOLERANCE`` from its address, now the address's; ``kept``: as given. Of several entries for an address, the
    one with the smallest latitude, then longitude counts.
    """
    entries = (book.groupBy(plain_text(F.col("address")).alias("_address")).agg(F.min(F.struct("latitude", "longitude")).alias("_found")))
    rows = listings.withColumn("address", full_address(F.col("street_address"))).join(entries, F.col("address") == F.col("_address"), "left")
    found, known = F.col("_found").isNotNull(), known_place()
    apart = F.sqrt((F.col("latitude") - F.col("_found.latitude")) ** 2 + (F.col("longitude") - F.col("_found.longitude")) ** 2)
    status = (F.when(~known & found, "filled").when(~known, "unknown").when(found & (apart > TOLERANCE), "corrected").otherwise("kept"))
    rows = rows.withColumn("status", status)
    place = [F.when(F.col("status").isin("filled", "corrected"), F.col(f"_found.{c}")).when(F.col("status") == "kept", F.col(c)).alias(c)
             for c in ("latitude", "longitude")]
    return rows.select("listing_id", "labelled", "address", "status", *place)


def nearby_prices(listings: DataFrame) -> DataFrame:
    """(listing_id, labelled, price, comparables, median_price, price_ratio) against equally large listings in the same map cell.

    A listing's own price never counts. Prices are counted by value and ranked with running sums, and every group keeps the
    three in its middle: leaving one price out moves the median by one place at most. So no task sorts a whole group.
    """
    group = ["bedrooms", "_lat", "_lon"]
    comparable = F.col("bedrooms").isNotNull() & known_place()
    cells = {"_lat": "latitude", "_lon": "longitude"}
    rows = listings.select("listing_id", "labelled", "price", F.when(comparable, F.col("bedrooms")).alias("bedrooms"),
                           *[F.when(comparable, F.floor(F.col(c) / CELL)).alias(name) for name, c in cells.items()],
                           F.when(is_number(F.col("price")) & (F.col("price") > 0), F.col("price").cast("double")).alias("_price"))
    counts = rows.where("bedrooms is not null and _price is not null").groupBy(*group, "_price").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_sums(counts, group, "_price", ["_c"])
    sizes = counts.groupBy(*group).agg(F.sum("_c").alias("_n"))
    half = F.floor(F.col("_n") / 2)
    places = {"_low": half - 1, "_middle": half, "_high": half + 1}
    middles = ranked.join(sizes, group).groupBy(*group, "_n").agg(*[
        F.max(F.when((F.col("cum__c") > at) & (F.col("cum__c") - F.col("_c") <= at), F.col("_price"))).alias(name) for name, at in places.items()])
    met = rows.join(middles, group, "left")
    own, even = F.col("_price").isNotNull(), F.col("_n") % 2 == 0
    low, middle, high = (F.col(c) for c in places)

    def without_own(value: Column, following: Column) -> Column:
        """The price at a place once the own one is gone: the next one if that came before it or was it."""
        return F.when(value < F.col("_price"), value).otherwise(following)

    median = (F.when(own & even, without_own(low, middle)).when(own, (without_own(low, middle) + without_own(middle, high)) / 2)
              .when(even, (low + middle) / 2).otherwise(middle))
    comparables = F.coalesce(F.col("_n") - own.cast("long"), F.lit(0)).cast("long")
    return (met.select("listing_id", "labelled", F.col("price").cast("double").alias("price"), "_price", comparables.alias("comparables"),
                       F.when(comparables > 0, median).alias("median_price"))
            .select("listing_id", "labelled", "price", "comparables", "median_price", (F.col("_price") / F.col("median_price")).alias("price_ratio")))
