"""Per-listing feature tables and the vocabularies and codes they are fitted with.

Everything learned from the labelled listings (amenity words, factor codes)
is fitted once and then applied by projection or join, so scoring never
refits on unlabelled data. The amenity counts are computed inside the row
projection from the listing's own tag array against the fitted word list,
which needs no explode, shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rows as R
from ..functions.tags import normalize_tags, tag_tokens
from ..functions.text import clean_text, lexicon_words, space_terms, strip_html, word_count
from .ranking import dense_codes

CODED_COLUMNS = ("building_id", "manager_id", "display_address", "street_address")

BASELINE_COLUMNS = ("listing_id", "bedrooms", "bathrooms", "price", "created_month", "created_hour",
                    "weekend", "interest_level", "interest_level_num", "time_ofday",
                    "clean_wordcount", "numPh", "numFeat", "distance_city", "amenities")

EXTENDED_COLUMNS = ("listing_id", "bathrooms", "bedrooms", "building_id", "display_address",
                    "manager_id", "price", "street_address", "interest_level", "clean_wordcount",
                    "created_month", "weekend", "created_hour", "numFeat", "numPh", "distance_city",
                    "time_ofday", "bed_price", "room_sum", "room_diff", "room_price", "bed_ratio",
                    "amenities")


# ---------------------------------------------------------------- amenity tags

def normalized_amenity_tags(listings: DataFrame) -> DataFrame:
    return listings.select("listing_id", normalize_tags(F.col("features")).alias("tags"))


def amenity_word_counts(tags: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(listing_id, word, count): tag words per listing without stop or noise words."""
    blocked = stop_words.select("word").distinct()
    words = tags.select("listing_id", F.explode(tag_tokens(F.col("tags"))).alias("word"))
    words = words.join(blocked, "word", "left_anti")
    return words.groupBy("listing_id", "word").agg(F.count(F.lit(1)).alias("count"))


def top_amenity_words(word_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words with the largest total count, ties by word; columns rank, word, total."""
    totals = word_counts.groupBy("word").agg(F.sum("count").alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc("word")).limit(k).collect()
    spark = word_counts.sparkSession
    return spark.createDataFrame([(i + 1, r.word, int(r.total)) for i, r in enumerate(top)],
                                 "rank int, word string, total bigint")


def fit_amenity_words(listings: DataFrame, stop_words: DataFrame, k: int = 10) -> list[str]:
    counts = amenity_word_counts(normalized_amenity_tags(listings), stop_words)
    return [r.word for r in top_amenity_words(counts, k).orderBy("rank").collect()]


def _equals(word: str):
    return lambda t: t == F.lit(word)


def amenity_counts(tokens: F.Column, words: list[str]) -> F.Column:
    """map<word, count> of the fitted words among a listing's tag tokens."""
    counts = [F.size(F.filter(tokens, _equals(w))).cast("int") for w in words]
    if not words:
        return F.create_map().cast("map<string,int>")
    return F.map_from_arrays(F.array(*[F.lit(w) for w in words]), F.array(*counts))


# ---------------------------------------------------------------- descriptions

def description_columns(description: F.Column, stop_words: list[str]) -> dict[str, F.Column]:
    origin = F.coalesce(description, F.lit(""))
    plain = strip_html(origin)
    clean = clean_text(plain, stop_words)
    return {"origin_des": origin, "plain_des": plain, "plain_wordcount": word_count(plain),
            "clean_des": clean, "clean_wordcount": word_count(clean)}


def description_table(listings: DataFrame, stop_words: list[str]) -> DataFrame:
    d = description_columns(F.col("description"), stop_words)
    return listings.select(
        "listing_id", d["origin_des"].alias("origin_des"), "interest_level",
        R.label_code(F.col("interest_level")).alias("interest_Nbr"),
        d["plain_des"].alias("plain_des"), d["plain_wordcount"].alias("plain_wordcount"),
        d["clean_des"].alias("clean_des"), d["clean_wordcount"].alias("clean_wordcount"))


# ---------------------------------------------------------------- row features

def stage_inputs(listings: DataFrame, stop_words: list[str], terms: bool = False,
                 lexicon: bool = False) -> DataFrame:
    """Adds the per-row intermediates that several features read.

    ``_tokens`` (tag words) and ``_clean`` (cleaned description) are computed
    once per row as their own columns; because later projections reference
    them many times, the optimizer keeps them as separate projections instead
    of inlining the regular expressions into every feature.
    """
    out = (listings.withColumn("_tokens", tag_tokens(normalize_tags(F.col("features"))))
           .withColumn("_clean", description_columns(F.col("description"), stop_words)["clean_des"]))
    if terms:
        out = out.withColumn("_terms", space_terms(F.col("_clean")))
    if lexicon:
        out = out.withColumn("_lexwords", lexicon_words(F.col("description")))
    return out


def _common_features(stop_words: list[str], words: list[str]) -> dict[str, F.Column]:
    """Feature expressions over a frame prepared by ``stage_inputs``."""
    ts = F.col("created")
    hour = F.hour(ts)
    return {
        "created_month": F.month(ts),
        "created_hour": hour,
        "weekend": R.weekend(ts),
        "time_ofday": R.time_of_day(hour),
        "clean_wordcount": word_count(F.col("_clean")),
        "numPh": R.list_length(F.col("photos")),
        "numFeat": R.list_length(F.col("features")),
        "distance_city": R.distance_to(F.col("latitude"), F.col("longitude")),
        "amenities": amenity_counts(F.col("_tokens"), words),
    }


def baseline_feature_table(listings: DataFrame, stop_words: list[str], words: list[str]) -> DataFrame:
    """Dates, time of day, counts, distance, word count and amenity counts per listing."""
    c = _common_features(stop_words, words)
    out = stage_inputs(listings, stop_words).select(
        "listing_id", "bedrooms", "bathrooms", "price", "interest_level",
        R.label_code(F.col("interest_level")).alias("interest_level_num"),
        *[v.alias(k) for k, v in c.items()])
    return out.select(*BASELINE_COLUMNS)


# ---------------------------------------------------------------- factor codes

def _stacked_values(listings: DataFrame, columns=CODED_COLUMNS) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in columns]))
    return listings.select(stack.alias("s")).select("s.*")


def factor_codes(listings: DataFrame, columns=CODED_COLUMNS) -> DataFrame:
    """(column_name, value, code, listings): 1-based codes in code-point order of values.

    Counting per value first is a partial aggregation, so a hot value such as
    an unknown building collapses map-side before the shuffle.
    """
    counts = (_stacked_values(listings, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("listings")))
    coded = dense_codes(counts, "column_name", "value", distinct_input=True)
    return coded.select("column_name", "value", "code", "listings")


def apply_codes(df: DataFrame, codes: DataFrame, columns=CODED_COLUMNS, unseen: int | None = None) -> DataFrame:
    """Replace each coded column by its code; unseen values get ``unseen`` (null stays null).

    Code tables grow with the data, so the join strategy is left to adaptive
    execution: a runtime broadcast when a table is small, otherwise a sort-merge
    join whose hot keys are split by skew handling.
    """
    out = df
    for c in columns:
        table = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = out.join(table, out[c] == table[f"_v_{c}"], "left")
        fill = F.lit(unseen) if unseen is not None else F.lit(None)
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.lit(None).cast("int"))
                             .otherwise(F.coalesce(F.col(f"_c_{c}"), fill.cast("int"))))
        out = out.drop(f"_v_{c}", f"_c_{c}")
    return out


def factor_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, level, position, reference) of every distinct value present, ascending from position 1, the reference.

    One pass collects all columns' values, each column's in one array; factors have few.
    """
    found = df.agg(*[F.array_sort(F.collect_set(c)).cast("array<string>").alias(c) for c in columns])
    listed = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("levels")) for c in columns])
    return (found.select(F.inline(listed)).select("column", F.posexplode("levels").alias("position", "level"))
            .select("column", "level", (F.col("position") + 1).alias("position"), (F.col("position") == 0).alias("reference")))


def level_indicators(levels: DataFrame) -> dict[str, F.Column]:
    """A 0/1 column named ``<column>_<level>`` for every level but the references."""
    rows = levels.where("not reference").orderBy("column", "position").collect()
    return {f"{r['column']}_{r['level']}": F.coalesce((F.col(r["column"]).cast("string") == r["level"]).cast("double"), F.lit(0.0)) for r in rows}


# ---------------------------------------------------------------- extended features

def extended_columns(stop_words: list[str], words: list[str]) -> dict[str, F.Column]:
    c = _common_features(stop_words, words)
    beds = F.col("bedrooms").cast("double")
    room_sum = beds + F.col("bathrooms")
    price = F.col("price")
    c.update({
        "room_sum": room_sum,
        "room_diff": beds - F.col("bathrooms"),
        "bed_ratio": F.when(room_sum == 0, F.lit(0.0)).otherwise(F.try_divide(beds, room_sum)),
        "bed_price": R.log1p(R.per_unit(price, beds)),
        "room_price": R.log1p(R.per_unit(price, room_sum)),
        "numFeat": R.log1p(c["numFeat"].cast("double")),
        "numPh": R.log1p(c["numPh"].cast("double")),
        "price": R.log1p(price),
    })
    return c


def extended_feature_table(listings: DataFrame, codes: DataFrame, stop_words: list[str],
                           words: list[str], labelled: bool = True, unseen: int | None = 0,
                           carry: tuple[str, ...] = ()) -> DataFrame:
    """Codes for ids and addresses, ratios, per-room prices and log transforms.

    ``carry`` names extra input columns kept at the end (such as the origin of
    a streamed row).
    """
    c = extended_columns(stop_words, words)
    keep = ["listing_id", "bathrooms", "bedrooms", *CODED_COLUMNS, *carry]
    if labelled:
        keep.append("interest_level")
    rows = stage_inputs(listings, stop_words).select(*keep, *[v.alias(k) for k, v in c.items()])
    coded = apply_codes(rows, codes, unseen=unseen)
    cols = [x for x in EXTENDED_COLUMNS if labelled or x != "interest_level"]
    return coded.select(*cols, *carry)
