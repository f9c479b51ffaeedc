"""Amenity tag normalisation and tokenisation as array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight ordered synonym rewrites of amenity tags. Each rule replaces every
# match of its alternation in the lower-cased tag; '^' anchors at the tag start
# and dots are literal.
TAG_RULES: tuple[tuple[str, str], ...] = (
    (r"hardwood floor|^wood|^floors|^floor|hardwoodfloor", "hardwood"),
    (r"dryer\.|washer\.|dryer in unit|washer/dryer|washer in unit|laundry in building|laundry in unit",
     "laundry in unit"),
    (r"roof\.|common rooftop|roof-deck|common roof deck", "rooftop"),
    (r"^outdoor\.", "outdoor space"),
    (r"^garden\.", "garden"),
    (r"^pre war|pre-war", "war"),
    (r"^pool|^swimmingpool|^swimming pool", "swimming"),
    (r"^park\.|common parking/garage", "parking"),
)

# Runs of letters, digits and apostrophes; a dot between two digits stays inside.
TAG_TOKEN = r"(?:[\p{L}\p{Nd}']|(?<=\p{Nd})\.(?=\p{Nd}))+"


def normalize_tag(tag: Column, rules=TAG_RULES) -> Column:
    out = F.lower(tag)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def normalize_tags(tags: Column, rules=TAG_RULES) -> Column:
    """Lower-case each tag, apply the rewrites in order, keep first occurrences only."""
    safe = F.coalesce(tags, F.array().cast("array<string>"))
    return F.array_distinct(F.transform(safe, lambda t: normalize_tag(t, rules)))


def tag_tokens(tags: Column) -> Column:
    """All word tokens of all tags, flattened into one array (repeats kept)."""
    per_tag = F.transform(tags, lambda t: F.coalesce(
        F.regexp_extract_all(t, F.lit(TAG_TOKEN), 0), F.array().cast("array<string>")))
    return F.flatten(per_tag)
