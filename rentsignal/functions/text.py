"""Column expressions for listing descriptions.

All steps are built-in regular-expression functions, so they stay inside
whole-stage code generation. Word characters are spelled out as Unicode
classes because Java's ``\\w`` is ASCII-only and would split words such as
``cafe`` with an accent.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markup tag: '<', optional '/', a name of letters or digits, attribute text
# without '<', '>' or '/', optional '/', '>'. The tag becomes its attribute text.
TAG_PATTERN = r"</?[\p{L}\p{Nd}]+([^<>/]*)/?>"
# Literal boilerplate that the listing feed leaves behind, removed in this order.
BOILERPLATE = ("website_redacted", "<a")

WORD_RUN = r"[\p{L}\p{Nd}_]+"
STOP_WORD_CHARS = r"[\p{L}\p{Nd}_']"


def strip_html(col: Column, keep_attributes: bool = True) -> Column:
    """Replace each tag by its attribute text, then each boilerplate literal by a space."""
    out = F.regexp_replace(col, TAG_PATTERN, "$1" if keep_attributes else " ")
    for literal in BOILERPLATE:
        out = F.regexp_replace(out, _quote(literal), " ")
    return out


def word_count(col: Column) -> Column:
    """Runs of letters, digits and underscores; repeats count, blank text gives 0."""
    return F.coalesce(F.regexp_count(col, F.lit(WORD_RUN)), F.lit(0)).cast("int")


def stop_word_pattern(words: Iterable[str]) -> str | None:
    """A pattern of whole stop words, longest first so ``it's`` beats ``it``.

    Words share their common beginnings, so a word of the text is compared with a few letters instead of every stop word.
    """
    uniq = {w for w in words if w}
    if not uniq:
        return None
    return f"(?<!{STOP_WORD_CHARS}){_any_of(uniq)}(?!{STOP_WORD_CHARS})"


def _any_of(words: set[str]) -> str:
    """Matches the longest of ``words`` first; an empty word makes the rest optional."""
    rests: dict[str, set[str]] = {}
    for word in words - {""}:
        rests.setdefault(word[0], set()).add(word[1:])
    if not rests:
        return ""
    branches = "|".join(_quote(first) + _any_of(rest) for first, rest in sorted(rests.items()))
    return f"(?:{branches})" + ("?" if "" in words else "")


def clean_text(col: Column, stop_words: Iterable[str]) -> Column:
    """Lower-case, drop stop words, digits, lone letters and punctuation, squeeze spaces.

    The order matters: digits go before lone letters, so ``2br`` leaves ``br``;
    punctuation goes last but one, so ``w/`` first loses its lone ``w``.
    """
    out = F.lower(col)
    pattern = stop_word_pattern(stop_words)
    if pattern:
        out = F.regexp_replace(out, pattern, "")
    out = F.regexp_replace(out, "[0-9]", " ")
    out = F.regexp_replace(out, r" *(?<![\p{L}\p{Nd}_])\p{L}(?![\p{L}\p{Nd}_]) *", " ")
    out = F.regexp_replace(out, r"\p{Punct}", " ")
    return F.regexp_replace(out, r"\s+", " ")


def space_terms(col: Column) -> Column:
    """Pieces of a cleaned text split at spaces, empty pieces dropped."""
    return F.filter(F.split(col, " "), lambda t: t != F.lit(""))


def lexicon_words(col: Column) -> Column:
    """Distinct lower-case words of raw text, split at anything but letters and apostrophes."""
    pieces = F.split(F.lower(F.coalesce(col, F.lit(""))), r"[^\p{L}']+")
    return F.array_distinct(F.filter(pieces, lambda t: t != F.lit("")))


def _quote(literal: str) -> str:
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"
