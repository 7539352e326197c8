"""Expressions for review text: cleaning, tokenising and spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.parsing import _col

# Characters a cleaned review keeps, as the inside of a character class: ASCII a-z, the
# Latin block U+00E0-U+1EF9 (which holds the Vietnamese letters) and whitespace. Anything
# else is deleted, not replaced by a space, so "Wi-Fi" becomes "wifi".
KEPT_CHARACTERS = r"a-z\x{E0}-\x{1EF9}\s"
WHITESPACE_RUN = r"\s+"


def clean_review(c: Column | str, kept: str = KEPT_CHARACTERS) -> Column:
    """Lower-case (Unicode, no normalisation) and delete characters outside the class `kept`."""
    return F.regexp_replace(F.lower(_col(c)), f"[^{kept}]", "")


def review_tokens(
    c: Column | str, separator: str = WHITESPACE_RUN, kept: str = KEPT_CHARACTERS
) -> Column:
    """Array of the tokens of a review: cleaned, split at the pattern `separator`, no empty pieces.

    A separator other than white space must be in `kept`, as cleaning comes first. A NULL review gives an empty array, so `explode` yields no rows for it.
    """
    pieces = F.split(clean_review(c, kept), separator)
    return F.coalesce(
        F.filter(pieces, lambda w: w != ""), F.array().cast("array<string>")
    )


def normalise_spacing(c: Column | str) -> Column:
    """Lower-case, collapse whitespace runs to one space and trim whitespace."""
    collapsed = F.regexp_replace(F.lower(_col(c)), WHITESPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
