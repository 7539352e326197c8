"""Expressions that tidy labels and derive attributes on dimension rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.parsing import _col, strip_blanks, strip_control

# Upper bounds (inclusive) of the rater age bands.
AGE_BOUNDS = (18, 35, 50)
# Band names of the long per-movie table and of the user dimension.
AGE_LABELS = ("0-18", "19-35", "36-50", "51+")
# Band names of the wide per-title table.
WIDE_AGE_LABELS = ("0-18", "18-35", "35-50", "50+")

# A release year written as a final "(YYYY)" of a title.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)$"


def normalise_label(c: Column | str) -> Column:
    """CR and LF removed, blanks trimmed, lower-cased: `' Negative\\r'` -> `negative`."""
    return F.lower(strip_blanks(F.regexp_replace(_col(c), r"[\r\n]", "")))


def tidy_gender(c: Column | str) -> Column:
    """Blanks stripped and upper-cased; `M` or `F`, anything else NULL."""
    g = F.upper(strip_blanks(_col(c)))
    return F.when(g.isin("M", "F"), g)


def age_band(
    c: Column | str,
    bounds: Sequence[int] = AGE_BOUNDS,
    labels: Sequence[str] = AGE_LABELS,
) -> Column:
    """Upper-inclusive bands with no lower bound; a NULL age has no band.

    The chain deliberately has no `otherwise` for NULL: only a known age above
    the last bound falls into the last band.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one label more than bounds")
    age = _col(c)
    expr = F.when(age <= bounds[0], F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(age <= bound, F.lit(label))
    return expr.when(age > bounds[-1], F.lit(labels[-1]))


def genre_list(c: Column | str) -> Column:
    """Split a `|`-separated genre string into trimmed, non-empty items.

    Order, case and repeats are kept; a NULL or empty string gives an empty list.
    """
    items = F.transform(F.split(_col(c), r"\|"), lambda g: strip_blanks(g))
    return F.coalesce(F.filter(items, lambda g: g != ""), F.array().cast("array<string>"))


def release_year(title: Column | str) -> Column:
    """Year of a final `(YYYY)` in the title stripped of U+0000-U+0020, else NULL."""
    y = F.regexp_extract(strip_control(title), RELEASE_YEAR_PATTERN, 1)
    return F.when(y != "", y.cast("int"))
