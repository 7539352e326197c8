"""Text sinks: ordered reports and tab-separated tables.

Reports are written with `write.text` from one string column. Header and trailer
lines are rows of the same DataFrame with a section number (0 header, 1 body,
2 and on trailer), so one distributed sort orders all of them and Spark writes the
sorted ranges to part files in order. Nothing is quoted or escaped, and NULL
fields are printed explicitly instead of being skipped.

Numbers are formatted with `format_string`, which rounds half-up on the decimal
value (4.25 prints as 4.3 at one decimal).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_HEADER, SECTION_BODY, SECTION_TRAILER = 0, 1, 2


@dataclass(frozen=True)
class SortKey:
    """A report sort key: value, direction and where NULLs go."""

    value: Column
    descending: bool = False
    nulls_first: bool | None = None

    def on(self, c: Column) -> Column:
        first = (not self.descending) if self.nulls_first is None else self.nulls_first
        if self.descending:
            return c.desc_nulls_first() if first else c.desc_nulls_last()
        return c.asc_nulls_first() if first else c.asc_nulls_last()


def key(value: Column | str, descending: bool = False, nulls_first: bool | None = None) -> SortKey:
    """Sort key; by default NULLs sort first ascending and last descending."""
    v = F.col(value) if isinstance(value, str) else value
    return SortKey(v, descending, nulls_first)


def fmt_number(c: Column | str, decimals: int, null: str = "null") -> Column:
    """`%.<d>f` of a number with half-up rounding; NULL prints as `null`.

    Rounding to 12 decimals first takes out what adding doubles leaves in the last
    digits, so a mean of exactly 3.25005 prints as 3.2501.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), null).otherwise(F.format_string(f"%.{decimals}f", F.round(c, 12)))


def fmt_text(c: Column | str, null: str = "null") -> Column:
    """A field as text; NULL prints as `null`."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(null))


def ordered_lines(
    body: DataFrame,
    line: Column,
    order: Sequence[SortKey] = (),
    header: str | None = None,
    trailer: DataFrame | None = None,
    trailer_line: Column | Sequence[Column] | None = None,
) -> DataFrame:
    """value: `line` of every body row sorted by `order`, with optional header and trailer.

    `trailer` holds zero or more rows formatted by `trailer_line`; with no rows,
    there is no trailer line. Several formats give a line each, in their order.
    """
    names = [f"_k{i}" for i in range(len(order))]
    parts = body.select(
        F.lit(SECTION_BODY).alias("_section"),
        *[k.value.alias(n) for k, n in zip(order, names)],
        line.alias("value"),
    )
    blanks = [F.lit(None).cast(f.dataType).alias(f.name) for f in parts.schema.fields[1:-1]]
    if header is not None:
        head = body.sparkSession.range(1).select(
            F.lit(SECTION_HEADER).alias("_section"), *blanks, F.lit(header).alias("value")
        )
        parts = head.unionByName(parts)
    if trailer is not None and trailer_line is not None:
        for i, text in enumerate([trailer_line] if isinstance(trailer_line, Column) else trailer_line):
            tail = trailer.select(F.lit(SECTION_TRAILER + i).alias("_section"), *blanks, text.alias("value"))
            parts = parts.unionByName(tail)
    if order:
        sort = [F.col("_section")] + [k.on(F.col(n)) for k, n in zip(order, names)]
        return parts.orderBy(*sort).select("value")
    # Unordered output keeps its partitions: a union lists the header's
    # partition first and the trailer's last, and part files follow
    # partition order, so no sort (which would put every row of a single
    # section key into one task) is needed.
    return parts.select("value")


def write_lines(
    body: DataFrame, path: str, line: Column, order: Sequence[SortKey] = (), single_file: bool = False
) -> None:
    """Write the `ordered_lines` of a table as text, replacing an output at `path`."""
    out = ordered_lines(body, line, order)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def tsv_line(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Tab-joined fields of `columns` (all by default); NULL prints as empty."""
    cols = columns or df.columns
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def write_tsv(
    df: DataFrame,
    path: str,
    order: Sequence[SortKey] = (),
    columns: Sequence[str] | None = None,
    single_file: bool = False,
) -> None:
    """Headerless tab-separated text of `columns`, sorted by `order` when given."""
    write_lines(df, path, tsv_line(df, columns), order, single_file=single_file)


def read_tsv(spark, path: str, schema: str) -> DataFrame:
    """Read a headerless tab-separated output back with an explicit schema, no quoting."""
    return spark.read.schema(schema).option("sep", "\t").option("quote", "").csv(path)
