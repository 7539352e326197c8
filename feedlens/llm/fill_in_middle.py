"""Rearrange documents so that a model learns to fill in the middle of a text.

Two cuts part a text into prefix, middle and suffix. Marks go in front of the parts, and
the middle moves to the end (`psm`), or the suffix to the front (`spm`). Either is one
exchange of two neighbouring blocks, done in the text's own buffer by three reversals:
both blocks together, then each by itself. The same rotation, taken back, restores the
text, so nothing but the output and its form is needed to read a document again.

Cuts and forms follow from a hash of the document's id, so a rerun makes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.arrow_text import sliced, with_columns

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = ("plain", "psm", "spm")

_ADDED = "n long, form string, prefix_chars long, middle_chars long, output string"


def _reverse(buffer: bytearray, begin: int, end: int) -> None:
    part = np.frombuffer(buffer, np.uint8)[begin:end]
    half = len(part) // 2
    head = part[:half].copy()
    part[:half] = part[::-1][:half]
    part[len(part) - half :] = head[::-1]


def rotate(buffer: bytearray, begin: int, border: int, end: int) -> None:
    """Exchange the blocks [begin, border) and [border, end) of `buffer` in place."""
    _reverse(buffer, begin, end)
    _reverse(buffer, begin, begin + end - border)
    _reverse(buffer, begin + end - border, end)


def rearrange(text: str, form: str, first: int, second: int) -> str:
    """The text cut after `first` and `second` characters, marked and in the order of `form`."""
    if form == "plain":
        return text
    buffer = bytearray(text.encode())
    begins = np.flatnonzero((np.frombuffer(buffer, np.uint8) & 0xC0) != 0x80)
    first, second = (int(begins[cut]) if cut < len(begins) else len(buffer) for cut in (first, second))
    # From the back, so that the other cut stays where it is.
    for cut, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[cut:cut] = mark
    middle = first + len(PREFIX)
    suffix = second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return buffer.decode()


def restore(output: str, form: str) -> str:
    """The text from which `rearrange` made `output`."""
    if form == "plain":
        return output
    buffer = bytearray(output.encode())
    suffix, middle = buffer.index(SUFFIX), buffer.index(MIDDLE)
    if form == "psm":
        rotate(buffer, suffix, middle, len(buffer))
    else:
        rotate(buffer, 0, buffer.index(PREFIX), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return buffer.decode()


def _draw(doc_id: Column, seed: int, part: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * part + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Add n, form, prefix_chars, middle_chars and output to `docs` (doc_id, text, ...).

    About `percent` of 100 texts are rearranged, `suffix_first` of 100 of them as `spm`.
    `n` counts the text's characters. A null or empty text, and one that already holds a
    mark, stays `plain`: its output is the text (null: empty) and it has no cuts (null).
    Rows that share a doc_id are cut by the same draw, and so are those without one.
    Repeated rows and other columns stay; columns with the added names are replaced.
    """
    added = StructType.fromDDL(_ADDED)
    new = {f.name for f in added}
    docs = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in new])
    text = F.coalesce("text", F.lit(""))
    n = F.char_length(text).cast("long")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(mark.decode()))
    one, two, three, four = (_draw(F.col("doc_id"), seed, part) for part in range(4))
    form = F.when((n == 0) | marked | (three % 100 >= percent), "plain").when(four % 100 < suffix_first, "spm")
    drawn = docs.select(
        "*", F.struct(n.alias("n"), form.otherwise("psm").alias("form"), (one % (n + 1)).alias("a"), (two % (n + 1)).alias("b")).alias("_cut")
    )
    kept = docs.schema.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in sliced(batch, "text"):
                n, form, a, b = piece.column(len(kept)).flatten()
                plain = np.array([f == "plain" for f in form.to_pylist()], bool)
                cuts = np.sort(np.stack([a.to_numpy(), b.to_numpy()]), axis=0)
                output = [
                    rearrange(t or "", f, *cut)
                    for t, f, cut in zip(piece.column("text").to_pylist(), form.to_pylist(), cuts.T.tolist())
                ]
                made = [n, form, pa.array(cuts[0], mask=plain), pa.array(cuts[1] - cuts[0], mask=plain), pa.array(output, pa.string())]
                old = [piece.column(i) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*old, *made], names=[f.name for f in [*kept, *added]])

    return drawn.mapInArrow(run, StructType([*kept, *added]))


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """Add `restored`, the text read back from `output` and `form`.

    A null output gives an empty text. An existing column `restored` is replaced.
    """
    packed = rearranged.withColumn("_packed", F.concat(F.coalesce("form", F.lit("plain")), F.lit(" "), F.coalesce("output", F.lit(""))))

    def compute(column: pa.Array) -> list[pa.Array]:
        parts = (packed.split(" ", 1) for packed in column.to_pylist())
        return [pa.array([restore(output, form) for form, output in parts], pa.string())]

    return with_columns(packed, "_packed", StructType.fromDDL("restored string"), compute).drop("_packed")
