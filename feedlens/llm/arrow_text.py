"""Vectorised word access for Arrow text columns, and the glue that runs it in Spark tasks.

Operators that look at every word of every text work on the UTF-8 bytes of a
whole column at once. Words are named by 64-bit hashes: two different words share
one with a probability of about 2**-64, which the operators treat as never.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Text bytes handled at once; numpy needs about 40 bytes for each of them.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15

# Bytes that part words. White space: blank and \x09-\x0D.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Every ASCII character but digits and letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """The words of a column: `ids[first[i]:first[i + 1]]` are those of text i."""

    ids: np.ndarray  # uint64 hash of each word, ASCII letters lower-cased
    start: np.ndarray  # byte positions in the column's data
    end: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(1)
def _byte_codes() -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    letters[65:91] += np.uint64(32)
    return mix(letters + np.uint64(_BASE))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        factors = np.full(n + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the position where each text starts (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def words(column: pa.Array, parting: np.ndarray = WHITE_SPACE, stem: int = 0) -> Words:
    """Find and hash all words: the longest runs of bytes that `parting` does not mark.

    With `stem`, only the first so many bytes of each word count.
    """
    data, at = text_bytes(column)
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~parting[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True  # a text's end parts words as well
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    size = 1 << max(16, int(n).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * power[:n], out=total[1:])
    last = np.minimum(end, start + stem) if stem else end
    ids = mix((total[last] - total[start]) * inverse[start])
    return Words(ids, start, end, np.searchsorted(start, at))


def windows(of: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `width` consecutive words, and where each text's begin.

    A text of fewer words has one, made of all of them; a text without words none.
    """
    count = np.diff(of.first)
    n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    text = np.repeat(np.arange(len(n)), n)
    begin = of.first[text] + np.arange(first[-1]) - first[text]
    stop = of.first[text + 1]
    found = np.zeros(len(begin), np.uint64)
    padded = np.concatenate([of.ids, np.zeros(1, np.uint64)])
    for k in range(width):
        word = np.where(begin + k < stop, padded[np.minimum(begin + k, len(of.ids))], np.uint64(0))
        found = mix(found * np.uint64(_BASE) + word + np.uint64(1))
    return found, first


def sliced(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about `SLICE_BYTES` of text, or one long text."""
    _, at = text_bytes(batch.column(text))
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def with_columns(
    df: DataFrame,
    text: str,
    added: StructType,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Add the columns of `added`, which `compute` makes from the column `text`.

    Rows stay as they are; an existing column with an added name is replaced.
    """
    new = {f.name.lower() for f in added}
    df = df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in new or c == text])
    kept = [f for f in df.schema if f.name.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in sliced(batch, text):
                made = compute(piece.column(text))
                old = [piece.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays(
                    [*old, *made], names=[*(f.name for f in kept), *added.names]
                )

    return df.mapInArrow(run, StructType([*kept, *added.fields]))
