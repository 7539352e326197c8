"""Find benchmark passages in training documents with suffix arrays.

The words of a shard of documents are sorted by everything that follows them (a
suffix array), and every suffix of the benchmark is looked up in it by binary
search. That gives each verbatim match, its place and its length. A shard is what a
task holds of the documents at a time; the benchmark travels to the tasks in blocks
of bounded size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.arrow_text import NOT_ALPHANUMERIC, Words, with_columns, words

# Characters of benchmark text that are searched for at once; a task holds about ten
# times as many bytes for them.
BENCHMARK_BLOCK = 8 << 20

_MATCHES = "array<struct<item_id:long,start:int,end:int>>"


class Windows(NamedTuple):
    """All benchmark suffixes of one length, as rows of word hashes, and the items they occur in."""

    length: int
    rows: np.ndarray  # distinct, one column for each word
    first: np.ndarray  # items[first[i]:first[i + 1]] hold row i
    items: np.ndarray


def benchmark_windows(item_ids: np.ndarray, text: pa.Array, width: int) -> list[Windows]:
    """The windows of `width` words of all items; an item with fewer words is one window."""
    of = words(text, NOT_ALPHANUMERIC)
    count = np.diff(of.first)
    found = []
    for length in np.unique(np.minimum(count, width)):
        own = np.flatnonzero(np.minimum(count, width) == length)
        if not length:
            continue
        n = count[own] - length + 1
        begin = np.repeat(of.first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        rows, place = np.unique(of.ids[begin[:, None] + np.arange(length)], axis=0, return_inverse=True)
        pairs = np.unique(np.stack([place.ravel(), np.repeat(item_ids[own], n)], 1), axis=0)
        first = np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))
        found.append(Windows(int(length), rows, first, pairs[:, 1]))
    return found


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the `depth` or more symbols that begin there (by prefix doubling)."""
    _, rank = np.unique(symbols, return_inverse=True)
    rank, reach = rank.astype(np.int64) + 1, 1
    while reach < depth:
        behind = np.zeros_like(rank)
        behind[:-reach] = rank[reach:]
        _, rank = np.unique(rank * (len(rank) + 2) + behind, return_inverse=True)
        rank, reach = rank.astype(np.int64) + 1, reach * 2
    return np.argsort(rank, kind="stable")


def _side(symbols: np.ndarray, order: np.ndarray, rows: np.ndarray, right: bool) -> np.ndarray:
    """Binary search of all rows at once: how many suffixes sort before each (right: or start with it)."""
    length = rows.shape[1]
    padded = np.concatenate([symbols, np.zeros(length, symbols.dtype)])
    low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(order))
    while (active := low < high).any():
        middle = (low + high) // 2
        suffix = padded[order[np.minimum(middle, len(order) - 1)][:, None] + np.arange(length)]
        differs = suffix != rows
        at = differs.argmax(1)
        each = np.arange(len(rows))
        before = np.where(differs.any(1), suffix[each, at] < rows[each, at], right)
        low = np.where(active & before, middle + 1, low)
        high = np.where(active & ~before, middle, high)
    return low


def _matches(of: Words, sought: list[Windows], known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, item, first word and end of every maximal verbatim match."""
    # A match lies in a run of words that the benchmark uses, so only these are sorted.
    at = np.minimum(np.searchsorted(known, of.ids), len(known) - 1)
    used = known[at] == of.ids
    text = np.repeat(np.arange(len(of.first) - 1), np.diff(of.first))
    breaks = np.flatnonzero(np.diff(used, prepend=False) | np.diff(text, prepend=-1).astype(bool))
    size = np.diff(np.append(breaks, len(of.ids)))
    run = used[breaks] & (size >= min(w.length for w in sought)) if len(breaks) else np.zeros(0, bool)
    begin, size = breaks[run], size[run]
    # Runs are set end to end, each followed by a 0, which no word has.
    place = np.repeat(begin - np.cumsum(size + 1) + size + 1, size + 1) + np.arange((size + 1).sum())
    symbols = np.append(at + 1, 0)[place]
    symbols[np.cumsum(size + 1) - 1] = 0
    found = []
    if len(symbols):
        order = suffix_array(symbols, max(w.length for w in sought))
        for w in sought:
            rows = np.searchsorted(known, w.rows) + 1
            low, high = _side(symbols, order, rows, False), _side(symbols, order, rows, True)
            n = high - low
            row = np.repeat(np.arange(len(n)), n)
            start = place[order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]]
            items = np.diff(w.first)[row]
            item = w.items[np.repeat(w.first[row] - np.cumsum(items) + items, items) + np.arange(items.sum())]
            start = np.repeat(start, items)
            found.append(np.stack([text[start], item, start, start + w.length], 1))
    every = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    return _joined(every)


def _joined(spans: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unite spans of the same text and item that overlap or touch: text, item, start, end."""
    text, item, start, end = spans[np.lexsort((spans[:, 2], spans[:, 1], spans[:, 0]))].T
    group = np.cumsum(np.diff(text, prepend=-1).astype(bool) | np.diff(item, prepend=0).astype(bool))
    apart = group * (end.max(initial=0) + 2)
    reach = np.maximum.accumulate(end + apart)
    new = start + apart > np.concatenate([[-1], reach[:-1]])
    last = np.append(new[1:], True)
    return text[new], item[new], start[new], (reach - apart)[last[: len(new)]]


def _search(docs: DataFrame, sought: list[Windows], matches: str) -> DataFrame:
    """Add n_words and the matches with the windows of one block of the benchmark."""
    known = np.unique(np.concatenate([w.rows.ravel() for w in sought])) if sought else np.zeros(0, np.uint64)
    block = docs.sparkSession.sparkContext.broadcast((sought, known))
    fields = [pa.field("item_id", pa.int64()), pa.field("start", pa.int32()), pa.field("end", pa.int32())]

    def compute(column: pa.Array) -> list[pa.Array]:
        sought, known = block.value
        of = words(column, NOT_ALPHANUMERIC)
        none = (np.zeros(0, np.int64),) * 4
        text, item, start, end = _matches(of, sought, known) if sought and len(of.ids) else none
        start, end = start - of.first[text], end - of.first[text]
        spans = pa.StructArray.from_arrays([pa.array(item), pa.array(start).cast("int32"), pa.array(end).cast("int32")], fields=fields)
        first = np.searchsorted(text, np.arange(len(column) + 1)).astype(np.int32)
        return [pa.array(np.diff(of.first).astype(np.int64)), pa.ListArray.from_arrays(first, spans)]

    return with_columns(docs, "text", StructType.fromDDL(f"n_words long, `{matches}` {_MATCHES}"), compute)


def find_matches(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Add n_words and matches to `docs`: where its text repeats `width` or more words of an item.

    `benchmark` has item_id and text. Words are the longest runs of digits, ASCII
    letters (in any case) and non-ASCII characters. An item of fewer than `width`
    words is matched as a whole; one without words never. `matches` has one entry for
    each item and passage: item_id, and start and end in words; passages that overlap
    or touch count as one. A null text has no words. Items that repeat their id are
    matched one by one under it; items without an id are left out. Existing columns
    with the added names are replaced, other columns and repeated rows are kept.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BENCHMARK_BLOCK) or 1
    parts = [f"_matches_{k}" for k in range(blocks)]
    for k, part in enumerate(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        text = own["text"].combine_chunks()
        docs = _search(docs, benchmark_windows(own["item_id"].to_numpy(), text, width), part)
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in {"matches", *parts}]
    return docs.select(*kept, F.concat(*parts).alias("matches"))


def words_hit(matches: Column) -> Column:
    """Number of words inside any of the matches."""
    spans = F.sort_array(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    fresh = lambda sum_, m: F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], sum_["reach"]))
    total = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach")),
        lambda sum_, m: F.struct(
            (sum_["hit"] + fresh(sum_, m)).alias("hit"), F.greatest(sum_["reach"], m["end"]).alias("reach")
        ),
    )
    return total["hit"].cast("long")
