"""Count tokens by section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document, and
counts that do not add up to its length. Here each document is encoded once. The
tokens of a byte-level vocabulary cover the text without gaps, so their lengths give
every token's span, and an interval join of these spans with the sections' spans
allots each token. Both lists are sorted, so the join is a binary search.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.arrow_text import with_columns

# How the vocabulary's own tokenizer parts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Who gets a token that spans several sections: that of its first byte or of its last.
CROSSING_RULES = ("first", "last")

# The encoder's pattern matcher gives up on very long inputs, so texts go to it in
# pieces of about this many characters.
PIECE = 100_000
_WORD_END = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
_PARTS = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

_SECTIONS = "array<struct<section:int,start:int,end:int,tokens:int>>"


@lru_cache(1)
def _encoder(ranks_file: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def _encode(encoder, text: str) -> list[int]:
    """The tokens of the whole text, however long.

    No token crosses the places where the split pattern parts a text. A long text is cut
    where white space follows a word, which is such a place. A stretch without one goes
    to the encoder part by part, each of them whole.
    """
    ids: list[int] = []
    at = 0
    while len(text) - at > PIECE:
        gap = _WORD_END.search(text, at + PIECE // 2, at + PIECE)
        if gap:
            ids += encoder.encode_ordinary(text[at : gap.start()])
            at = gap.start()
            continue
        stop = at + PIECE // 2
        while at < stop:
            part = _PARTS.match(text, at)
            ids += encoder._encode_single_piece(part.group())
            at = part.end()
    return ids + encoder.encode_ordinary(text[at:])


def _by_section(text: str, ranks_file: bytes, crossing: str) -> tuple[int, list[tuple]]:
    encoder, sizes = _encoder(ranks_file)
    ids = _encode(encoder, text)
    end = np.cumsum(sizes[np.array(ids, np.int64)])
    data = np.frombuffer(text.encode(), np.uint8)
    # A line break belongs to the line that it ends.
    border = np.concatenate([[0], np.flatnonzero(data[:-1] == 10) + 1]).astype(np.int64)
    place = np.concatenate([[0], end[:-1]]) if crossing == "first" else end - 1
    tokens = np.bincount(np.searchsorted(border, place, "right") - 1, minlength=len(border))
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    edges = chars[np.append(border, len(data))].tolist()
    return len(ids), list(zip(range(len(border)), edges[:-1], edges[1:], tokens.tolist()))


def count_tokens(docs: DataFrame, ranks_file: bytes, crossing: str = "first") -> DataFrame:
    """Add n_tokens and sections to `docs`: the tokens of each text, in all and by line.

    `ranks_file` is the content of a byte-level vocabulary in tiktoken's format.
    `sections` lists the text's lines in order: section (from 0), start and end (in
    characters), tokens. A token over several lines counts for the line of its first
    byte, or with `crossing="last"` of its last, so the tokens of all lines add up to
    n_tokens. A null or empty text has 0 tokens and no sections. Existing columns
    with the added names are replaced, other columns and repeated rows are kept.
    """
    if crossing not in CROSSING_RULES:
        raise ValueError(f"crossing is one of {CROSSING_RULES}, not {crossing!r}")
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks_file)
    added = StructType.fromDDL(f"n_tokens long, sections {_SECTIONS}")
    fields = [("section", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("tokens", pa.int32())]

    def compute(column: pa.Array) -> list[pa.Array]:
        made = [_by_section(t, vocabulary.value, crossing) if t else (0, []) for t in column.to_pylist()]
        return [pa.array([m[0] for m in made], pa.int64()), _as_lists([m[1] for m in made], fields)]

    return with_columns(docs, "text", added, compute)


def _as_lists(rows: list[list[tuple]], fields: list[tuple[str, pa.DataType]]) -> pa.Array:
    flat = np.array([row for many in rows for row in many], np.int64).reshape(-1, len(fields))
    values = pa.StructArray.from_arrays(
        [pa.array(flat[:, i]).cast(kind) for i, (_, kind) in enumerate(fields)], fields=[pa.field(*f) for f in fields]
    )
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), values)


def section_rows(counted: DataFrame) -> DataFrame:
    """One row for each section: doc_id, n_tokens, section, start, end, tokens.

    A document without sections has one row with nulls and 0 tokens.
    """
    rows = counted.select("doc_id", "n_tokens", F.explode_outer("sections").alias("s"))
    return rows.select("doc_id", "n_tokens", "s.section", "s.start", "s.end", F.coalesce("s.tokens", F.lit(0)).alias("tokens"))
