"""Groups of documents with nearly the same words, by MinHash with tensored tables.

A document is the set of its runs of five words. Sixteen small collections of three
minhashes are computed for each set, and each pair of collections makes the key of a
table, so 48 minhashes serve 120 tables of six. Documents that meet in a table are
candidates; whether they are linked is decided on their full sets.

No step lists the pairs of a group. Copies with equal sets are one node throughout,
a table links its members to one of them, and only candidates that hang together are
compared, in blocks of bounded size, each of which returns a spanning forest.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.arrow_text import mix, windows, with_columns, words
from feedlens.llm.components import connected_components
from feedlens.llm.storage import stored

SHINGLE_WORDS = 5
# A pair of similarity 0.8 meets in no table with a probability of 0.0002, one of 0.85
# of 0.00001.
COLLECTIONS = 16
COLLECTION_SIZE = 3
# Documents and shingles in a block of candidates; a task compares two blocks.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 500_000

# Shingles are told apart by 48 bits, which leaves 16 for the text's place in a slice.
_BITS = np.uint64(48)
_LOW = np.uint64((1 << 48) - 1)


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, and where each text's begin."""
    found, first = windows(words(column), SHINGLE_WORDS)
    text = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(first))
    pairs = np.unique(text << _BITS | found >> np.uint64(16))
    return pairs & _LOW, np.searchsorted(pairs, np.arange(len(column) + 1, dtype=np.uint64) << _BITS)


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each non-empty set that equal sets share."""
    return np.add.reduceat(mix(shingles), first[:-1][np.diff(first) > 0]).view(np.int64)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def signatures(docs: DataFrame) -> DataFrame:
    """Add n_shingles, set_id and collections (null without words) to `docs`."""
    size = COLLECTIONS * COLLECTION_SIZE
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)

    def compute(column: pa.Array) -> list[pa.Array]:
        shingles, first = _sets(column)
        n = np.diff(first)
        ids, keys = np.zeros(len(n), np.int64), np.zeros((len(n), COLLECTIONS), np.uint64)
        if len(shingles):
            begin, some = first[:-1][n > 0], mix(shingles)
            ids[n > 0] = _set_ids(shingles, first)
            for k, factor in enumerate(factors):
                least = np.minimum.reduceat((some ^ factor) * factor, begin)
                keys[n > 0, k % COLLECTIONS] = mix(keys[n > 0, k % COLLECTIONS] + least)
        width = np.arange(len(n) + 1) * COLLECTIONS
        return [pa.array(n.astype(np.int64)), pa.array(ids, mask=n == 0), _lists(keys.view(np.int64).ravel(), width)]

    return with_columns(docs, "text", StructType.fromDDL("n_shingles long, set_id long, collections array<long>"), compute)


def _sharing(nodes: DataFrame) -> DataFrame:
    """What each set shares with others: set_id, by (collection to value), if two or more.

    Two sets meet in a table only if both of its collections agree. So tables are made
    from shared collections alone, and for most sets there are none.
    """
    each = nodes.select("set_id", F.posexplode("collections").alias("i", "value"))
    common = each.groupBy("i", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    entries = F.collect_list(F.struct("i", "value"))
    shared = each.join(common, ["i", "value"]).groupBy("set_id").agg(F.map_from_entries(entries).alias("by"))
    return shared.where(F.size("by") > 1)


def _candidates(nodes: DataFrame) -> DataFrame:
    """Edges between sets that meet in a table: a, b. Each table key links its sets to the least."""
    by = F.col("by")
    tables = F.array(*[
        F.when(by[i].isNotNull() & by[j].isNotNull(), F.xxhash64(F.lit(i), F.lit(j), by[i], by[j]))
        for i, j in combinations(range(COLLECTIONS), 2)
    ])
    keyed = stored(_sharing(nodes).select("set_id", F.explode(F.array_compact(tables)).alias("key")), "tables")
    least = keyed.groupBy("key").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(least, "key").select(F.col("set_id").alias("a"), "b").distinct()


def _full_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The shingles of each set in `members` (set_id, doc_id), made again from one document's text."""

    def compute(column: pa.Array) -> list[pa.Array]:
        shingles, first = _sets(column)
        ids = np.zeros(len(column), np.int64)
        if len(shingles):
            ids[np.diff(first) > 0] = _set_ids(shingles, first)
        return [pa.array(ids), _lists(shingles.view(np.int64), first)]

    picked = docs.select("doc_id", "text").join(members, F.col("doc_id").eqNullSafe(F.col("member_id"))).select("set_id", "text")
    made = with_columns(picked, "text", StructType.fromDDL("made_id long, shingles array<long>"), compute)
    return made.where("set_id = made_id").select("set_id", "shingles").dropDuplicates(["set_id"])


def _can_link(sets: DataFrame, percent: int) -> DataFrame:
    """Drop sets too much of which occurs in no other set for any link."""
    each = sets.select("set_id", F.explode("shingles").alias("shingle"))
    alone = each.groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.count("*").alias("n")).where("n = 1")
    alone = alone.groupBy("set_id").agg(F.count("*").alias("alone"))
    rest = F.size("shingles") - F.coalesce("alone", F.lit(0))
    return sets.join(alone, "set_id", "left").where(100 * rest >= percent * F.size("shingles")).select("set_id", "shingles")


def _linked(percent: int):
    """Compare all sets of a cell and return a spanning forest of the links: a, b."""

    def run(cell: pa.Table) -> pa.Table:
        ids = cell["set_id"].to_numpy()
        column = cell["shingles"].combine_chunks()
        size = np.diff(column.offsets.to_numpy())
        _, shingle, n = np.unique(column.flatten().to_numpy(), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(ids)), size)[n[shingle] > 1]
        place = (np.cumsum(n > 1) - 1)[shingle[n[shingle] > 1]]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        both = np.zeros((len(ids), len(ids)), np.float32)
        strip = 4096
        for at in range(0, int((n > 1).sum()), strip):
            a, b = np.searchsorted(place, [at, at + strip])
            has = np.zeros((len(ids), strip), np.float32)
            has[owner[a:b], place[a:b] - at] = 1
            both += has @ has.T
        link = 100 * both >= percent * (size[:, None] + size[None, :] - both)
        np.fill_diagonal(link, True)
        root = np.arange(len(ids))
        while True:
            least = np.where(link, root[None, :], len(ids)).min(1)
            if (least == root).all():
                break
            root = least
        return pa.table({"a": ids, "b": ids[root]})

    return run


def _cells(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Deal out candidates that hang together: each two blocks of a component meet in one cell."""
    placed = components.withColumnRenamed("node", "set_id").join(sets, "set_id")
    sizes = placed.groupBy("component").agg(F.count("*").alias("n"), F.sum(F.size("shingles")).alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_DOCUMENTS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    placed = placed.join(sizes.select("component", blocks.alias("blocks")), "component")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != own) | (F.col("blocks") == 1))
    placed = placed.withColumn("own", own).withColumn("other", F.explode(others))
    cell = ["component", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")]
    return placed.select(*cell, "set_id", "shingles")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents by similarity: doc_id, n_shingles, component_id, kept, text_id, a row for each row.

    `docs` has doc_id and text; other columns are ignored. Words are parted by white
    space, A-Z lower-cased; a document with fewer than five is one shingle. Two
    documents are linked if the shingles that they share are at least `percent` % of
    those that either has. component_id is the smallest doc_id that links lead to, and
    `kept` marks the document of that id. `text_id` is the xxhash64 of the text, which
    tells documents apart that share an id.

    Null and empty texts have no shingles and are linked with nothing. Documents without
    an id take part; a group of such documents alone has no component_id and is kept.
    """
    signed = stored(signatures(docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))).drop("text"), "signatures")
    nodes = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("member_id"), F.first("collections").alias("collections")
    )
    nodes = stored(nodes, "nodes")
    members = nodes.join(_sharing(nodes), "set_id", "left_semi").select("set_id", "member_id")
    sets = stored(_full_sets(docs, members), "sets")
    sets = stored(_can_link(sets, percent), "sets")
    candidates = connected_components(_candidates(nodes.join(sets, "set_id", "left_semi")))
    cells = _cells(sets, stored(candidates, "candidates")).groupBy("component", "first", "second")
    found = connected_components(cells.applyInArrow(_linked(percent), "a long, b long"))
    found = found.withColumnRenamed("node", "set_id")
    joined = nodes.select("set_id", "member_id").join(found, "set_id", "left")
    joined = stored(joined.withColumn("component", F.coalesce("component", "set_id")), "groups")
    ids = joined.groupBy("component").agg(F.min("member_id").alias("component_id"))
    labels = stored(joined.join(ids, "component").select("set_id", "component_id"), "labels")
    labelled = signed.join(labels, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_id",
    )
