"""Exact top-k search by inner product, without an index and without a sort of all scores.

Every query is scored against every vector. The k-th best score of a query is
located first: histograms of all scores, summed over the cluster, name the bucket
that holds it, and further scans refine that bucket until it is a single score.
A last scan keeps the scores from there up and breaks ties by the smaller id.

The work is dealt out as a grid: blocks of queries meet groups of vectors, so a
task holds one bounded block of each and no task sees a whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import stored

# Queries in a block, vectors in a group, and vectors scored at once in a task.
QUERY_BLOCK = 2048
VECTOR_GROUP = 32768
_STRIP = 2048
# Bits of the score that each scan leaves open; the last scan must leave none.
REFINEMENT = (10, 0)
# Sums below this are exact in double precision.
_EXACT = 2.0**53
_LONG = np.iinfo(np.int64)


def quantised(vector: F.Column, scale: int) -> F.Column:
    """floor(scale * x) of each component; null for a vector with a null or non-finite one."""
    x = F.transform(vector, lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~bad, F.transform(x, lambda v: F.floor(v * scale).cast("double")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; sums outside the range of a long end at its limits."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < _EXACT:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(vectors).T, _LONG.min, _LONG.max).astype(np.int64)


def _strips(queries: pa.Table, vectors: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Scores of all queries against a strip of vectors, with a mask of the pairs that count."""
    width = len(queries["vector"][0])
    q, qid = _matrix(queries["vector"].combine_chunks(), width), queries["id"].to_numpy()
    v, vid = _matrix(vectors["vector"].combine_chunks(), width), vectors["id"].to_numpy()
    for at in range(0, len(vid), _STRIP):
        strip = vid[at : at + _STRIP]
        yield _scores(q, v[at : at + _STRIP]), strip, qid[:, None] != strip[None, :]


def _kth(values: np.ndarray, valid: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest valid value in each row, or the least long where there are fewer."""
    values = np.where(valid, values, _LONG.min)
    if values.shape[1] <= k:
        return np.full((len(values), 1), _LONG.min)
    return np.partition(values, -k, axis=1)[:, -k, None]


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, scale: int = 256, parallelism: int = 48
) -> DataFrame:
    """The `k` best vectors of each query: query_id, rank (from 1), vec_id, score.

    Both tables have `vec_id` and `embedding` (other columns are ignored). A score
    is the inner product of the components, each taken as floor(scale * x).

    * A query never meets rows of its own id; with fewer than `k` others it gets all.
    * Equal scores rank by the smaller vec_id. Repeated vectors each count.
    * A query id that repeats is searched once, for its least vector.
    * Rows without an id, and vectors that are null, empty or hold a null or
      non-finite component, take no part. Vectors meet only those of their length.
    * An empty table gives an empty result.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(
            F.col("vec_id").cast("long").alias("id"), quantised(F.col("embedding"), scale).alias("vector")
        )
        return rows.where("id is not null and size(vector) > 0").withColumn("width", F.size("vector"))

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.withColumn("width", F.size("vector"))
    given = usable(vectors)
    n_queries, n_vectors = asked.count(), given.count()
    blocks = -(-n_queries // QUERY_BLOCK) or 1
    groups = max(-(-n_vectors // VECTOR_GROUP), -(-parallelism // blocks))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # A row's place follows from its id, or from its vector where many rows share one id.
    given = given.withColumn("group", F.pmod(F.xxhash64("id", "vector"), F.lit(groups)).cast("int"))
    given = given.select("id", "vector", "width", "group", everywhere(blocks).alias("block"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    cell = ["width", "block", "group"]
    vector_cells = given.groupBy(*cell)

    def scan(state: DataFrame, run, schema: str) -> DataFrame:
        placed = state.withColumn("group", everywhere(groups))
        return placed.groupBy(*cell).cogroup(vector_cells).applyInArrow(run, schema)

    # bucket: the score range known to hold the k-th best; open: ranks still to fill from it.
    state = asked.withColumns({"bucket": F.lit(0).cast("long"), "open": F.lit(k)})
    before = 63
    for bits in REFINEMENT:
        counted = scan(state, _histogram(k, before, bits), "id long, width int, bucket long, n long")
        counted = counted.groupBy("id", "width", "bucket").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("id", "width").orderBy(F.desc("bucket"))
        counted = counted.withColumn("above", F.sum("n").over(down) - F.col("n"))
        found = state.select("id", "width", "open").join(counted, ["id", "width"])
        found = found.where("above < open").groupBy("id", "width").agg(
            F.min("bucket").alias("bucket"), F.min(F.col("open") - F.col("above")).cast("int").alias("open")
        )
        state = stored(asked.join(found, ["id", "width"]), "top-k")
        before = bits
    best = scan(state, _candidates(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def _histogram(k: int, before: int, bits: int):
    """Counts of scores by bucket, inside the bucket each query has reached so far.

    Buckets below a strip's own k-th best cannot hold the k-th best of all, so a
    strip sends none of them.
    """
    schema = pa.schema([("id", pa.int64()), ("width", pa.int32()), ("bucket", pa.int64()), ("n", pa.int64())])

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return schema.empty_table()
        ids, reached = queries["id"].to_numpy(), queries["bucket"].to_numpy()[:, None]
        parts = []
        for score, _, valid in _strips(queries, vectors):
            bucket = score >> bits
            if before < 63:
                valid &= (score >> before) == reached
            row, at = np.nonzero(valid & (bucket >= _kth(bucket, valid, k)))
            pairs, n = np.unique(np.stack([row, bucket[row, at]], 1), axis=0, return_counts=True)
            width = np.full(len(n), len(queries["vector"][0]), np.int32)
            parts.append(pa.table([ids[pairs[:, 0]], width, pairs[:, 1], n], schema=schema))
        return pa.concat_tables(parts)

    return run


def _candidates(k: int):
    """Each query's scores above its k-th best, and the smallest ids among those equal to it."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return schema.empty_table()
        ids, least = queries["id"].to_numpy(), queries["bucket"].to_numpy()[:, None]
        parts = []
        for score, strip, valid in _strips(queries, vectors):
            row, at = np.nonzero(valid & (score >= least))
            vec, score = strip[at], score[row, at]
            best = np.lexsort((vec, ~score, row))  # ~: the greatest first
            first = np.searchsorted(row[best], row[best])
            best = best[np.arange(len(best)) - first < k]
            parts.append(pa.table([ids[row[best]], vec[best], score[best]], schema=schema))
        return pa.concat_tables(parts)

    return run
