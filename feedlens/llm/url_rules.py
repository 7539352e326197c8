"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is written with its labels reversed (`news.example.org` becomes
`org.example.news.`), so a host and all its subdomains form one interval of sorted
keys. A sweep over the sorted rule borders keeps the stack of rules that are open,
its level being the number of open intervals, and cuts the key space into segments
that each have one innermost rule. Pages and segments are then sorted together, and
each page takes the rule of the segment before it. Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import stored

# Parts a key's path from its host; sorts before every character of a URL.
_GAP = "\x01"


def url_host(url: Column) -> Column:
    """After the first `://` up to `/`, `?` or `#`, in lower case (A-Z); else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(_lower(host), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_segments(rules: DataFrame) -> DataFrame:
    """Cut the sorted keys into segments with one innermost rule each: key, top (null: none).

    `rules` has host, path and verdict. Of rules for the same host and path, the
    greatest verdict by name holds, so `block` beats `allow`. Rules without a host
    or with a null path are ignored.
    """
    rules = rules.groupBy(_lower(F.col("host")).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.where("host != '' and path is not null")
    rule = F.struct(F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"))
    lowest = F.concat("path", F.lit(_GAP), _host_key(F.col("host")))
    # '/' is the character after '.', so this is the first key behind all subdomains.
    highest = F.regexp_replace(lowest, r"\.$", "/")
    borders = rules.select("path", lowest.alias("key"), F.lit(1).alias("change"), rule.alias("opened")).unionAll(
        rules.select("path", highest, F.lit(-1), F.when(F.lit(False), rule))
    )
    so_far = Window.partitionBy("path").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    borders = borders.withColumn("level", F.sum("change").over(so_far))
    stack = Window.partitionBy("path", "level").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    top = F.last("opened", ignorenulls=True).over(stack)
    return borders.select("key", F.when(F.col("level") > 0, top).alias("top"))


def _with_segment(keys: DataFrame, segments: DataFrame) -> DataFrame:
    """Give each row of `keys` the `top` of the last segment that begins at or before its key.

    All rows are sorted by key over the whole cluster. Inside a partition the last
    segment seen is carried forward; what earlier partitions leave behind is one row
    for each partition.
    """
    mark = F.struct("top")
    rows = keys.withColumn("mark", F.when(F.lit(False), F.struct(F.lit(None).cast(segments.schema["top"].dataType).alias("top"))))
    borders = segments.select("key", *[F.lit(None).cast(keys.schema[c].dataType).alias(c) for c in keys.columns if c != "key"], mark.alias("mark"))
    rows = rows.select("key", *[c for c in rows.columns if c != "key"]).unionAll(borders)
    rows = rows.withColumn("is_key", F.col("mark").isNull())
    part = F.spark_partition_id().alias("part")
    # The other columns part rows that share a key, of which one host can have many.
    rows = rows.repartitionByRange("key", "is_key", *[c for c in keys.columns if c != "key"])
    rows = stored(rows.select("*", part), "sorted-urls")
    latest = F.max(F.when(~F.col("is_key"), F.struct("key", "mark")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left = rows.groupBy("part").agg(latest["mark"].alias("latest"))
    left = left.select("part", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    here = Window.partitionBy("part").orderBy("key", "is_key").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("mark", F.last("mark", ignorenulls=True).over(here)).where("is_key")
    found = F.coalesce("mark", "carried")["top"]
    return rows.join(F.broadcast(left), "part").select(*keys.columns, found.alias("top"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to `pages`, which has url and any other columns.

    A rule fits a URL if its host is the URL's or a parent domain of it and the
    URL's path starts with the rule's. The longest rule wins, then the one with the
    longer host; without one, `rule` is null and the verdict is `otherwise`. A URL
    that is null or has no `://` has an empty host and path and fits no rule.
    Existing columns with the added names are replaced; repeated rows are kept.
    """
    added = ["host", "path", "rule", "verdict"]
    given = [pages[f"`{c}`"] for c in pages.columns if c.lower() not in added]
    urls = pages.select(*given, url_host(pages["url"]).alias("host"), url_path(pages["url"]).alias("path"))
    # A rule's path is a prefix of the URL's, so each length in use gives one key. No
    # URL is looked up twice, however often it occurs.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None)
    starts = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in lengths]).cast("array<string>"))
    keys = urls.select("host", "path").where("host != ''").distinct().select("*", F.explode(starts).alias("start"))
    keys = keys.select("host", "path", F.concat("start", F.lit(_GAP), _host_key(F.col("host"))).alias("key"))
    fitting = _with_segment(keys, rule_segments(rules)).where("top is not null")
    longest = F.max_by("top", F.struct(F.length("top.rule"), "top.host_length"))
    verdicts = fitting.groupBy("host", "path").agg(longest.alias("top")).select("host", "path", "top.rule", "top.verdict")
    judged = urls.join(stored(verdicts, "verdicts"), ["host", "path"], "left")
    return judged.select(
        *[c for c in urls.columns], "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")
    )
