"""Block and allow rules for hosts and paths, applied by a sorted sweep.

With its labels reversed (``www.example.com`` becomes ``com.example.www.``), a
host starts with the key of every rule that fits it, so each rule covers one
interval of the sorted hosts and intervals only ever nest. Sweeping hosts and
rules together in key order, the rules open at a host are, for each number of
labels, the last one started, if it still covers the host: a stack with one
place per depth. The order is dealt out in ranges; what is open at the start
of a range comes from a small table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import ascii_lower, packed, partitions, unpacked
from ledgerlens.llm.scratch import keep

ADDED = ("host", "path", "rule", "verdict")
RULES = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def apply_url_rules(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the rule that decides) and ``verdict``.

    A rule fits its host and all subdomains when the path starts with the
    rule's. The longest that fits decides; of two equally long, the one with
    the longer host. Where none fits, ``rule`` is null and the verdict is
    ``otherwise``. A url that is null or has no ``://`` has an empty host and
    path, which no rule fits. Repeated rules count once, and of rules that
    differ in the verdict only, ``block`` wins. Rules with a null are ignored.
    """
    rules = rules.dropna().groupBy(ascii_lower(F.col("host")).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
    by_host = rules.where("host != ''").groupBy("host").agg(F.collect_list(F.struct("path", "verdict")).alias("paths"))
    starts = by_host.select(
        host_key(F.col("host")).alias("key"), F.struct("host", "paths").alias("opens")
    ).withColumn("depth", F.size(F.split("key", r"\.")) - 1)
    depths = range(1, (starts.agg(F.max("depth")).first()[0] or 0) + 1)

    rows = packed(pages, host=url_host(F.col(url_col)), path=url_path(F.col(url_col)))
    hosts = rows.where("host != ''").select(host_key(F.col("host")).alias("key"), "host").distinct()
    line = hosts.unionByName(starts, allowMissingColumns=True)
    line = line.repartitionByRange(partitions(pages), "key").withColumn("part", F.spark_partition_id())
    line = keep(line, "hosts-and-rules")

    # Keys ascend, so the last rule started at a depth is the greatest one so far.
    def started(depth: int) -> Column:
        return F.max(F.when(F.col("depth") == depth, F.struct("key", "opens")))

    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = line.groupBy("part").agg(F.lit(0).alias("_"), *[started(d).alias(f"last{d}") for d in depths])
    carried = carried.select("part", *[F.max(f"last{d}").over(before).alias(f"carried{d}") for d in depths])
    so_far = Window.partitionBy("part").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = line.select("*", *[started(d).over(so_far).alias(f"here{d}") for d in depths]).where("host is not null")
    stack = [F.coalesce(f"here{d}", f"carried{d}") for d in depths]
    stack = [F.when(F.startswith("key", top["key"]), top["opens"]) for top in stack]
    open_rules = F.filter(F.array(*stack), lambda x: x.isNotNull()) if stack else F.lit(None)
    swept = swept.join(carried, "part").select("host", open_rules.alias("open"))
    if stack:
        swept = swept.where(F.size("open") > 0)
    else:
        swept = swept.select("host", F.array().cast("array<struct<host:string,paths:array<struct<path:string,verdict:string>>>>").alias("open"))

    fitting = F.flatten(
        F.transform(
            "open",
            lambda r: F.transform(
                F.filter(r["paths"], lambda p: F.startswith("path", p["path"])),
                lambda p: F.struct(
                    (F.length(r["host"]) + F.length(p["path"])).alias("long"),
                    F.length(r["host"]).alias("host_long"),
                    F.concat(r["host"], p["path"]).alias("rule"),
                    p["verdict"].alias("verdict"),
                ),
            ),
        )
    )
    judged = rows.join(swept, "host", "left").withColumn("best", F.array_max(fitting))
    judged = judged.select("row", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
    return unpacked(judged, *ADDED)
