"""URL filter: host and path rules applied in one sorted sweep.

A host written with its labels reversed (``com.example.www.``) begins with the reversed form of every domain
it belongs to, so in sorted order a rule covers one interval of hosts, and intervals either nest or are apart.
URLs and the ends of those intervals are sorted together, by ranges that any number of tasks share; each
interval end carries the stack of rules that hold from there on, and each URL takes the last stack before it.
Of the stack's rules whose path begins the URL's, the longest wins.

NULL and texts without ``://`` have an empty host and path and meet no rule.  Everything is built from
DataFrame functions; a host with any share of the URLs is split like all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_VERDICT = "allow"


def url_host(url: str) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """From behind the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str | Column) -> Column:
    """Labels in reverse, each closed by a dot; ``/`` follows the dot in ASCII and ends a domain's interval."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _stacks(rules: DataFrame) -> DataFrame:
    """Interval ends of the rules' hosts with the rules that hold from there on, longest first."""
    rules = (rules.where("host is not null").select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))  # of two verdicts, block
             .withColumn("key", host_key("host")))
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    above = rules.select("host", F.explode(domains).alias("domain")).distinct()
    rule = F.struct((-F.length(F.concat("host", "path"))).alias("order"), F.concat("host", "path").alias("rule"), "path", "verdict", "host")
    stacks = (above.join(rules.select(F.col("host").alias("domain"), rule.alias("r")), "domain")
              .groupBy("host").agg(F.array_sort(F.collect_list("r")).alias("stack")).withColumn("key", host_key("host")))
    closing = stacks.select(F.expr("concat(substr(key, 1, length(key) - 1), '/')").alias("key"), F.expr("filter(stack, r -> r.host <> host)").alias("stack"))
    return stacks.select("key", "stack").unionByName(closing)


def judge(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every row.

    ``rules`` has ``host``, ``path`` (a prefix; NULL for all paths) and ``verdict``.  ``rule`` is the winning
    rule's host and path, or NULL where none fits and ``default`` is the verdict.
    """
    urls = pages.select(F.col(page_id).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    ends = _stacks(rules)
    stack = dict(ends.dtypes)["stack"]
    rows = (urls.select("page_id", "host", "path", host_key("host").alias("key"), F.lit(None).cast(stack).alias("stack"))
            .unionByName(ends, allowMissingColumns=True).withColumn("is_url", F.col("stack").isNull()))
    # Stored, so that the ranges stay as they are for both readings below.
    swept = stored(rows.repartitionByRange("key", "is_url", "page_id").withColumn("part", F.spark_partition_id()), "url-sweep")
    order = ["key", "is_url"]
    # What holds where a range begins: the last interval end of the ranges before it, one row per range.
    last_end = swept.groupBy("part").agg(F.expr("max_by(stack, if(is_url, null, key))").alias("left"))
    before = last_end.select("part", F.last("left", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    running = F.last("stack", ignorenulls=True).over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    active = swept.withColumn("active", running).where("is_url").join(F.broadcast(before), "part", "left")
    return (active.withColumn("r", F.try_element_at(F.expr("filter(coalesce(active, before), r -> startswith(path, r.path))"), F.lit(1)))
            .select("page_id", "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", F.lit(default)).alias("verdict")))
