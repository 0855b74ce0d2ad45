"""Allow and block rules on host and path prefixes, applied by a sort-merge sweep.

Host labels are reversed and put before the path (``blog.example.org/es/`` becomes
``org.example.blog//es/``), so that everything a rule covers is one interval of the sort
order, and intervals are either nested or apart. One sorted sweep over rules and addresses
then finds the rules around each address:

1. Every rule carries its stack: itself and all rules around it.
2. Rules and addresses are range-partitioned and sorted by key together. The last rule
   before an address, carried over from earlier partitions where needed, is the only one
   whose stack can hold rules around the address.

A rule also fits all subdomains, so an address enters the sweep once for each of its parent
domains. Addresses are made distinct first: a host with a third of all pages is not a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenscope.llm.tables import free_name, materialize, read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Verdict and rule. A rule is a host and the start of a path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def address(url: Column) -> tuple[Column, Column]:
    """Host and path: what follows the first ``://``, up to the query or fragment. Both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return F.translate(part(r"^([^/?#]*)"), UPPER, LOWER), part(r"^[^/?#]*([^?#]*)")


def _sort_key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's sort key with ``stack``: the rules whose key starts this key, longest first."""
    host = F.regexp_extract("rule", r"^([^/]*)", 1)
    path = F.substring("rule", F.length(host) + 1, F.length("rule"))
    keyed = rules.select(_sort_key(F.reverse(F.split(F.translate(host, UPPER, LOWER), r"\.")), path).alias("key"), F.struct(
        F.length("rule").alias("size"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict").alias("rule"))
    keyed = keyed.groupBy("key").agg(F.max("rule").alias("rule"))
    starts = keyed.select(F.col("key").alias("inner"), F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("key"))
    around = F.struct(F.length("key").alias("length"), "key", "rule")
    return starts.join(keyed, "key").groupBy(F.col("inner").alias("key")).agg(F.sort_array(F.collect_list(around), asc=False).alias("stack"))


def _sweep(keys: DataFrame, stacks: DataFrame) -> DataFrame:
    """The innermost rule around each key, for the keys that have one."""
    events = keys.select("key", F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack")).unionByName(stacks)
    placed = materialize(events.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "sweep")
    # One row per partition: the stack that is open at its end, then the one open at its start.
    ends = placed.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("open"))
    entry = ends.select("part", F.last("open", True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("open"))
    so_far = Window.partitionBy("part").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = placed.withColumn("last", F.last("stack", True).over(so_far)).where("stack is null").join(entry, "part", "left")
    around = F.filter(F.coalesce("last", "open"), lambda r: F.startswith("key", r["key"]))
    return swept.select("key", F.get(around, F.lit(0))["rule"].alias("rule")).where("rule is not null")


def apply_url_rules(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """The rows of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace columns of these names.

    ``rules`` has the columns ``rule`` (host and path prefix, such as ``example.org/es/``) and ``verdict``
    (``allow`` or ``block``). A rule fits its host and all subdomains if the path starts with its own. The
    longest rule wins; of two equally long ones the blocking one. Where none fits, ``rule`` is null and the
    verdict is ``otherwise``. This also holds for null and odd urls. Repeated rows stay; an empty table of
    pages or rules is fine.
    """
    host, path = address(F.col(url))
    key, own, fits = (free_name(pages, n) for n in ("host_key", "path_key", "fitting_rule"))
    parsed = pages.withColumns({key: host, own: path})
    stacks = _rule_stacks(rules)
    # Parent domains with more labels than any rule can't match.
    deepest = rules.agg(F.max(F.size(F.split(F.regexp_extract("rule", r"^([^/]*)", 1), r"\.")))).first()[0] or 1
    labels = F.reverse(F.split(key, r"\."))
    parents = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest)))
    entries = parsed.select(key, own).distinct().select(key, own, F.explode(F.transform(parents, lambda n: _sort_key(F.slice(labels, F.lit(1), n), F.col(own)))).alias("key"))
    found = entries.join(_sweep(entries.select("key").distinct(), stacks), "key").groupBy(key, own).agg(F.max("rule").alias(fits))
    judged = parsed.join(found, [key, own], "left")
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return judged.select(*kept, F.col(key).alias("host"), F.col(own).alias("path"), F.col(f"{fits}.rule").alias("rule"), F.coalesce(f"{fits}.verdict", F.lit(otherwise)).alias("verdict"))


def filter_urls(spark, folder: str) -> DataFrame:
    """The verdict on every page's address under the standard rules."""
    rules = spark.createDataFrame(list(RULES), "verdict string, rule string")
    return apply_url_rules(read(spark, folder, "pages").select("page_id", "url"), rules)
