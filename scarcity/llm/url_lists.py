"""Judging web captures by the URL lists that were in force when they were fetched.

Dated additions and removals become validity intervals. A capture is compared with the entries
whose interval holds its fetch time, so a later change of a list does not alter old verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scarcity.session import cut_lineage

ENTRY_COPIES = 8
MOST_BROADCAST_BYTES = 64 * 2 ** 20
AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)"


def validity(entries: DataFrame) -> DataFrame:
    """``entries (list_name, verdict, pattern, action, listed_at)`` as intervals
    ``[valid_from, valid_to)``, open-ended where ``valid_to`` is null.

    ``action`` is ``add`` or ``remove``. Of changes at one instant the removal holds. Entries
    with a null pattern or time are ignored, repeated ones count once."""
    changes = (entries.where("pattern IS NOT NULL AND listed_at IS NOT NULL AND action IN ('add', 'remove')")
               .select("list_name", "verdict", F.lower("pattern").alias("pattern"), "action", "listed_at")
               .distinct())
    line = Window.partitionBy("list_name", "verdict", "pattern").orderBy("listed_at", "action")
    return (changes.withColumn("valid_to", F.lead("listed_at").over(line))
            .where("action = 'add' AND (valid_to IS NULL OR valid_to > listed_at)")
            .select("list_name", "verdict", "pattern", F.col("listed_at").alias("valid_from"), "valid_to"))


def url_patterns(url: Column, labels: list[int], steps: list[int]) -> Column:
    """The patterns that cover a URL: its host and every parent domain, and the host with every leading
    part of the path (``a.b.org``, ``b.org``, ``org``, ``a.b.org/x``, ``a.b.org/x/y``).

    Only domains of as many labels as ``labels`` names and paths of as many steps as ``steps`` names are
    given, so that a long URL has no more patterns than lists can hold."""
    host = F.lower(F.regexp_extract(url, AUTHORITY, 1))
    names = F.split(host, r"\.")
    path = F.filter(F.split(F.lower(F.regexp_extract(url, PATH, 1)), "/"), lambda s: s != "")

    def up_to(counts: list[int], most: Column) -> Column:
        return F.filter(F.array(*map(F.lit, sorted(counts))).cast("array<int>"), lambda n: n <= most)

    domains = F.transform(up_to(labels, F.size(names)), lambda n: F.array_join(F.slice(names, -n, n), "."))
    paths = F.transform(up_to(steps, F.size(path)), lambda n: F.concat_ws("/", host, F.slice(path, 1, n)))
    return F.when(host != "", F.concat(domains, paths))


def judge(captures: DataFrame, entries: DataFrame, key: str = "capture_id") -> DataFrame:
    """One row per distinct capture ``(key, url, fetched_at)``: ``blocked``, the deciding
    ``pattern``, and the names of all ``lists`` that had an active entry for it.

    The longest active pattern decides, and at equal length ``allow`` wins over ``block``.
    A capture without a matching entry, a host or a fetch time is not blocked.

    Lists of up to MOST_BROADCAST_BYTES are sent to the captures, larger ones joined by a shuffle."""
    listed = cut_lineage(validity(entries))
    slashes = F.size(F.split("pattern", "/")) - 1
    lists = listed.agg(
        F.sum(F.octet_length("pattern") + F.coalesce(F.octet_length("list_name"), F.lit(0)) + 64).alias("bytes"),
        F.collect_set(F.when(slashes == 0, F.size(F.split("pattern", r"\.")))).alias("labels"),
        F.collect_set(F.when(slashes > 0, slashes)).alias("steps")).first()
    small = (lists["bytes"] or 0) <= MOST_BROADCAST_BYTES
    # A host may hold a third of all captures: its entries are copied and its captures dealt out.
    copies = F.lit(1 if small else ENTRY_COPIES)
    listed = listed.withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    if small:
        listed = F.broadcast(listed)
    looked_up = (captures.select(key, "url", "fetched_at",
                                 F.explode_outer(url_patterns(F.col("url"), lists["labels"], lists["steps"])).alias("pattern"))
                 .withColumn("copy", F.pmod(F.xxhash64(key, "url"), copies).cast("int")))
    at = looked_up["fetched_at"]
    active = ((looked_up["pattern"] == listed["pattern"]) & (looked_up["copy"] == listed["copy"])
              & (listed["valid_from"] <= at) & (listed["valid_to"].isNull() | (at < listed["valid_to"])))
    found = looked_up.join(listed, active, "left").select(
        key, "url", "fetched_at", "list_name", listed["verdict"], listed["pattern"])
    decisive = F.max(F.when(F.col("pattern").isNotNull(), F.struct(
        F.length("pattern").alias("length"), (F.col("verdict") == "allow").alias("allowed"), "pattern")))
    return (found.groupBy(key, "url", "fetched_at")
            .agg(decisive.alias("by"), F.array_sort(F.collect_set("list_name")).alias("lists"))
            .select(key, "url", "fetched_at", F.coalesce(~F.col("by.allowed"), F.lit(False)).alias("blocked"),
                    F.col("by.pattern").alias("pattern"), "lists"))
