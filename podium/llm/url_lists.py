"""Judges page captures by the list entries that were in force when each page was fetched.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import materialize


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and closing dot; NULL if it has none.

    IPv6 addresses keep their brackets.
    """
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[0-9a-f:.]+\]|[^/:?#\s\[\]]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and all domains above it: ``a.b.org``, ``b.org``, ``org``. An IP address has none above it."""
    labels = F.split(host, r"\.")
    return F.when(host.rlike(r"^\[|^[0-9.]+$"), F.array(host)).otherwise(
        F.transform(labels, lambda label, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list, domain, valid_from, valid_to) from dated changes (list, domain, listed, since).

    ``listed`` tells whether the domain joins the list or leaves it at ``since``; an entry holds
    until its next change, or for good (``valid_to`` NULL). Of changes at one moment, leaving
    counts. Changes with a NULL are ignored.
    """
    moments = (
        changes.select("list", F.lower("domain").alias("domain"), "listed", "since").dropna()
        .groupBy("list", "domain", "since").agg(F.min("listed").alias("listed"))
    )
    following = Window.partitionBy("list", "domain").orderBy("since")
    return (
        moments.withColumn("valid_to", F.lead("since").over(following)).where("listed")
        .select("list", "domain", F.col("since").alias("valid_from"), "valid_to")
    )


def judge_captures(
    captures: DataFrame, changes: DataFrame, key: str = "page_id", url: str = "url", fetched: str = "fetched"
) -> DataFrame:
    """(key, host, fetched, blocked, list, domain, valid_from) for every capture.

    A capture is blocked if its host or a domain above it was listed when the page was fetched. The
    most specific entry is named, of those the latest. Captures without a host or time are not
    blocked. Lists meet each host once, not each capture, so a host with many captures only meets
    its own short row of intervals, in a join that Spark can split.
    """
    rows = captures.select(key, host_of(F.col(url)).alias("host"), F.col(fetched).alias("fetched"))
    hosts = rows.select("host").where("host is not null").distinct()
    entries = hosts.select("host", F.explode(domains_of(F.col("host"))).alias("domain")).join(
        validity_intervals(changes), "domain")
    entry = F.struct(F.length("domain").alias("depth"), "valid_from", "valid_to", "list", "domain")
    by_host = materialize(
        entries.groupBy("host").agg(F.reverse(F.array_sort(F.collect_list(entry))).alias("entries")), "listed-hosts")
    moment = F.col("fetched")
    judged = rows.join(by_host, "host", "left").withColumn("entry", F.get(F.filter("entries", lambda e: (
        (e["valid_from"] <= moment) & (e["valid_to"].isNull() | (moment < e["valid_to"])))), F.lit(0)))
    return judged.select(
        key, "host", "fetched", F.col("entry").isNotNull().alias("blocked"), "entry.list", "entry.domain", "entry.valid_from")
