"""URL filtering against dated block lists.

List entries say when a domain was added to or removed from a list.  They become validity
intervals, and every capture is judged by the intervals that hold on the day it was fetched: a domain
covers its subdomains, so each parent domain of the capture's host is looked up as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(list, domain, valid_from, valid_to)`` from ``entries(list, domain, action, listed_on)``.

    An ``add`` holds from its day until the next entry of the same list and domain, or for good.  On
    one day, removal wins over addition.  Domains are compared in lower case without outer dots;
    entries without a domain, a day or one of the two actions are ignored.  Repeated entries are
    merged before they are put in order.
    """
    domain = F.lower(F.trim(F.col("domain"), F.lit(". ")))
    daily = (entries.where(F.col("action").isin("add", "remove") & (domain != "") & F.col("listed_on").isNotNull())
             .groupBy(F.coalesce("list", F.lit("")).alias("list"), domain.alias("domain"),
                      F.col("listed_on").cast("date").alias("valid_from"))
             .agg(F.max("action").alias("action")))
    later = Window.partitionBy("list", "domain").orderBy("valid_from")
    return (daily.withColumn("valid_to", F.lead("valid_from").over(later)).where("action = 'add'")
            .select("list", "domain", "valid_from", "valid_to"))


def host_of(url: F.Column) -> F.Column:
    """Lower-case host of a URL without user, port and outer dots; empty if it has none."""
    authority = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#\\\s]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), ":[0-9]*$", "")
    return F.coalesce(F.trim(host, F.lit(".")), F.lit(""))


def filter_urls(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                fetched_col: str = "fetched_at") -> DataFrame:
    """The verdict of the lists on each capture as of its fetch day.

    Returns one row per row of ``captures``: the id, the url, ``host``, ``fetched_on``, ``blocked``, and
    of the longest matching domain (the first by name of list where two tie) ``matched_domain``,
    ``matched_list`` and ``listed_on``.  Captures without a host or a fetch time are not blocked.  With no
    captures the result is empty, with no entries nothing is blocked.

    A host is looked up once per day, however many captures it has.
    """
    seen = captures.select(F.col(id_col), F.col(url_col), host_of(F.col(url_col)).alias("host"),
                           F.col(fetched_col).cast("date").alias("fetched_on"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = (seen.select("host", "fetched_on").where("host != '' and fetched_on is not null").distinct()
             .select("host", "fetched_on", F.explode(parents).alias("domain")))
    active = (asked.join(validity_intervals(entries), "domain")
              .where("valid_from <= fetched_on and (valid_to is null or fetched_on < valid_to)"))
    verdicts = active.groupBy("host", "fetched_on").agg(
        F.min(F.struct((-F.length("domain")).alias("size"), "list", "domain", "valid_from")).alias("entry"))
    return seen.join(verdicts, ["host", "fetched_on"], "left").select(
        id_col, url_col, "host", "fetched_on", F.col("entry").isNotNull().alias("blocked"),
        F.col("entry.domain").alias("matched_domain"), F.col("entry.list").alias("matched_list"),
        F.col("entry.valid_from").alias("listed_on"))
