"""Resolve not-modified captures of a web archive to the full response they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a not-modified answer may update on the stored response.
UPDATABLE = ("cache-control", "content-location", "date", "etag", "expires", "vary")

# Captures of one address are compared within spans of so many seconds; older spans are seen as one row each.
SPAN_SECONDS = 6 * 3600


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, default port, fragment, tracking parameters or closing slash."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)", 1)),
                            r"^www\d*\.|:(80|443)?$", "")
    host = F.regexp_replace(host, r":(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*([^#]*)", 1), r"\s+$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^([^?]*)", 1), r"/+$", "")
    pairs = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~p.rlike(r"(?i)^(utm_\w+|gclid|fbclid|ref|sessionid)(=|$)"))
    query = F.array_join(F.array_sort(pairs), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _header(headers: Column, name: str) -> Column:
    return F.try_element_at(F.transform(F.filter(headers, lambda h: F.lower(h["name"]) == name), lambda h: h["value"]), F.lit(1))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit with the latest earlier full response of its address, if the two agree.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or ``revisit``), ``status``,
    ``digest`` of the payload and ``headers`` (array of ``name``, ``value``). The join is as of the revisit's time:
    within a span of ``SPAN_SECONDS`` by a running maximum, across spans through one latest response per span, so that
    an address holding a large share of the archive is worked on in many tasks.

    The two agree when their entity tags are equal (weak marks aside), without tags on both sides their
    last-modified headers, and without those their digests. The merged headers
    are the response's, with those that a not-modified answer may update taken from the revisit.

    Returns per revisit ``record_id``, ``url_key``, ``source_id`` (the response, also when it disagrees),
    ``outcome`` (``resolved``, ``changed``, ``unverified``: nothing to compare, ``missing``: no earlier response),
    ``status`` and ``headers`` (of the resolved response, else null). Only responses with a 2xx status count.
    A null url or time matches nothing. Of responses at one time the largest id counts. Repeated rows stay repeated.
    An empty table gives no rows.
    """
    rows = records.select(
        "record_id", canonical_url(F.col("url")).alias("url_key"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"), "kind", "status", "digest",
        F.coalesce("headers", F.array().cast(records.schema["headers"].dataType)).alias("headers"))
    rows = rows.withColumn("span", F.floor(F.col("at") / (SPAN_SECONDS * 1_000_000)))
    is_full = (F.col("kind") == "response") & F.col("status").between(200, 299) & F.col("at").isNotNull()
    full = F.struct("record_id", "status", "digest", "headers")
    age = F.when(is_full, F.struct("at", "record_id"))

    known = rows.where("url_key IS NOT NULL AND at IS NOT NULL")
    per_span = known.groupBy("url_key", "span").agg(F.max_by(full, age).alias("latest"))
    earlier = Window.partitionBy("url_key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_span.select("url_key", "span", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    before = Window.partitionBy("url_key", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = known.withColumn("near", F.max_by(full, age).over(before)).where("kind = 'revisit'").join(
        carried, ["url_key", "span"]).withColumn("source", F.coalesce("near", "carried")).drop("near", "carried")
    lost = rows.where("kind = 'revisit' AND (url_key IS NULL OR at IS NULL)")
    matched = found.unionByName(lost, allowMissingColumns=True)

    source = F.col("source")
    tag = [F.regexp_replace(_header(h, "etag"), "^W/", "") for h in (F.col("headers"), source["headers"])]
    changed = [_header(h, "last-modified") for h in (F.col("headers"), source["headers"])]
    agree = F.coalesce(tag[0] == tag[1], changed[0] == changed[1], F.col("digest") == source["digest"])
    outcome = F.when(source.isNull(), "missing").when(agree, "resolved").when(~agree, "changed").otherwise("unverified")
    updates = F.filter("headers", lambda h: F.lower(h["name"]).isin(*UPDATABLE))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter(source["headers"], lambda h: ~F.array_contains(names, F.lower(h["name"]))), updates)
    resolved = outcome == "resolved"
    return matched.select("record_id", "url_key", source["record_id"].alias("source_id"), outcome.alias("outcome"),
                          F.when(resolved, source["status"]).alias("status"), F.when(resolved, merged).alias("headers"))
