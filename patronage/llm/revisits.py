"""Not-modified revisits of a web archive, resolved to the response they stand for.

A crawler that asks for a page again may hear that it has not changed, and then archives a
revisit without content. It stands for the latest full response of the same canonical URL
before it. The two must not contradict each other: where both name an entity tag, or else a
modification date, the values have to agree. The resolved record takes the response's
headers, updated by those that a not-modified answer may change.

Captures of one URL can be very many. They are matched within short periods of time, and each
period learns the last response of the periods before it from one row per period. So no task
sorts more of a URL than one period of its captures, or one row for each of its periods.

``captures`` has the columns ``record_id``, ``url``, ``captured_at``, ``revisit`` (boolean) and
``headers`` (map of names to values). Defined results for odd input: revisits without a URL or
time, or without an earlier response, stay unresolved (``no response``); header names compare
without case; of responses at the same time the one with the largest ``record_id`` counts; a
response at the time of the revisit is not earlier; repeated rows give repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD = "minute"
#: Headers that describe one connection or the stored content; a revisit can't change them.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def canonical_url(url: Column) -> Column:
    """The URL without what does not change the page: letter case of scheme and host, a
    default port, the fragment, and a missing path or an empty query."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    start = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.regexp_replace(F.substr(url, F.length(start) + 1), r"\?$", "")
    start = F.regexp_replace(F.regexp_replace(start, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.when(rest.startswith("/"), F.concat(start, rest)).otherwise(F.concat(start, F.lit("/"), rest))


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that then repeat, the last value stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))

    def put(kept: Column, entry: Column) -> Column:
        name = F.lower(F.trim(entry["key"]))
        return F.map_concat(F.map_filter(kept, lambda k, _: k != name), F.create_map(name, entry["value"]))

    return F.aggregate(entries, F.create_map().cast("map<string,string>"), put)


def resolve_revisits(captures: DataFrame, period: str = PERIOD) -> DataFrame:
    """One row per revisit: ``record_id``, ``refers_to``, ``outcome`` and merged ``headers``.

    ``outcome`` is ``resolved``, ``no response`` or ``changed`` (the validators disagree). Only
    resolved revisits refer to a response and have headers."""
    rows = captures.select(
        "record_id",
        canonical_url(captures["url"]).alias("page"),
        "captured_at",
        F.date_trunc(period, "captured_at").alias("period"),
        F.coalesce("revisit", F.lit(False)).alias("revisit"),
        _lower_names(captures["headers"]).alias("headers"),
    )
    # Without a URL or a time, a response can't be told to be the earlier one of any revisit.
    usable = ~F.col("revisit") & F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(usable, F.struct("captured_at", "record_id", "headers"))
    rows = rows.withColumn("response", response)
    # Maps can't be compared, so the latest response is chosen by its time and id alone.
    order = F.when(F.col("response").isNotNull(), F.struct("captured_at", "record_id"))
    latest = (
        rows.filter("response is not null")
        .groupBy("page", "period")
        .agg(F.max_by("response", order).alias("latest"))
    )
    periods = rows.filter("revisit").select("page", "period").distinct()
    earlier = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    before = periods.join(latest, ["page", "period"], "full").withColumn(
        "carried", F.last("latest", ignorenulls=True).over(earlier)
    )
    # A range of times leaves out responses of the revisit's own time.
    sooner = (
        Window.partitionBy("page", "period")
        .orderBy(F.unix_micros(F.col("captured_at").cast("timestamp")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    in_period = F.max_by("response", order).over(sooner)
    found = (
        rows.withColumn("found", in_period)
        .filter("revisit")
        .join(before.select("page", "period", "carried"), ["page", "period"], "left")
        .withColumn("found", F.coalesce("found", "carried"))
    )
    own, stored = F.col("headers"), F.col("found.headers")

    def agree(name: str) -> Column:
        return F.regexp_replace(own[name], "^W/", "") == F.regexp_replace(stored[name], "^W/", "")

    same = F.coalesce(agree("etag"), agree("last-modified"), F.lit(True))
    outcome = F.when(F.col("found").isNull(), "no response").when(same, "resolved").otherwise("changed")
    fresh = F.map_filter(own, lambda name, _: ~name.isin(*FIXED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(fresh, name)), fresh)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        F.when(resolved, F.col("found.record_id")).alias("refers_to"),
        "outcome",
        F.when(resolved, merged).alias("headers"),
    )
