"""Point-in-time filtering of captures against URL blocklists and allowlists.

Lists arrive as a changelog, which is converted to validity intervals. An as-of join then matches
each capture to the entries that cover its URL and were valid at its fetch time. Only DataFrame
functions are used. Changes have daily granularity, which bounds the number of intervals per entry.

    captures: capture_id, url, fetched_at (timestamp)
    changes:  list_name, entry, verdict ("block" or "allow"), listed (false: removed), changed_on

An entry is a host, which covers its subdomains, and optionally a path, which covers whole segments:
`example.org/ads` covers `m.example.org/ads/1`, but not `example.org/adsl` or `badexample.org/ads`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode_outer,
    isnull,
    lag,
    lead,
    lit,
    lower,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from reachpoint.functions.evaluation import evaluate_once
from reachpoint.scale.bounded import broadcast_if_small
from reachpoint.scale.lineage import materialize
from reachpoint.scale.skew import lookup_join

_CAPTURE_COLUMNS = ["capture_id", "url", "fetched_at"]
# Optional scheme and credentials, then the host (group 1), port and path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[0-9A-Fa-f:.]+\]|[^/?#:@\s]+)(?::[0-9]*)?(/[^?#]*?)?\s*(?:[?#]|$)"
)
_INTERVAL_VALUES = 16


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Build [`valid_from`, `valid_to`) intervals per list and entry; `valid_to` is null if current.

    A change takes effect at the start of its day. Re-adding a listed entry extends its interval,
    and removing an unlisted one is a no-op. Conflicting changes on the same day take precedence in
    the order block, allow, removal. Changes without a date, a host or a known verdict are ignored.
    """
    strictness = (
        when(~col("listed"), 0)
        .when(col("listed") & (col("verdict") == "allow"), 1)
        .when(col("listed") & (col("verdict") == "block"), 2)
    )
    parsed = changes.select(
        "list_name",
        col("changed_on").cast("date").alias("valid_from"),
        strictness.alias("strictness"),
        evaluate_once(_split_url(col("entry"))).alias("url"),
    ).where(
        "valid_from IS NOT NULL AND strictness IS NOT NULL AND size(url.labels) > 0"
    )
    shape = struct(
        size("url.labels").alias("labels"), size("url.segments").alias("segments")
    )
    daily_changes = parsed.groupBy(
        "list_name",
        _format_entry(col("url"), shape).alias("entry"),
        shape.alias("shape"),
        "valid_from",
    ).agg(F.max("strictness").alias("strictness"))
    entry_window = Window.partitionBy("list_name", "entry").orderBy("valid_from")
    return (
        daily_changes.withColumn(
            "before", lag("strictness", default=0).over(entry_window)
        )
        .where("strictness != before")
        .withColumn("valid_to", lead("valid_from").over(entry_window))
        .where("strictness > 0")
        .withColumn("blocks", col("strictness") == 2)
        .select("list_name", "entry", "shape", "blocks", "valid_from", "valid_to")
    )


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add `blocked` and the matched `list_name`, `entry`, `valid_from` and `valid_to` to captures.

    Entries valid at fetch time are ranked by longest host, then longest path, then block over
    allow, then descending list name. A capture with no matching entry is not blocked; this includes
    null or unparsable URLs and null timestamps. Hosts are case-insensitive and paths are
    case-sensitive. Scheme, credentials, port, query and fragment are ignored.

    Rows are deduplicated, and other columns are ignored.
    """
    intervals = materialize(validity_intervals(changes))
    candidates = (
        captures.select(
            *_CAPTURE_COLUMNS, evaluate_once(_split_url(col("url"))).alias("parts")
        )
        .withColumn("entry", explode_outer(_candidate_entries(col("parts"), intervals)))
        .drop("parts")
    )
    fetch_date = col("fetched_at").cast("date")
    is_valid = (col("valid_from") <= fetch_date) & (
        isnull("valid_to") | (fetch_date < col("valid_to"))
    )
    match_columns = ["list_name", "entry", "valid_from", "valid_to"]
    return (
        lookup_join(candidates, intervals, ["entry"], "left", _INTERVAL_VALUES)
        .groupBy(*_CAPTURE_COLUMNS)
        .agg(
            F.max(when(is_valid, struct("shape", "blocks", *match_columns))).alias(
                "decisive"
            )
        )
        .select(
            *_CAPTURE_COLUMNS,
            coalesce("decisive.blocks", lit(False)).alias("blocked"),
            *(f"decisive.{name}" for name in match_columns),
        )
    )


def drop_blocked(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop the rows of `captures` that `judge_captures` blocks, preserving all columns."""
    blocked = (
        judge_captures(captures, changes)
        .where("blocked")
        .select(struct(*_CAPTURE_COLUMNS))
    )
    blocked = broadcast_if_small(blocked, _INTERVAL_VALUES)
    return captures.join(blocked, struct(*_CAPTURE_COLUMNS) == blocked[0], "left_anti")


def _split_url(url: Column) -> Column:
    """Split a URL into host `labels` and path `segments`, dropping empty ones."""
    host, path = (regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return struct(
        array_remove(split(lower(host), r"\."), "").alias("labels"),
        array_remove(split(path, "/"), "").alias("segments"),
    )


def _format_entry(url: Column, shape: Column) -> Column:
    """Format the host suffix and path prefix given by `shape`, or null if the URL is too short."""
    n_labels = shape["labels"]
    n_segments = shape["segments"]
    host = array_join(F.slice(url["labels"], -n_labels, n_labels), ".")
    is_long_enough = (size(url["labels"]) >= n_labels) & (
        size(url["segments"]) >= n_segments
    )
    return when(
        is_long_enough, concat_ws("/", host, F.slice(url["segments"], 1, n_segments))
    )


def _candidate_entries(url: Column, intervals: DataFrame) -> Column:
    """Generate the entries that would match a URL, limited to shapes present in the lists.

    The number of shapes is bounded by the longest listed host and path, regardless of list size.
    """
    shapes = [
        struct(lit(shape.labels).alias("labels"), lit(shape.segments).alias("segments"))
        for shape in intervals.agg(collect_set("shape")).first()[0]
    ]
    shape_array = array(*shapes).cast("array<struct<labels: int, segments: int>>")
    return array_compact(
        transform(shape_array, lambda shape: _format_entry(url, shape))
    )
