"""Match URLs against allow and block rules using a sort-merge range join.

A rule `(host, path)` matches its host and all subdomains if the URL's path starts with the rule's.
With the host labels reversed, `blog.example.org/en/1` has the sort key `org.example.blog.//en/1`,
and a rule matches the interval of keys with its prefix: `org.example.` for a whole domain, and
`org.example.//en/` for a path. These intervals can nest but never partially overlap, so rules and
URLs are sorted together and a sweep-line pass only needs a stack of active rules. Neither side is
broadcast, so there can be as many rules as URLs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from starmart.llm.tables import stored
from starmart.llm.words import lower_ascii
from starmart.workspace import get_shuffle_partitions

_SAMPLES_PER_RANGE = 20
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"^.*@|\.?(:[0-9]*)?$"

# The byte 0xFF never occurs in UTF-8, so it sorts after anything that can follow a prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    as_fetched: bool = False,
) -> DataFrame:
    """Apply `rules_df(host, path, verdict)` to `pages_df(page_id, url)`.

    Returns `page_id, host, path, rule, verdict`. The host follows the first `://`, up to `/`, `?`
    or `#`, with ASCII letters lowercased; the path follows the host, up to `?` or `#`. The longest
    matching rule takes precedence. Ties are broken by the longer host, then `block` over `allow`.
    If no rule matches, `rule` is null and the verdict is `default`.

    With `as_fetched`, URLs are normalized as an HTTP client would interpret them: user info, port
    and trailing dot are stripped from the host, and an empty path becomes `/`. This prevents
    `http://me@example.net.:80` from bypassing a rule for `net/`.

    A null URL, or one without `://`, has an empty host and path. Each input row produces one output
    row, including duplicates and rows with a null ID. Rules without a host or verdict are ignored,
    and a null rule path is treated as empty. Other columns are ignored, and an empty `pages_df`
    produces no rows.
    """
    intervals_df = stored(_build_rule_intervals(rules_df), "url_rules")
    depths = [
        row[0] for row in intervals_df.select("depth").dropna().distinct().collect()
    ]
    probes_df = stored(
        _build_probe_keys(_parse_urls(pages_df, as_fetched), depths), "url_keys"
    )
    entries = probes_df.unionByName(
        intervals_df.drop("depth"), allowMissingColumns=True
    )

    match_type = "struct<rank: long, rule: string, verdict: string>"
    matches_df = _in_sorted_ranges(entries).mapInArrow(
        _sweep_rule_intervals,
        f"row long, page_id long, host string, path string, best {match_type}",
    )
    return (
        matches_df.groupBy("row", "page_id", "host", "path")
        .agg(F.max("best").alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def extract_host(url: Column) -> Column:
    """Return the lowercased host after the first `://`, up to `/`, `?` or `#`; empty if absent."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def _reversed_host_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _build_sort_key(labels: Column, path: Column | None = None) -> Column:
    domain = concat(array_join(labels, "."), lit("."))
    return (domain if path is None else concat(domain, lit("/"), path)).cast("binary")


def _build_rule_intervals(rules_df: DataFrame) -> DataFrame:
    """Add each rule's key prefix and, for path rules, the number of host labels as `depth`."""
    valid_df = rules_df.select(
        lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter((col("host") != "") & col("verdict").isNotNull())
    labels = _reversed_host_labels(col("host"))
    is_path_rule = ~col("path").isin("", "/")
    return (
        valid_df.groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn(
            "key",
            when(is_path_rule, _build_sort_key(labels, col("path"))).otherwise(
                _build_sort_key(labels)
            ),
        )
        .withColumn("depth", when(is_path_rule, size(labels)))
    )


def _parse_urls(pages_df: DataFrame, as_fetched: bool) -> DataFrame:
    """Extract host and path. The `row` ID distinguishes duplicates and is stable once materialized."""
    host = extract_host(col("url"))
    path = regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, 2)
    if as_fetched:
        path = when((host != "") & (path == ""), "/").otherwise(path)
        host = regexp_replace(host, _HOST_STRIP_PATTERN, "")
    return pages_df.select(
        monotonically_increasing_id().alias("row"),
        col("page_id").cast("long"),
        host.alias("host"),
        path.alias("path"),
    )


def _build_probe_keys(parsed_df: DataFrame, depths: list[int]) -> DataFrame:
    """Build join keys for each URL's host and its parent domains at the depths used by path rules."""
    labels = col("labels")
    parent_depths = F.filter(
        lit(depths).cast("array<int>"), lambda depth: depth < size(labels)
    )
    keys = transform(
        array_append(parent_depths, size(labels)),
        lambda depth: _build_sort_key(F.slice(labels, 1, depth), col("path")),
    )
    with_labels_df = parsed_df.withColumn("labels", _reversed_host_labels(col("host")))
    return with_labels_df.select(*parsed_df.columns, explode_outer(keys).alias("key"))


def _in_sorted_ranges(entries: DataFrame) -> DataFrame:
    """Sort into balanced range partitions, replicating each rule to every range it overlaps.

    A row hash breaks ties between equal keys, so a hot URL can span multiple ranges. Only a sample
    of about `_SAMPLES_PER_RANGE` keys per range is collected to the driver.
    """
    n_ranges = get_shuffle_partitions(entries.sparkSession)
    entries = entries.withColumn("tie", xxhash64("row", "key"))
    sample_interval = max(1, entries.count() // (n_ranges * _SAMPLES_PER_RANGE))
    sample = (
        entries.filter(pmod("tie", lit(sample_interval)) == 0)
        .select("key", "tie")
        .distinct()
    )
    sample = sorted((bytes(key), tiebreaker) for key, tiebreaker in sample.collect())
    bounds = [sample[len(sample) * i // n_ranges] for i in range(1, n_ranges) if sample]

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, range_ids = [], []
            columns = (batch[name].to_pylist() for name in ("key", "tie", "verdict"))
            for row_index, (key, tiebreaker, verdict) in enumerate(zip(*columns)):
                endpoints = (
                    [(key, tiebreaker)] * 2
                    if verdict is None
                    else [(key,), (key + _UPPER_BOUND_SENTINEL,)]
                )
                overlapping_ranges = range(
                    bisect_left(bounds, endpoints[0]),
                    bisect_left(bounds, endpoints[1]) + 1,
                )
                row_indices += [row_index] * len(overlapping_ranges)
                range_ids += overlapping_ranges
            replicated_batch = batch.take(pa.array(row_indices, pa.int64()))
            yield replicated_batch.append_column(
                "range", pa.array(range_ids, pa.int32())
            )

    schema = ", ".join(map(" ".join, entries.dtypes)) + ", range int"
    return (
        entries.mapInArrow(assign_ranges, schema)
        .repartitionById(n_ranges, "range")
        .sortWithinPartitions("key", col("verdict").asc_nulls_last())
        .drop("tie", "range")
    )


def _sweep_rule_intervals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each URL to the highest-ranked active rule.

    Rule rows have a non-null verdict and must sort before URL rows with the same key.
    """
    match_type = pa.struct(
        [("rank", pa.int64()), ("rule", pa.string()), ("verdict", pa.string())]
    )
    active_rules = []
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while active_rules and not key.startswith(active_rules[-1][0]):
                active_rules.pop()
            if verdict is None:
                matching_rules = (
                    rule for _, prefix, rule in active_rules if path.startswith(prefix)
                )
                best_matches.append(max(matching_rules, default=None))
            else:
                rank = (len(host + path) << 32) + len(host)
                active_rules.append((key, path, (rank, host + path, verdict)))
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["row", "page_id", "host", "path"]
        )
        yield urls.append_column("best", pa.array(best_matches, match_type))
