"""Main-text extraction from web pages, using a wrapper (page template) inferred per host.

The first pass infers wrappers from all pages and the second applies them. To handle host skew,
each task pre-aggregates its own pages into partial wrappers, and only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starmart.llm.batches import chunks
from starmart.llm.main_text import extract_main_text, mark_articles, build_summary_slot
from starmart.llm.tables import stored
from starmart.llm.url_filter import extract_host
from starmart.llm.wrappers import Term, generalize_wrapper, apply_wrapper, parse_page
from starmart.operators.joins import salted_lookup_join

# Final wrappers above this size are pruned of terms seen on only one page, since that page already
# holds all information about them. Terms shared by two or more pages are always retained.
MAX_TERMS = 600

# A partial wrapper is flushed unpruned and restarted once its term count exceeds `MAX_TERMS` plus
# this multiple of the latest sample's. This keeps the cost per sample proportional to its size.
_MAX_BUFFERED_SAMPLES = 8

_MAX_BUFFERED_HOSTS = 256
_MERGE_GROUPS = 64
_WRAPPER_SCHEMA = "host string, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a materialized table `host, wrapper` from `pages(url, html)`; see `wrappers.Term.loads`.

    Partial wrappers are merged in two stages, so a host present in every partition does not
    bottleneck on a single task. Pages without a host or without HTML are skipped.
    """

    def build_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches, "host", "html")
        return _merge_samples(
            ((host, mark_articles(parse_page(html))) for host, html in rows),
            final=False,
        )

    def merge_wrappers(
        batches: Iterator[pa.RecordBatch], final: bool
    ) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches, "host", "wrapper")
        return _merge_samples(
            ((host, Term.loads(serialized)) for host, serialized in rows), final
        )

    pages_with_host = pages.select(extract_host(col("url")).alias("host"), "html")
    valid_pages = pages_with_host.filter((col("host") != "") & (col("html") != ""))
    wrappers = valid_pages.mapInArrow(build_partial_wrappers, _WRAPPER_SCHEMA)
    salt = pmod(xxhash64("wrapper"), lit(_MERGE_GROUPS))
    for partition_keys, final in ((["host", salt], False), (["host"], True)):
        partitioned_df = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = partitioned_df.mapInArrow(
            partial(merge_wrappers, final=final), _WRAPPER_SCHEMA
        )
    return stored(wrappers, "wrappers")


def extract_page_texts(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return `page_id, url, text` for every row of `pages(page_id, url, html)`.

    The text contains the article and its heading, excluding menus, headers, footers, sidebars,
    notices, ads, forms, scripts, styles and reader comments. Character references are decoded,
    and whitespace and block boundaries are collapsed to single spaces.

    Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis. A
    page with no host wrapper (e.g. a null URL) serves as its own wrapper. Null and duplicate ids
    are preserved, other columns are ignored, and empty input returns no rows.

    `wrappers` must be materialized. If it is too large to broadcast, the join is salted: pages of
    a skewed host are spread over several tasks, and its wrapper is replicated to each.
    """

    def extract_batch_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        wrapper_cache: dict[str, Term] = {}
        for chunk in chunks(batches, "html"):
            texts = []
            for html, wrapper in _iter_rows([chunk], "html", "wrapper"):
                page = parse_page(html)
                if wrapper:
                    if wrapper not in wrapper_cache:
                        wrapper_cache = (
                            wrapper_cache
                            if len(wrapper_cache) < _MAX_BUFFERED_HOSTS
                            else {}
                        )
                        wrapper_cache[wrapper] = Term.loads(wrapper)
                    apply_wrapper(page, wrapper_cache[wrapper])
                texts.append(extract_main_text(page))
            keys = chunk.select(["page_id", "url"])
            yield keys.append_column("text", pa.array(texts, pa.string()))

    pages_with_host = pages.select(
        col("page_id").cast("long"),
        "url",
        "html",
        extract_host(col("url")).alias("host"),
    )
    joined_df = salted_lookup_join(pages_with_host, wrappers, ["host"]).drop("host")
    return joined_df.mapInArrow(
        extract_batch_texts, "page_id long, url string, text string"
    )


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[list[str]]:
    """Yield each row's `columns` as strings, mapping null to empty and replacing invalid UTF-8."""
    for batch in batches:
        for row in zip(*(batch[column].cast(pa.large_binary()) for column in columns)):
            yield [(value.as_py() or b"").decode(errors="replace") for value in row]


def _merge_samples(
    samples: Iterable[tuple[str, Term]], final: bool = True
) -> Iterator[pa.RecordBatch]:
    """Merge each host's samples into wrappers, buffering a bounded number of hosts at a time.

    A `final` merge requires each host's samples to be contiguous and emits one wrapper per host.
    A partial merge retains every term, since a locally rare term may be common on other pages.
    """
    wrappers_by_host: dict[str, Term] = {}

    def flush(*hosts: str) -> pa.RecordBatch:
        serialized = [
            (_prune_wrapper(wrapper) if final else wrapper).dumps()
            for wrapper in map(wrappers_by_host.pop, hosts)
        ]
        return pa.record_batch({"host": list(hosts), "wrapper": serialized})

    for host, sample in samples:
        terms = list(sample.walk())
        for term in terms:
            if term.blocks:
                term.fixed_hashes()
                term.blocks = []
        if host in wrappers_by_host:
            generalize_wrapper(wrappers_by_host[host], sample)
            if not final and len(
                list(wrappers_by_host[host].walk())
            ) > MAX_TERMS + _MAX_BUFFERED_SAMPLES * len(terms):
                yield flush(host)
            continue
        if len(wrappers_by_host) == _MAX_BUFFERED_HOSTS:
            yield flush(*wrappers_by_host)
        wrappers_by_host[host] = sample
    if wrappers_by_host:
        yield flush(*wrappers_by_host)


def _prune_wrapper(wrapper: Term) -> Term:
    """If the wrapper exceeds `MAX_TERMS`, collapse single-page terms into one slot per element."""
    terms = list(wrapper.walk())
    if len(terms) > MAX_TERMS:
        for term in terms:
            rare_children = [child for child in term.children if child.pages == 1]
            if rare_children and term.pages > 1:
                shared_children = [child for child in term.children if child.pages > 1]
                term.children = [
                    *shared_children,
                    build_summary_slot(rare_children, wrapper),
                ]
    return wrapper
