"""Extract the main text of web pages by comparing pages from the same host."""

import string
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemill.llm.texts import Texts, iter_chunk_slices
from pledgemill.llm.url_filter import extract_host
from pledgemill.llm.workers import prepare_workers
from pledgemill.llm.wrappers import extract_articles
from pledgemill.operators.joins import lookup_join
from pledgemill.sources.scratch import stage

PAGES_PER_WRAPPER = 48
# Limit on the total HTML size of pages compared together. It can be exceeded by at most one page.
MAX_WRAPPER_BYTES = 16 * 1024 * 1024
# A layout gets dedicated groups if its pages fill at least this fraction of a group.
OWN_GROUP_SHARE = 0.25

# Matches the opening tag of a layout container, capturing the tag name and its first class.
_CONTAINER_PATTERN = (
    r"(?i)<(div|section|article|main|header|footer|nav|aside|form|table)\b"
    r"""(?:[^<>]*?\sclass\s*=\s*["']?\s*([\w-]*))?"""
)


def extract_main_text(
    pages: DataFrame, pages_per_wrapper: int = PAGES_PER_WRAPPER
) -> DataFrame:
    """Return `page_id`, `url`, the extracted `text` and `n_chars` for each row of `pages`.

    The article is extracted from the full `html`, excluding menus, headers, footers, sidebars,
    notices, ads, forms, scripts and reader comments. Character references are decoded, whitespace
    within a block is collapsed to one space, and blocks are joined with newlines in page order.

    Each host's pages are partitioned by layout, then by hash, into groups of about
    `pages_per_wrapper`. Each group induces a wrapper from all its pages, so every page is parsed
    once, large hosts are spread across the cluster, and pages with a rare layout stay together.
    If a host has only one page, extraction relies on its markup alone.

    Null or empty HTML yields an empty text. Pages whose URL is null or has no host are compared
    with each other. Rows with null or duplicate ids are preserved, duplicate articles keep their
    text, other columns are ignored, and empty input returns an empty DataFrame.
    """
    if pages_per_wrapper < 1:
        raise ValueError("A wrapper needs at least one page.")
    prepare_workers(pages.sparkSession)
    host_hash = F.xxhash64(extract_host(F.col("url"))).alias("site")
    keyed_pages = pages.select(
        "page_id",
        "url",
        "html",
        host_hash,
        _layout_fingerprint(F.col("html")).alias("parts"),
    )
    keyed_pages = keyed_pages.withColumn("layout", F.xxhash64("site", "parts"))
    assignments = stage(_assign_layout_groups(keyed_pages, pages_per_wrapper), "places")

    group_index = F.col("first") + F.pmod(F.xxhash64("page_id", "url"), "n_groups")
    group_key = F.xxhash64("site", "home", group_index).alias("group")
    schema = pages.select("page_id", "url", F.lit("").alias("text")).schema
    return (
        lookup_join(keyed_pages, assignments, ["layout"])
        .select("page_id", "url", "html", group_key)
        .repartition("group")
        .sortWithinPartitions("group", "page_id", "url", F.xxhash64("html"))
        .mapInArrow(_extract_partition, schema)
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def _layout_fingerprint(html: Column) -> Column:
    """Return hashes of the body and each container type, ignoring order, frequency and digits."""
    containers = F.array_distinct(
        F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_CONTAINER_PATTERN), 0)
    )

    def hash_container(container: Column) -> Column:
        selector = F.lower(F.regexp_replace(container, _CONTAINER_PATTERN, "$1.$2"))
        return F.xxhash64(F.translate(selector, string.digits, ""))

    container_hashes = F.array_union(
        F.transform(containers, hash_container), F.array(F.xxhash64(F.lit("body")))
    )
    return F.sort_array(container_hashes)


def _assign_layout_groups(keyed_pages: DataFrame, group_size: int) -> DataFrame:
    """Assign each large host's layouts to `n_groups` groups of a `home` layout, from index `first`.

    A common layout is its own `home`. A rare layout may be just a variant, so all its pages go to
    one group of the closest common layout. Within a `home`, rare layouts with the same variant
    key (`mark`) are packed into as few groups as possible.
    """
    layouts = stage(keyed_pages.groupBy("site", "layout", "parts").count(), "layouts")
    n_pages = F.sum("count")
    min_common_pages = OWN_GROUP_SHARE * group_size
    large_sites = (
        layouts.groupBy("site").agg(n_pages.alias("n")).filter(F.col("n") > group_size)
    )
    large_site_layouts = lookup_join(layouts, large_sites, ["site"], "left_semi")
    clustered_layouts = stage(
        _cluster_layouts(large_site_layouts, min_common_pages), "homes"
    )

    rare_layouts = clustered_layouts.filter(
        is_rare := F.col("count") < min_common_pages
    )
    cluster_counts = rare_layouts.groupBy("site", "home").agg(n_pages.alias("n_guests"))
    variant_counts = rare_layouts.groupBy("site", "home", "mark").agg(
        n_pages.alias("n_alike")
    )
    with_counts = lookup_join(clustered_layouts, cluster_counts, ["site", "home"])
    with_counts = lookup_join(with_counts, variant_counts, ["site", "home", "mark"])
    n_shared_groups = F.ceil(F.greatest("n_own", "n_guests") / group_size)
    group_index = F.pmod("mark", n_shared_groups) + F.pmod(
        "layout", F.ceil(F.col("n_alike") / group_size)
    )
    first_group = (
        F.when(is_rare, group_index % n_shared_groups).otherwise(0).alias("first")
    )
    return with_counts.select(
        "layout",
        "home",
        first_group,
        F.ceil(F.col("count") / group_size).alias("n_groups"),
    )


def _cluster_layouts(layouts: DataFrame, min_common_pages: float) -> DataFrame:
    """Add each layout's closest common layout (`home`, of `n_own` pages) and variant key (`mark`).

    For a rare layout, `home` is the largest layout containing the least frequent container it
    shares with common layouts, or null if the host has no common layout. `mark` is the most
    frequent of its remaining containers, which its own variants also contain.
    """
    containers = layouts.select(
        "site", "layout", "count", F.explode("parts").alias("part")
    )
    own_layout = F.struct(F.col("count").alias("n_own"), F.col("layout").alias("home"))
    container_stats = containers.groupBy("site", "part").agg(
        F.sum("count").alias("n"), F.max(own_layout).alias("top")
    )
    in_common_layout = F.col("top.n_own") >= min_common_pages
    closest_layout = F.min(F.when(in_common_layout, F.struct("n", "top")))["top"]
    variant_key = F.max(F.when(~in_common_layout, F.struct("n", "part")))["part"]
    return (
        lookup_join(containers, container_stats, ["site", "part"])
        .groupBy("site", "layout", "count")
        .agg(
            F.when(F.col("count") >= min_common_pages, own_layout)
            .otherwise(closest_layout)
            .alias("closest"),
            F.coalesce(variant_key, F.col("layout")).alias("mark"),
        )
        .select("site", "layout", "count", "mark", "closest.*")
    )


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, group in groupby(_pages(batches), key=lambda page: page[-1]):
        for pages in _chunk_pages(group):
            page_ids, urls, html_docs, _ = zip(*pages)
            texts = extract_articles(
                [html.decode(errors="replace") for html in html_docs]
            )
            columns = [pa.array(values, values[0].type) for values in (page_ids, urls)]
            yield pa.record_batch(
                [*columns, pa.array(texts)], ["page_id", "url", "text"]
            )


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch[2]):
            page_ids, urls, html_docs, group_keys = batch[row_slice].columns
            yield from zip(page_ids, urls, Texts.of(html_docs), group_keys.to_pylist())


def _chunk_pages(pages: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Split a group into size-limited chunks to handle huge pages or heavily duplicated rows."""
    chunk, chunk_bytes = [], 0
    for page in pages:
        if chunk_bytes > MAX_WRAPPER_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(page)
        chunk_bytes += max(len(page[2]), 4096)
    yield chunk
