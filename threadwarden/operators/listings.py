"""Order the pages of each video's listing by following their next-page tokens."""

from collections import defaultdict, deque

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64, zeroifnull

from threadwarden.execution import staged
from threadwarden.operators.chains import shortest_hops
from threadwarden.operators.pages import with_next_token

MAX_PAGES_PER_TASK = 200_000

_RESULT_SCHEMA = "page_id bigint, page_no int, next_missing boolean"


def number_pages(
    pages: DataFrame, max_pages_per_task: int = MAX_PAGES_PER_TASK
) -> DataFrame:
    """Return each page's ``page_no`` and whether its next page is missing (``next_missing``).

    First pages have no token and are numbered 1. Any other page gets its lowest predecessor's
    number plus one, or null if it is unreachable. Listings of up to ``max_pages_per_task`` pages
    are traversed within tasks, using a single shuffle. Larger listings are traversed with joins.
    """
    # Wrap the URL in a struct to get a null-safe join key: structs with null fields compare equal.
    listing_key = struct("video_url").alias("listing")
    links = staged(
        with_next_token(pages).select(
            "page_id", listing_key, "page_token", "next_token"
        )
    )
    sizes = links.groupBy("listing").count()
    n_pages, max_size = sizes.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    n_buckets = (
        links.sparkSession.sparkContext.defaultParallelism
        + n_pages // max_pages_per_task
    )
    if max_size <= max_pages_per_task:
        return _number_pages_in_tasks(links, n_buckets)
    large_listings = staged(sizes.filter(col("count") > max_pages_per_task))
    return _number_pages_in_tasks(
        links.join(large_listings, "listing", "left_anti"), n_buckets
    ).union(
        _number_pages_with_joins(
            staged(links.join(large_listings, "listing", "left_semi"))
        )
    )


def _number_pages_in_tasks(links: DataFrame, n_buckets: int) -> DataFrame:
    """Number pages in hash buckets of listings, since most listings have only one or two pages."""
    bucketed = links.withColumn("group", pmod(xxhash64("listing"), lit(n_buckets)))
    return bucketed.groupBy("group").applyInArrow(_number_pages_bfs, _RESULT_SCHEMA)


def _number_pages_bfs(pages: pa.Table) -> pa.Table:
    """Number pages by breadth-first search from the first pages. Nodes are (URL, token) pairs."""
    urls = pc.struct_field(pages["listing"], "video_url").to_pylist()
    page_nodes = list(zip(urls, pages["page_token"].to_pylist()))
    next_nodes = list(zip(urls, pages["next_token"].to_pylist()))
    successors = defaultdict(list)
    for node, next_node in zip(page_nodes, next_nodes):
        successors[node].append(next_node)
    page_no_by_node = {(url, None): 1 for url in urls}
    queue = deque(page_no_by_node)
    while queue:
        node = queue.popleft()
        for next_node in successors.get(node, ()):
            if next_node not in page_no_by_node:
                page_no_by_node[next_node] = page_no_by_node[node] + 1
                queue.append(next_node)
    next_missing = [
        token is not None and (url, token) not in successors
        for url, token in next_nodes
    ]
    page_no = pa.array(map(page_no_by_node.get, page_nodes), pa.int32())
    return pa.table(
        {"page_id": pages["page_id"], "page_no": page_no, "next_missing": next_missing}
    )


def _number_pages_with_joins(links: DataFrame) -> DataFrame:
    """Number pages using joins. Graph nodes are page tokens, so retried pages add no edges."""
    pages = links.select(
        "page_id",
        struct("listing", col("page_token").alias("token")).alias("source"),
        struct("listing", col("next_token").alias("token")).alias("node"),
    )
    fetched_nodes = pages.select(col("source").alias("node")).distinct()
    hops = shortest_hops(
        roots=fetched_nodes.filter("node.token IS NULL"),
        edges=pages.filter("node.token IS NOT NULL")
        .select("source", "node")
        .distinct(),
    )
    return (
        pages.join(hops.withColumnRenamed("node", "source"), "source", "left")
        .join(fetched_nodes.withColumn("landed", lit(True)), "node", "left")
        .selectExpr(
            "page_id",
            "CAST(hops + 1 AS int) AS page_no",
            "node.token IS NOT NULL AND landed IS NULL AS next_missing",
        )
    )
