"""Tests for video ID extraction, pagination chains and the comment store."""

import random

import pytest
from pyspark.sql.functions import col

from tests import odd_tables
from tests.brute_force import extract_video_id
from tests.helpers import assert_same_rows, run_sql, table
from threadwarden.execution import create_local_df, staged
from threadwarden.functions.links import video_id
from threadwarden.jobs.store import CommentStore
from threadwarden.operators import chains
from threadwarden.operators.listings import number_pages
from threadwarden.plans import ingestion_sql
from threadwarden.sources.tables import read_table

LINKS = {
    "https://h.test/watch?v=a%2Db&v=c": "a-b",
    "https://h.test/watch?v=&v=c": "c",
    "https://h.test/watch?xv=1&V=2": "watch",
    "https://h.test/watch?v=a+b%20c%zz%4#v=d": "a b c%zz%4",
    "https://h.test/watch?v=%C4%91%FF": "đ�",
    "https://h.test/watch?t=1?v=a&v=b=c": "b=c",
    "https://h.test/a%2Db?t=1": "a%2Db",
    "https://h.test/abc#x?v=d": "abc",
    "https://h.test/abc/": "",
    "https://h.test": "",
    "h.test/a b ": "a b ",
    "bare": "bare",
    "": "",
    None: None,
}


def test_video_id_handles_edge_case_urls(spark):
    links_df = create_local_df(spark, zip(LINKS), "link string")
    assert_same_rows(links_df.select("link", video_id(col("link"))), LINKS.items())


@pytest.mark.query("video_ids")
def test_video_ids(result, data_dir):
    pages = table(data_dir, "comment_pages")
    expected = [
        (page["page_id"], extract_video_id(page["video_url"])) for page in pages
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("max_pages_per_task", [10, 1000])
def test_number_pages_handles_long_and_branching_chains(
    spark, tmp_path, max_pages_per_task
):
    rng = random.Random(5)
    tokens = [None, *map(str, range(25))]
    links = [("long", str(i) if i else None, str(i + 1)) for i in range(70)]
    links += [(None, rng.choice(tokens), rng.choice(tokens)) for _ in range(40)]
    links += [(None, None, "3"), ("short", None, "1"), ("short", "1", None)]
    pages = [
        (i, url, token, odd_tables.START, odd_tables.make_page_body([], next_token))
        for i, (url, token, next_token) in enumerate(links)
    ]
    input_dir = odd_tables.write(tmp_path, comment_pages=pages)

    numbered_df = number_pages(
        read_table(spark, input_dir, "comment_pages"), max_pages_per_task
    )

    assert_same_rows(numbered_df, run_sql(input_dir, ingestion_sql.FOLLOW_PAGE_CHAINS))


def test_shortest_hops_compresses_reconverging_paths(spark, monkeypatch):
    edges = [
        (3 * i + a, 3 * i + b)
        for i in range(60)
        for a, b in [(0, 1), (1, 2), (2, 3), (0, 2)]
    ]
    staged_calls = []
    monkeypatch.setattr(
        chains, "staged", lambda df: staged_calls.append(1) or staged(df)
    )

    hops_df = chains.shortest_hops(
        spark.range(1).toDF("node"),
        create_local_df(spark, edges, "source bigint, node bigint"),
    )

    assert_same_rows(
        hops_df, [(node, 2 * (node // 3) + (node % 3 > 0)) for node in range(181)]
    )
    assert len(staged_calls) < 20


def test_store_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    first, second = read_table(spark, odd_dir, "video_comments").randomSplit(
        [1.0, 1.0], seed=1
    )
    for load_df in (second, first, second):
        CommentStore(spark, str(tmp_path)).merge_load(load_df)
    expected = run_sql(odd_dir, ingestion_sql.UPSERT_COMMENT_STORE)
    assert_same_rows(CommentStore(spark, str(tmp_path)).read(), expected)
