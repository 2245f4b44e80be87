"""Tests that token ids match the `tokenizers` library and survive a round trip through ORC."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, get_physical_plan, to_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, numbered, random_words
from threadwarden.llm import queries, ragged
from threadwarden.llm.token_store import OrcLayout, TokenStore
from threadwarden.llm.tokenizing import TextEncoder

FRAGMENTS = [*"ab Z\n\t\r.,'1é語😀\0\x1c\x85\xa0    　", "  ", "\n\n"]
FRAGMENTS += ["'s", "'ll", "the", "<|endoftext|>", "<|"]


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_rows(rows):
    """Yield each row's id, start offset, token count and token ids using the reference tokenizer."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    start = 0
    rows = [(doc_id, text or "") for doc_id, text in rows]
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), ids
        start += len(ids)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer_file(name))

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=12
        )
    )
    def check(texts):
        encoded = ragged.to_lists(
            *encoder.encode(pa.array(texts, pa.string()))
        ).to_pylist()
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check()


def test_edge_case_and_duplicate_rows_survive_round_trip(spark, tmp_path):
    docs = numbered(
        [*EDGE_CASE_TEXTS, random_words(random.Random(0), 80_000), "a <|endoftext|> b"]
    )
    rows = [*docs.items(), (1000, "b"), (1000, "a"), (1000, "a"), (None, "no id")]
    store = TokenStore.write(
        frame(spark, rows), f"{tmp_path}/store", tokenizer_file(), end_id=2
    )
    assert_same_rows(store.read(), expected_rows(rows))


def test_empty_table(spark, tmp_path):
    store = queries.write_token_ids(frame(spark, []), f"{tmp_path}/store")
    assert to_tuples(queries.token_digests(store)) == to_tuples(store.shards()) == []


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    """Write a two-shard store of even document ids with small ORC stripes and row groups."""
    docs = spark.range(20_000).selectExpr(
        "2 * id AS doc_id", "sha2(string(id), 512) AS text"
    )
    layout = OrcLayout(
        stripe_bytes=1 << 16, docs_per_row_group=1000, bloom_false_positives=1e-4
    )
    path = f"{tmp_path_factory.mktemp('striped')}/store"
    return TokenStore.write(
        docs, path, tokenizer_file(), end_id=2, n_shards=2, layout=layout
    )


def test_files_hold_sorted_id_ranges_in_multiple_stripes(striped):
    files = [
        orc.ORCFile(path) for path in sorted(Path(striped.path, "tokens").glob("*.orc"))
    ]
    assert len(files) == 2
    assert all(file.nstripes > 2 and file.row_index_stride == 1000 for file in files)
    assert all(file.file_version == "0.12" for file in files)
    ids = [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert ids == list(range(0, 40_000, 2))


def test_stripes_are_read_by_separate_tasks(spark, striped):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert striped.read().selectExpr("spark_partition_id()").distinct().count() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_row_indexes_and_bloom_filters_prune_row_groups(spark, striped):
    def count_scanned_rows(doc_id):
        df = spark.read.orc(f"{striped.path}/tokens").filter(f"doc_id = {doc_id}")
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(12_346) <= 1000
    # This id is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(12_345) == 0
    result_df = striped.lookup([12_345, 12_346])
    assert "In(doc_id, [12345,12346])" in get_physical_plan(result_df)
    assert [row[0] for row in to_tuples(result_df)] == [12_346]


def test_query_checksums_match_reference_tokenizer(spark, sample_dir, sample_texts):
    rows = expected_rows(sample_texts.items())
    expected = [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in rows]
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), expected)
