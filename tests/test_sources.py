"""Tests for file I/O, result tables and message topics."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests import odd_tables
from tests.helpers import assert_same_rows, to_tuples
from tests.test_cleaning import random_texts
from threadwarden import schemas
from threadwarden.execution import create_local_df
from threadwarden.sources import csv_files, folders, topics
from threadwarden.sources.batches import Batch, BatchTable, UpsertTable
from threadwarden.sources.tables import replace_table, write_tables


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    fragments = [
        *'",\\\r\n \t#;\0\ufeff\u2028\x85😀a',
        "\r\n",
        '""',
        "nan",
        "null",
        "NA",
        "\\N",
    ]
    texts = [None, *fragments, *random_texts(fragments, 3000), "x" * 200_000]
    splits = ["train", "007", "a b/c=d"]
    rows = [(i, splits[i % 3], text, i % 5 or None) for i, text in enumerate(texts)]
    corpus_df = create_local_df(spark, rows, schemas.TABLES["labeled_comments"])

    csv_files.write_csv_partitions(corpus_df, "labeled_comments", f"{tmp_path}/sheets")

    assert_same_rows(
        csv_files.read_csv_partitions(spark, "labeled_comments", f"{tmp_path}/sheets"),
        rows,
    )


def test_named_csv_partitions_are_read_as_one_table(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'row_id,free_text,label_id\r\n1,"say ""hi"",\nbye",2\r\n'
    )
    (tmp_path / "b.csv").write_bytes(b"row_id,free_text,label_id\n2,nan,\n")
    paths = {"train": f"{tmp_path}/a.csv", "dev": f"{tmp_path}/b.csv"}
    assert_same_rows(
        csv_files.read_named_csv_partitions(spark, "labeled_comments", paths),
        [(1, "train", 'say "hi",\nbye', 2), (2, "dev", "nan", None)],
    )


def test_rules_without_order_column_preserve_file_order(spark, tmp_path):
    (tmp_path / "slang.csv").write_text("rule_key,rule_value\nz,a\na,b\nm,z\n")
    (tmp_path / "phrases.csv").write_text("rule_key,rule_value\nv/v,\n")
    paths = {"token": f"{tmp_path}/slang.csv", "phrase": f"{tmp_path}/phrases.csv"}

    rules = sorted(
        to_tuples(csv_files.read_named_csv_partitions(spark, "rewrite_rules", paths))
    )

    assert len({order for order, *_ in rules}) == 4
    assert [key for _, name, key, _ in rules if name == "token"] == ["z", "a", "m"]


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, f"{tmp_path}/table", "id bigint")
    assert to_tuples(batch_table.read()) == []
    with pytest.raises(Exception, match="made up"):
        batch_table.append(
            spark.range(9).filter("id < 8 OR raise_error('made up') IS NULL"), Batch(0)
        )
    assert batch_table.batches() == to_tuples(batch_table.read()) == []

    batch_table.append(spark.range(2), Batch(0))
    batch_table.append(spark.range(5), Batch(0))
    batch_table.append(spark.range(7, 8), Batch(1))

    assert_same_rows(batch_table.read(), [[0], [1], [7]])
    assert_same_rows(batch_table.read_latest(), [[7]])


def test_batches_from_different_writers_are_not_deduplicated(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch in (None, None, Batch(0, "one"), Batch(0, "other")):
        batch_table.append(spark.range(1), batch)
    assert batch_table.read().count() == 4
    with pytest.raises(ValueError, match="several writers"):
        batch_table.read_latest()


def test_latest_batch_lookup_does_not_list_old_directories(
    spark, tmp_path, monkeypatch
):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint")
    batch_ids = (999, 1000, 999_999, 1_000_000, 1_001_000)
    for batch_id in batch_ids:
        batch_table.append(spark.range(batch_id, batch_id + 1, 1, 1), Batch(batch_id))
    with pytest.raises(Exception, match="made up"):
        batch_table.append(
            spark.range(1).filter("raise_error('made up') IS NULL"), Batch(2_000_000)
        )
    assert batch_table.batches() == list(map(Batch, batch_ids))
    assert_same_rows(batch_table.read(), zip(batch_ids))

    monkeypatch.setattr(folders, "list_names", Mock(wraps=folders.list_names))
    assert_same_rows(batch_table.read_latest(), [[1_001_000]])
    assert batch_table.batches(after=Batch(1_000_000)) == [Batch(1_001_000)]
    assert not any(
        "from-0000" in call.args[1] for call in folders.list_names.call_args_list
    )


def make_sum_upsert_table(spark, path):
    def merge(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return UpsertTable(spark, str(path), "id bigint, n bigint", merge, check_every=2)


def make_ones_df(spark, n_rows):
    return spark.range(0, n_rows, 1, 1).selectExpr("id", "1L AS n")


def test_upsert_table_compacts_without_data_loss_and_rejects_second_writer(
    spark, tmp_path
):
    sum_table = make_sum_upsert_table(spark, tmp_path)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        sum_table.upsert(make_ones_df(spark, batch_id + 1), Batch(batch_id))

    assert list(tmp_path.glob("merged/batch-*"))
    assert_same_rows(sum_table.read(), [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)])
    with pytest.raises(ValueError, match="another job or checkpoint"):
        sum_table.upsert(make_ones_df(spark, 1), Batch(0, "new checkpoint"))


def test_upserts_are_compacted_and_streamed_across_batch_directories(spark, tmp_path):
    sum_table = make_sum_upsert_table(spark, tmp_path / "sums")
    streamed_rows = []
    for batch_id in range(998, 1003):
        sum_table.upsert(make_ones_df(spark, 1), Batch(batch_id))

    writer = topics.stream_folder(
        spark, sum_table.changes.path, sum_table.changes.schema
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(to_tuples(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/at"
    ).awaitTermination()

    assert_same_rows(sum_table.read(), [(0, 5)])
    assert streamed_rows == [(0, 1)] * 5


def test_small_upserts_neither_scan_nor_rewrite_a_large_table(spark, tmp_path):
    sum_table = make_sum_upsert_table(spark, tmp_path)
    sum_table.upsert(make_ones_df(spark, 100_000))
    # Corrupt the existing data file so that any attempt to read it fails.
    (data_file,) = tmp_path.glob("changes/*/*.parquet")
    content = data_file.read_bytes()
    data_file.write_bytes(bytes(len(content)))

    for _ in range(5):
        sum_table.upsert(make_ones_df(spark, 1))

    data_file.write_bytes(content)
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 1.1 * len(
        content
    )
    assert_same_rows(sum_table.read().filter("id < 2"), [(0, 6), (1, 1)])


def test_replace_table_rejects_unrelated_directory_and_keeps_data_on_failure(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not a result")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path))

    replace_table(spark.range(2), f"{tmp_path}/table")
    with pytest.raises(Exception, match="made up"):
        replace_table(
            spark.range(9).filter("raise_error('made up') IS NULL"), f"{tmp_path}/table"
        )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table"), [[0], [1]])


def test_write_tables_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_tables(str(tmp_path), numbers=spark.range(1))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert folders.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_open_topic_parses_paths_and_kafka_urls():
    assert topics.open_topic("/data/scored") == topics.FolderTopic("/data/scored")
    kafka = topics.open_topic("kafka://one.test:9092,two.test:9092/scored")
    assert kafka.read_options() == {
        "kafka.bootstrap.servers": "one.test:9092,two.test:9092",
        "subscribe": "scored",
        "startingOffsets": "latest",
    }
    assert (
        kafka.write_options().items()
        >= {"topic": "scored", "kafka.acks": "all"}.items()
    )
    kafka_earliest = topics.open_topic(
        "kafka://one.test:9092/scored?startingOffsets=earliest"
    )
    assert kafka_earliest.read_options()["startingOffsets"] == "earliest"
    assert kafka.read_options(from_start=True)["startingOffsets"] == "earliest"
    with pytest.raises(ValueError):
        topics.open_topic("kafka://one.test:9092")


def test_messages_round_trip_through_kafka_records(spark):
    rows = [("k", '{"a": "đ😀"}'), (None, None)]
    messages_df = create_local_df(spark, rows, "msg_key string, payload string")
    metadata = {
        "partition": lit(2),
        "offset": lit(7),
        "timestamp": lit(odd_tables.START),
    }
    assert_same_rows(
        topics.from_records(topics.to_records(messages_df).withColumns(metadata)),
        [
            (7, odd_tables.START, '{"a": "đ😀"}', "k"),
            (7, odd_tables.START, None, "2:7"),
        ],
    )
