"""Tests for streaming jobs under failures and message redelivery."""

import json
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests import odd_tables
from tests.helpers import assert_same_rows, run_sql, to_tuples
from threadwarden import schemas
from threadwarden.execution import create_local_df
from threadwarden.jobs.scoring import (
    Scorer,
    publish_scored_pages,
    read_published_comments,
)
from threadwarden.plans import reports_sql, streams_sql
from threadwarden.sources.batches import BatchTable
from threadwarden.sources.page_files import read_comment_pages
from threadwarden.sources.tables import read_table
from threadwarden.sources.topics import FolderTopic
from threadwarden.streaming import monitor
from threadwarden.streaming.application import ModerationPipeline
from threadwarden.streaming.counts import DeduplicatedCounts
from threadwarden.streaming.dashboard import RELAY, Dashboard, Relay
from threadwarden.streaming.monitor import Monitor
from threadwarden.streaming.replay import replay
from threadwarden.streaming.running import Progress, await_all, start
from threadwarden.streaming.scoring import PageScoring, VideoCounts


@pytest.fixture
def crashing(monkeypatch):
    """Wrap a job so each micro-batch fails once between its first write and its commit."""
    original_append = BatchTable.append

    def append_and_fail(*args):
        original_append(*args)
        raise OSError("crash made up for the test")

    def wrap(start_job):
        def crash_and_restart(stream_df, progress):
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(BatchTable, "append", append_and_fail)
                await_all(start_job(stream_df, progress))
            return start_job(stream_df, progress)

        return crash_and_restart

    return wrap


def test_monitor_publishes_exactly_once_after_crashes(
    spark, odd_dir, tmp_path, crashing
):
    topic = FolderTopic(f"{tmp_path}/topic")
    log_df = read_table(spark, odd_dir, "scored_messages")

    replay(log_df, "arrived_at", crashing(Monitor(topic).start), f"{tmp_path}/replay")

    details_df = monitor.read_published_details(spark, topic)
    assert_same_rows(details_df.select("msg_offset"), log_df.select("msg_offset"))
    expected = run_sql(odd_dir, streams_sql.STREAM_LABEL_COUNTS)
    assert_same_rows(monitor.read_published_counts(spark, topic), expected)


def test_dashboard_tables_are_complete_after_crashes(
    spark, odd_dir, tmp_path, crashing
):
    job = Dashboard(spark, f"{tmp_path}/tables")
    log_df = read_table(spark, odd_dir, "monitor_messages")

    replay(log_df, "arrived_at", crashing(job.start), f"{tmp_path}/replay")

    assert_same_rows(job.summary(), run_sql(odd_dir, streams_sql.STREAM_DASHBOARD))
    feed = run_sql(odd_dir, reports_sql.COMMENT_FEED).drop("place")
    assert_same_rows(job.feed.read(), feed)
    abusive_labels = ("OFFENSIVE", "HATE")
    flagged = [
        [row["msg_offset"]]
        for row in feed.to_pylist()
        if row["sentiment"] in abusive_labels
    ]
    assert_same_rows(job.flagged.read().select("msg_offset"), flagged)


def test_relay_changes_only_the_timestamp_and_logs_once(
    spark, odd_dir, tmp_path, crashing
):
    topic = FolderTopic(f"{tmp_path}/topic")
    log_df = read_table(spark, odd_dir, "monitor_messages")
    job = Relay(spark, topic, f"{tmp_path}/log")

    replay(log_df, "arrived_at", crashing(job.start), f"{tmp_path}/replay")

    input_payloads = dict(to_tuples(log_df.select("msg_offset", "payload")))
    for offset, payload in to_tuples(
        topic.sent_by(spark, RELAY).read()["msg_offset", "payload"]
    ):
        expected = json.loads(input_payloads[offset])
        if isinstance(expected.get("timestamp"), str):
            expected["timestamp"] = expected["timestamp"][:19]
        assert repr(json.loads(payload)) == repr(expected)
    expected_sql = f"""SELECT msg_offset, arrival_seconds FROM ({streams_sql.RELAY_WITH_ARRIVAL_LOG})
                 WHERE n_keys > 3"""
    assert_same_rows(job.arrival_log.read(), run_sql(odd_dir, expected_sql))


def test_redelivered_messages_only_increase_replay_counts(
    spark, odd_dir, tmp_path, crashing
):
    log_df = read_table(spark, odd_dir, "scored_messages")
    duplicated_df = log_df.union(
        log_df.withColumn("arrived_at", expr("arrived_at + INTERVAL 1 YEAR"))
    )
    job = DeduplicatedCounts(spark, f"{tmp_path}/counts")

    replay(duplicated_df, "arrived_at", crashing(job.start), f"{tmp_path}/replay")

    baseline_sql = streams_sql.STREAM_COUNTS_WITHOUT_REPLAYS
    expected_sql = f"SELECT sentiment, n_comments, n_comments + 2 * n_replays FROM ({baseline_sql})"
    assert_same_rows(job.read(), run_sql(odd_dir, expected_sql))


def test_video_counts_apply_edits_and_ignore_stale_versions(spark, tmp_path, crashing):
    def make_comment(day_fetched, comment_id, hour_edited, video_id, text):
        fetched_at = odd_tables.START.replace(day=day_fetched)
        return (
            comment_id,
            video_id,
            "An",
            None,
            f"2024-03-01T0{hour_edited}:00:00Z",
            fetched_at,
            text,
        )

    comments = [
        make_comment(1, comment_id, 2, "old", "vui") for comment_id in (1, 2, 3)
    ]
    comments += [
        make_comment(2, 1, 3, "new", "vui"),
        make_comment(2, 2, 3, "old", None),
    ]
    comments += [
        make_comment(2, 3, 1, "outdated", "bad"),
        make_comment(2, 4, 1, "new", "vui"),
    ] * 2
    data_dir = odd_tables.write(tmp_path, video_comments=comments)
    job = VideoCounts(spark, Scorer.load(spark, data_dir), f"{tmp_path}/counts")

    log_df = read_table(spark, data_dir, "video_comments")
    replay(log_df, "fetched_at", crashing(job.start), f"{tmp_path}/replay")

    assert_same_rows(job.counts.read().drop("sentiment"), [("old", 1), ("new", 2)])
    latest_df = job.labels.read().select("comment_id", "video_id")
    assert_same_rows(latest_df, [(1, "new"), (2, "old"), (3, "old"), (4, "new")])


def test_pipeline_ingests_pages_added_after_startup(spark, odd_dir, tmp_path):
    job = ModerationPipeline(spark, Scorer.load(spark, odd_dir), f"{tmp_path}/output")
    pages_df = read_comment_pages(spark, f"{tmp_path}/landing", "json", stream=True)
    queries = job.start(pages_df, Progress(f"{tmp_path}/checkpoint"))
    try:
        page = tmp_path / "page.json"
        page.write_text(
            odd_tables.make_page_body([{"textDisplay": "vui"}, {"textDisplay": "bad"}])
        )
        page.rename(tmp_path / "landing" / page.name)
        deadline, totals = time.monotonic() + 180, None
        while totals != (2, 2) and time.monotonic() < deadline:
            for query in queries:
                query.processAllAvailable()
            totals = job.summary().agg(F.sum("n"), F.max("total_comments")).first()
    finally:
        for query in queries:
            query.stop()

    assert totals == (2, 2)


def test_no_data_loss_with_old_files_backfills_or_new_checkpoints(
    spark, odd_dir, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/scored")
    scorer = Scorer.load(spark, odd_dir)
    job = PageScoring(scorer, topic, f"{tmp_path}/aside")

    def write_page(dir_name, text, days_old=0):
        page = tmp_path / dir_name / f"{text}.json"
        page.parent.mkdir(exist_ok=True)
        page.write_text(odd_tables.make_page_body([{"textDisplay": text}]))
        os.utime(page, (time.time() - days_old * 86_400,) * 2)
        return str(page.parent)

    def process_available(landing_dir):
        pages_df = read_comment_pages(spark, landing_dir, "json", stream=True)
        await_all(
            job.start(pages_df, Progress(f"{landing_dir}-checkpoint", drain=True))
        )

    backfill_df = read_comment_pages(spark, write_page("backlog", "backfill"), "json")
    publish_scored_pages(backfill_df, scorer, topic, f"{tmp_path}/aside")
    process_available(write_page("landing", "new"))
    process_available(write_page("landing", "old", days_old=30))
    process_available(write_page("elsewhere", "restarted"))

    published_df = read_published_comments(spark, topic).select("raw_comment")
    assert_same_rows(published_df, zip(["backfill", "new", "old", "restarted"]))


def test_leaderboard_upserts_changed_users_and_publishes_all(spark, tmp_path, crashing):
    def make_message(day, author):
        payload = json.dumps({"author": author, "label": 1})
        return day, odd_tables.START.replace(day=day), payload

    rows = [make_message(1, author) for author in ("a", "b", "c", None)] + [
        make_message(2, "c")
    ]
    log_df = create_local_df(spark, rows, schemas.TABLES["scored_messages"])
    topic = FolderTopic(f"{tmp_path}/topic")

    replay(
        log_df,
        "arrived_at",
        crashing(Monitor(topic).start_leaderboard),
        f"{tmp_path}/replay",
    )

    leaderboard_df = monitor.read_published_leaderboard(spark, topic)
    assert_same_rows(
        leaderboard_df, [(1, "c", 2), (2, "a", 1), (3, "b", 1), (4, None, 1)]
    )
    last_upsert = max(
        tmp_path.glob("replay/checkpoint/offenders/table/changes/batch-*")
    )
    assert_same_rows(spark.read.parquet(str(last_upsert)), [("c", 2)])


def test_query_failure_stops_other_queries_and_conf_is_restored(spark, tmp_path):
    original_conf = spark.conf.getAll
    rate_df = spark.readStream.format("rate").load()
    progress = Progress(str(tmp_path))
    state_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.streaming.minBatchesToRetain": "5",
    }
    healthy_query = start(
        rate_df, lambda batch_df, _: None, progress.of("healthy"), state=state_conf
    )
    failing_query = start(rate_df, lambda batch_df, _: 1 / 0, progress.of("failing"))

    with pytest.raises(StreamingQueryException):
        await_all([healthy_query, failing_query])

    assert not healthy_query.isActive
    assert spark.conf.getAll == original_conf


@pytest.mark.query("stream_detail")
def test_stream_detail(result, data_dir):
    expected = []
    for row in run_sql(data_dir, reports_sql.DECODE_SCORED_MESSAGES).to_pylist():
        timestamp = row["event_time"] and f"{row['event_time'].isoformat()}.000Z"
        fields = {"user": row["user_name"], "timestamp": timestamp}
        fields |= {
            name: row[name] for name in ("raw_comment", "clean_comment", "label")
        }
        message = {name: value for name, value in fields.items() if value is not None}
        expected.append((row["msg_offset"], message, ",".join(message), timestamp))
    published = to_tuples(result)
    assert_same_rows(
        [(key, json.loads(text), *rest) for key, text, *rest in published], expected
    )
