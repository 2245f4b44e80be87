"""Test comment scoring with the serving model against a brute-force reference."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    to_records,
    run_sql,
    table,
)
from threadwarden.functions.labels import SENTIMENTS
from threadwarden.jobs import scoring as jobs
from threadwarden.models.serving import ServingModel
from threadwarden.plans import ingestion_sql, reports_sql, scoring
from threadwarden.sources.tables import read_table
from threadwarden.sources.topics import FolderTopic, stream_folder


def clean_and_label(data_dir, raw_text):
    cleaned = brute_force.cleaner(data_dir).clean(raw_text)
    return cleaned, brute_force.conv_model(data_dir).label(cleaned)


def scored_pages(data_dir):
    return [
        (
            row["page_id"],
            row["item_index"],
            row["author"],
            row["updated_at"],
            row["comment_text"],
        )
        + clean_and_label(data_dir, row["comment_text"])
        for row in run_sql(data_dir, ingestion_sql.FLATTEN_COMMENTS).to_pylist()
        if row["comment_text"] is not None
    ]


def expected_scored_archive(data_dir):
    return [
        (
            row["comment_id"],
            row["video_id"],
            row["author"],
            row["fetched_at"],
            cleaned,
            label,
        )
        + (None if label is None else SENTIMENTS[label],)
        for row in table(data_dir, "video_comments")
        for cleaned, label in [clean_and_label(data_dir, row["comment_text"])]
    ]


def current_labels(data_dir):
    """Return the (author, label) pairs of the current comments, grouped by video ID."""
    by_video = defaultdict(list)
    for row in run_sql(data_dir, ingestion_sql.UPSERT_COMMENT_STORE).to_pylist():
        _, label = clean_and_label(data_dir, row["comment_text"])
        if None not in (row["video_id"], label):
            by_video[row["video_id"]].append((row["author"], label))
    return by_video


def expected_conv_scores(data_dir):
    model = brute_force.conv_model(data_dir)
    return [
        (row["row_id"], *model.logits(row["free_text"]), model.label(row["free_text"]))
        for row in table(data_dir, "labeled_comments")
        if row["free_text"] is not None
    ]


@pytest.mark.query("conv_scores")
def test_conv_scores(result, data_dir):
    assert_same_rows(result, expected_conv_scores(data_dir))


def test_conv_scores_with_vectors_too_large_to_broadcast(
    spark, odd_dir, large_dictionaries
):
    scored_df = scoring.conv_scores(spark, odd_dir)
    assert "Join" in get_physical_plan(scored_df)
    assert_same_rows(scored_df, expected_conv_scores(odd_dir))


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("layer <> 'input'"),
        lambda df: df.filter("layer <> 'conv'"),
        lambda df: df.filter("NOT (width = 2 AND unit_no = 2)"),
        lambda df: df.filter("NOT (layer = 'output' AND unit_no = 2)"),
        lambda df: df.union(df.limit(1)),
        lambda df: df.withColumn("weights", F.slice("weights", 1, 14)),
        lambda df: df.withColumn("bias", lit(float("nan"))),
    ],
)
def test_model_with_malformed_weights_is_rejected(spark, odd_dir, damage):
    vectors_df = read_table(spark, odd_dir, "token_vectors")
    weights_df = read_table(spark, odd_dir, "conv_weights")
    with pytest.raises(ValueError, match="units"):
        ServingModel(vectors_df, damage(weights_df))


def test_vectors_of_unequal_length_are_rejected(spark, odd_dir):
    vectors_df = read_table(spark, odd_dir, "token_vectors")
    weights_df = read_table(spark, odd_dir, "conv_weights")
    ragged_df = vectors_df.withColumn(
        "embedding", expr("slice(embedding, 1, if(token = 'a', 3, 4))")
    )
    with pytest.raises(ValueError, match="same length"):
        ServingModel(ragged_df, weights_df)


@pytest.mark.query("score_comments")
def test_score_comments(result, data_dir):
    assert_same_rows(result, expected_scored_archive(data_dir))


def test_rerun_overwrites_scored_archive(spark, odd_dir, tmp_path):
    archive_df = read_table(spark, odd_dir, "video_comments")
    scorer = jobs.Scorer.load(spark, odd_dir)
    jobs.score_archive(archive_df.limit(5), scorer, f"{tmp_path}/scored")
    jobs.score_archive(archive_df, scorer, f"{tmp_path}/scored")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scored"), expected_scored_archive(odd_dir)
    )


def test_scorer_supports_streaming_dataframes(spark, odd_dir, tmp_path):
    archive_df = read_table(spark, odd_dir, "video_comments")
    stream_df = stream_folder(
        spark, odd_dir, archive_df.schema, pathGlobFilter="video_comments.*"
    )
    scored_df = jobs.Scorer.load(spark, odd_dir).score(stream_df)
    writer = scored_df.drop("author_url", "updated_at", "comment_text").writeStream

    writer.trigger(availableNow=True).start(
        f"{tmp_path}/scored", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()

    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scored"), expected_scored_archive(odd_dir)
    )


@pytest.mark.query("score_comment_pages")
def test_score_comment_pages(result, data_dir):
    assert_same_rows(result, scored_pages(data_dir))


@pytest.mark.query("stream_score_pages")
def test_stream_score_pages(result, data_dir):
    assert_same_rows(result, scored_pages(data_dir))


def test_messages_have_all_fields_and_invalid_records_are_quarantined(
    spark, odd_dir, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    quarantine_path = f"{tmp_path}/quarantine"
    pages_df = read_table(spark, odd_dir, "comment_pages")

    jobs.publish_scored_pages(
        pages_df, jobs.Scorer.load(spark, odd_dir), topic, quarantine_path
    )

    published = to_records(topic.sent_by(spark, jobs.SCORER).read())
    fields = {tuple(json.loads(message["payload"])) for message in published}
    assert fields == {("author", "datetime", "raw_comment", "clean_comment", "label")}
    quarantined = to_records(jobs.quarantine_table(spark, quarantine_path).read())
    reasons = Counter(row["reason"] for row in quarantined)
    assert reasons == {"unreadable": 13, "error": 2, "no_text": 8}
    bodies = {page["page_id"]: page["body"] for page in table(odd_dir, "comment_pages")}
    quarantined_pages = [row for row in quarantined if row["item_index"] is None]
    assert all(row["body"] == bodies[row["page_id"]] for row in quarantined_pages)


@pytest.mark.query("moderate_pages_end_to_end")
def test_moderate_pages_end_to_end(result, data_dir):
    scored = scored_pages(data_dir)
    expected = []
    for label, sentiment in enumerate(SENTIMENTS):
        authors = [row[2] for row in scored if row[-1] == label]
        n_authors = len(set(authors) - {None})
        share = len(authors) / len(scored)
        expected.append((sentiment, len(authors), n_authors, len(scored), share))
    assert_same_rows(result, expected)


@pytest.mark.query("video_moderation_report")
def test_video_moderation_report(result, data_dir):
    expected = []
    for video, comments in current_labels(data_dir).items():
        n = Counter(label for _, label in comments)
        offences = Counter(
            author for author, label in comments if label and author is not None
        )
        top_offender = max(sorted(offences), key=offences.get, default=None)
        expected.append(
            (
                video,
                n[0],
                n[1],
                n[2],
                1 - n[0] / len(comments),
                len(offences),
                top_offender,
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.query("stream_video_label_counts")
def test_stream_video_label_counts(result, data_dir):
    expected = [
        (video, SENTIMENTS[label], n)
        for video, comments in current_labels(data_dir).items()
        for label, n in Counter(label for _, label in comments).items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("evaluate_serving_model")
def test_evaluate_serving_model(result, data_dir):
    pairs_by_group = defaultdict(list)
    for row in table(data_dir, "labeled_comments"):
        raw_text = row["free_text"]
        if raw_text is not None and row["label_id"] in (0, 1, 2):
            variants = {
                "raw": raw_text,
                "cleaned": brute_force.cleaner(data_dir).clean(raw_text),
            }
            for variant, text in variants.items():
                predicted = brute_force.conv_model(data_dir).label(text)
                pairs_by_group[variant, row["split_name"]].append(
                    (row["label_id"], predicted)
                )
    expected = []
    for group, pairs in pairs_by_group.items():
        n_correct = sum(label == predicted for label, predicted in pairs)
        n_false_negatives = sum(label > 0 == predicted for label, predicted in pairs)
        scores = n_correct / len(pairs), brute_force.macro_f1(pairs)
        expected.append((*group, len(pairs), n_correct, n_false_negatives, *scores))
    assert_same_rows(result, expected)


@pytest.mark.query("rescore_agreement")
def test_rescore_agreement(result, data_dir):
    transitions = Counter(
        (
            row["sentiment"],
            SENTIMENTS[brute_force.conv_model(data_dir).label(row["clean_comment"])],
        )
        for row in run_sql(data_dir, reports_sql.DECODE_SCORED_MESSAGES).to_pylist()
        if row["clean_comment"] is not None
    )
    expected = [
        (old, new, transitions[old, new]) for old in SENTIMENTS for new in SENTIMENTS
    ]
    assert_same_rows(result, expected)
