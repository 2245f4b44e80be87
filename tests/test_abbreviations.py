"""Tests for abbreviation expansion and expansion model training."""

from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, to_records, run_sql, table
from threadwarden.jobs.training import train_and_apply_expansions
from threadwarden.operators.cleaning import Cleaner
from threadwarden.plans import abbreviations, abbreviations_sql
from threadwarden.sources.tables import read_table


def is_usable(row):
    start, end = row["start_index"], row["end_index"]
    complete = None not in row.values()
    return (
        complete
        and 0 <= start < end <= len(row["cmt"])
        and row["cmt"][start:end] == row["abb"]
    )


def merged_examples(folder):
    return run_sql(folder, abbreviations_sql.MERGE_ABBREVIATION_EXAMPLES).to_pylist()


@pytest.mark.query("resolve_abbreviations")
def test_resolve_abbreviations(result, data_dir):
    reference = brute_force.cleaner(data_dir)
    expected = [
        (row["comment_id"], raw and reference.resolve_abbreviations(raw))
        + (len(reference.occurrences(raw or "")),)
        for row in table(data_dir, "video_comments")
        for raw in [row["comment_text"]]
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("splice_expansions")
def test_splice_expansions(result, data_dir):
    spans_by_text = defaultdict(list)
    usable = filter(is_usable, table(data_dir, "abbreviation_examples"))
    for row in sorted(usable, key=lambda row: (row["start_index"], -row["example_id"])):
        if all(end <= row["start_index"] for _, end, _ in spans_by_text[row["cmt"]]):
            spans_by_text[row["cmt"]].append(
                (row["start_index"], row["end_index"], row["origin"])
            )
    expected = [
        (cmt, brute_force.replace_spans(cmt, spans), len(spans))
        for cmt, spans in spans_by_text.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "name", ["predict_expansions", "evaluate_expansion_model", "abbreviation_features"]
)
def test_models_too_large_to_broadcast_match_sql(
    spark, odd_dir, large_dictionaries, name
):
    expected = run_sql(odd_dir, getattr(abbreviations_sql, name.upper()))
    assert_same_rows(getattr(abbreviations, name)(spark, odd_dir), expected)


def test_expansion_model_beats_most_frequent_baseline(spark, sample_dir):
    usable = list(filter(is_usable, merged_examples(sample_dir)))
    train_counts = defaultdict(Counter)
    for row in usable:
        if row["split_name"] == "train":
            train_counts[row["abb"]][row["origin"]] += 1
    most_frequent = {
        abb: counts.most_common(1)[0][0] for abb, counts in train_counts.items()
    }

    rows = to_records(abbreviations.train_expansion_model(spark, sample_dir))

    held_out_ids = [
        row["example_id"] for row in usable if row["split_name"] in ("dev", "test")
    ]
    assert sorted(row["example_id"] for row in rows) == sorted(held_out_ids)
    assert {row["predicted"] for row in rows} <= set().union(*train_counts.values())
    baseline = sum(
        most_frequent.get(row["abb"]) == row["origin"] for row in rows
    ) / len(rows)
    assert (
        sum(row["predicted"] == row["origin"] for row in rows) / len(rows)
        > baseline + 0.2
    )


def test_training_quarantines_invalid_examples_and_cleaner_uses_model(
    spark, odd_dir, tmp_path
):
    examples_df = read_table(spark, odd_dir, "abbreviation_examples")

    predictions = to_records(train_and_apply_expansions(examples_df, str(tmp_path)))

    assert {row["abb"]: row["predicted"] for row in predictions}.keys() == {
        "cv",
        "v n",
        "làm",
    }
    assert {row["predicted"] for row in predictions} <= {"công việc", "nhắn tin"}
    quarantined = table(f"{tmp_path}/set_aside", "abbreviation_examples")
    invalid_ids = {
        row["example_id"] for row in merged_examples(odd_dir) if not is_usable(row)
    }
    assert {row["example_id"] for row in quarantined} == invalid_ids
    cleaner = Cleaner.load(spark, odd_dir, expansion_model=f"{tmp_path}/model")
    cleaned_df = cleaner.clean(spark.sql("SELECT 'Đi cv nt' AS raw"), "raw")
    assert cleaned_df.first().clean_text == "đi công_việc nhắn tin"
