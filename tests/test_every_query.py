"""Tests across the query catalog for empty-input handling and scalable physical plans."""

import re

import pytest

from tests import odd_tables
from tests.helpers import get_physical_plan, run_queries_concurrently, to_tuples
from threadwarden.functions.sequences import SPECIAL_TOKENS
from threadwarden.plans.catalog import all_queries

QUERIES = all_queries()

GROWING_TABLES = (
    "video_comments",
    "comment_pages",
    "scored_messages",
    "monitor_messages",
    "labeled_comments",
    "abbreviation_examples",
    "epoch_logits",
)

NEED_TRAINING_ROWS = {
    "train_evaluate_classifier",
    "fine_tune_encoder",
    "train_conv_head",
    "fit_pooled_classifier",
    "retrain_and_score_comments",
    "train_expansion_model",
    "train_serving_model_end_to_end",
    "serve_trained_classifier",
}

EMPTY_INPUT_ROW_COUNTS = {
    "approx_daily_offenders": 1,
    "cleaning_step_audit": 16,
    "import_cleaning_assets": 42,
    "label_shares": 3,
    "load_dictionaries": 25,
    "moderate_pages_end_to_end": 3,
    "rescore_agreement": 9,
    "stream_dashboard": 3,
    "token_rewrite_usage": 8,
    "train_word_vectors": len(SPECIAL_TOKENS),
}


@pytest.fixture(scope="module")
def empty_outcomes(spark, tmp_path_factory):
    folder = odd_tables.write(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(GROWING_TABLES, [])
    )
    return run_queries_concurrently(spark, folder, QUERIES)


@pytest.fixture
def many_splits(spark):
    """Lower the maximum partition size so even a small file has more input splits than cores."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - NEED_TRAINING_ROWS))
def test_empty_tables(empty_outcomes, name):
    result = empty_outcomes[name].result()
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    count_cols = [
        col for col in result.column_names if re.fullmatch("n|n_.*|total_.*", col)
    ]
    assert all(
        count == 0 for row in to_tuples(result.select(count_cols)) for count in row
    )


@pytest.mark.parametrize("name", sorted(NEED_TRAINING_ROWS))
def test_training_raises_on_empty_input(empty_outcomes, name):
    with pytest.raises(ValueError, match="no usable"):
        empty_outcomes[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "clean_comments",
        "predict_expansions",
        "flatten_comments",
        "embed_tokens",
        "tfidf_weights",
        "flagged_comments",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, sample_dir, many_splits, name
):
    assert not re.search(
        "Exchange|Python", get_physical_plan(QUERIES[name](spark, sample_dir))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = get_physical_plan(QUERIES["clean_comments"](spark, odd_dir))
    assert "ReadSchema: struct<comment_id:bigint,comment_text:string>" in plan
    plan = get_physical_plan(QUERIES["select_best_epoch"](spark, odd_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(split_name,dev\)", plan)


def test_expensive_expressions_are_evaluated_once(spark, odd_dir):
    assert (
        get_physical_plan(QUERIES["flagged_comments"](spark, odd_dir)).count(
            "from_json"
        )
        == 1
    )
    plan = get_physical_plan(QUERIES["video_moderation_report"](spark, odd_dir))
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1
    assert plan.count("network_logits") == plan.count("https?://") == 1


def test_recent_comments_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        QUERIES["recent_comments"](spark, odd_dir)
    )
