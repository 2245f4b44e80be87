"""Tests for importing assets and deploying newly trained models."""

from collections import Counter

import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, to_records, run_sql, table
from tests.test_training import f1_gain_over_majority_baseline, usable
from threadwarden.jobs import importing, training
from threadwarden.models.classifier import BagOfWordsArchitecture
from threadwarden.operators.cleaning import Cleaner
from threadwarden.plans import abbreviations_sql, cleaning_sql, ingestion_sql
from threadwarden.sources.tables import read_table


def expected_assets(folder):
    def select_rows(columns, sql, condition="true"):
        result = run_sql(folder, f"SELECT {columns} FROM ({sql}) WHERE {condition}")
        return zip(*(column.to_pylist() for column in result.columns))

    def add_row_numbers(kind, entries):
        row_numbers = Counter()
        for name, *rest in entries:
            row_numbers[name] += 1
            yield kind, name, row_numbers[name], *rest

    word_rows = sorted(table(folder, "word_lists"), key=lambda row: row["entry_id"])
    words = dict.fromkeys(
        (row["list_name"], row["entry_text"], None, None) for row in word_rows
    )
    weights = sorted(
        (row["feature_kind"], row["feature"], row["origin"], row["weight"])
        for row in table(folder, "expansion_weights")
    )
    return [
        *select_rows(
            "'rule', dict_name, rule_no, rule_key, rule_value, NULL",
            cleaning_sql.LOAD_DICTIONARIES,
            "usable",
        ),
        *add_row_numbers("word", (word for word in words if word[1])),
        *select_rows(
            "'example', split_name, merged_index, abb, origin, NULL",
            abbreviations_sql.MERGE_ABBREVIATION_EXAMPLES,
        ),
        *select_rows(
            "'term', 'context', term_index, term, NULL, idf",
            abbreviations_sql.TFIDF_VOCABULARY,
        ),
        *add_row_numbers("weight", weights),
    ]


@pytest.mark.query("import_cleaning_assets")
def test_import_cleaning_assets(result, data_dir):
    assert_same_rows(result, expected_assets(data_dir))


def test_reimport_overwrites_assets_and_cleaning_matches_reference(
    spark, odd_dir, tmp_path
):
    names = (*importing.SHEET_TABLES, "expansion_weights")
    folder = f"{tmp_path}/assets"
    tables = [read_table(spark, odd_dir, name) for name in names]

    importing.import_assets(*(df.limit(2) for df in tables), folder)
    importing.import_assets(*tables, folder)

    comments_df = read_table(spark, odd_dir, "video_comments")
    for row in to_records(
        Cleaner.load(spark, folder).clean(comments_df, "comment_text")
    ):
        assert row["clean_text"] == brute_force.cleaner(odd_dir).clean(
            row["comment_text"]
        )


def check_serving_results(result, folder, least_gain):
    """Assert that all comments and test rows are scored and identical texts get the same label.

    Given enough training rows, F1 must also beat the majority baseline by more than `least_gain`.
    """
    comments = run_sql(folder, ingestion_sql.FLATTEN_COMMENTS).to_pylist()
    texts = [
        ("page", row["page_id"], row["item_index"], row["comment_text"])
        for row in comments
    ]
    texts += [
        ("test", row["row_id"], 0, row["free_text"]) for row in usable(folder, "test")
    ]
    n_input_cols = 4 if "raw_comment" in result.column_names else 3
    clean = brute_force.cleaner(folder).clean
    expected = [
        (*row[:n_input_cols], clean(row[3])) for row in texts if row[3] is not None
    ]
    assert_same_rows(result.drop("label"), expected)

    rows = to_records(result)
    predictions = {(row["clean_comment"], row["label"]) for row in rows}
    assert len(predictions) == len(dict(predictions)) and set(
        dict(predictions).values()
    ) <= {0, 1, 2}
    if len(usable(folder, "train")) >= 1000:
        labels = {
            row["source_id"]: row["label"]
            for row in rows
            if row["source_name"] == "test"
        }
        assert f1_gain_over_majority_baseline(folder, labels) > least_gain


@pytest.mark.query("train_serving_model_end_to_end")
def test_train_serving_model_end_to_end(result, data_dir):
    check_serving_results(result, data_dir, least_gain=0.1)


@pytest.mark.query("serve_trained_classifier")
def test_serve_trained_classifier(result, data_dir):
    check_serving_results(result, data_dir, least_gain=0.25)


def test_load_or_train_scorer_raises_without_dev_split(spark, odd_dir, tmp_path):
    corpus_df = read_table(spark, odd_dir, "labeled_comments").filter(
        "split_name != 'dev'"
    )
    cleaner = Cleaner.load(spark, odd_dir)
    with pytest.raises(ValueError, match="dev split"):
        training.load_or_train_scorer(
            corpus_df, cleaner, str(tmp_path), BagOfWordsArchitecture()
        )
