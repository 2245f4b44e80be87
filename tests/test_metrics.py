"""Tests for classification metrics on an example small enough to verify by hand."""

import pytest

from tests.helpers import assert_same_rows
from threadwarden.execution import create_local_df
from threadwarden.operators import metrics


@pytest.fixture
def predictions(spark):
    rows = zip(
        [0, 0, 0, 0, 1, 1, 2, 2], [0, 0, 0, 1, 1, 0, 2, 0], [0] * 5 + [1] * 3, [1.0] * 8
    )
    return create_local_df(
        spark, rows, "label_id int, predicted int, batch_no int, loss double"
    )


def test_accuracy_and_macro_f1(predictions):
    assert_same_rows(
        predictions.agg(metrics.accuracy(), metrics.macro_f1()), [(5 / 8, 11 / 18)]
    )


def test_partial_last_batch_is_overweighted_only_in_batch_accuracy(predictions):
    metrics_df = metrics.epoch_metrics(predictions, by=[]).select(
        "accuracy", "batch_accuracy"
    )
    assert_same_rows(metrics_df, [(5 / 8, (4 / 5 + 1 / 3) / 2)])


def test_classification_report_swaps_labels_and_predictions_in_compat_mode(predictions):
    def get_first_class_report(**options):
        return metrics.classification_report(predictions, **options).filter(
            "class_name = '0'"
        )

    assert_same_rows(get_first_class_report(), [("0", 0.6, 0.75, 2 / 3, 4)])
    assert_same_rows(get_first_class_report(compat=True), [("0", 0.75, 0.6, 2 / 3, 5)])
