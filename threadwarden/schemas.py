"""Explicit schemas for the tables the library reads and writes. Schemas are never inferred."""

_LOGGED_MESSAGE = "msg_offset bigint, arrived_at timestamp, payload string"

MESSAGE = f"{_LOGGED_MESSAGE}, msg_key string"

_CLASS_SCORES = "class_name string, precision_score double, recall_score double, f1_score double, n_true bigint"

TABLES = {
    # Comments and messages.
    "video_comments": (
        "comment_id bigint, video_id string, author string, author_url string, "
        "updated_at string, fetched_at timestamp, comment_text string"
    ),
    "comment_pages": (
        "page_id bigint, video_url string, page_token string, fetched_at timestamp, body string"
    ),
    "scored_messages": _LOGGED_MESSAGE,
    "monitor_messages": _LOGGED_MESSAGE,
    # Annotations and training logs.
    "labeled_comments": "row_id bigint, split_name string, free_text string, label_id int",
    "abbreviation_examples": (
        "example_id bigint, split_name string, abb string, start_index int, end_index int, "
        "cmt string, origin string"
    ),
    "epoch_logits": (
        "run_id bigint, epoch int, split_name string, batch_no int, row_id bigint, "
        "label_id int, logits array<double>"
    ),
    # Dictionaries and models.
    "rewrite_rules": "rule_order bigint, dict_name string, rule_key string, rule_value string",
    "word_lists": "entry_id bigint, list_name string, entry_text string",
    "vocabulary": "token string, token_id bigint, n_uses bigint, n_rows bigint",
    "token_vectors": "token_id bigint, token string, embedding array<float>",
    "conv_weights": "layer string, width int, unit_no int, bias float, weights array<float>",
    "expansion_weights": "origin string, feature_kind string, feature string, weight double",
    "context_terms": "term string, term_index int, n_uses bigint, n_docs bigint, idf double",
    "design": "name string",
    "label_codes": "code int, label int",
    "network_weights": "name string, shape array<int>, weights array<double>",
    "linear_weights": "label int, bias double, weights array<double>",
    # Training artifacts saved alongside a model.
    "history": (
        "epoch int, train_loss double, train_accuracy double, dev_loss double, "
        f"dev_accuracy double, dev_macro_f1 double, dev_report array<struct<{_CLASS_SCORES}>>, "
        "saved boolean"
    ),
    "iteration_losses": "iteration int, loss double",
    "test_predictions": (
        "row_id bigint, label_id int, predicted int, p_clean double, p_offensive double, "
        "p_hate double"
    ),
    "test_report": _CLASS_SCORES,
    "test_confusion": "true_label int, predicted int, n bigint",
}
