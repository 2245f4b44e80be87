"""Test JSON decoding, routing and relaying on synthetic messages with hand-written expectations."""

from datetime import datetime

from tests.helpers import assert_same_rows
from threadwarden.execution import create_local_df
from threadwarden.operators import messages, pages


def make_payload_df(spark, payloads):
    return create_local_df(
        spark, enumerate(payloads), "msg_offset bigint, payload string"
    )


def assert_decoded_rows(decoded_df, columns, expected):
    expected_rows = [(offset, *row) for offset, row in enumerate(expected.values())]
    assert_same_rows(decoded_df.select("msg_offset", *columns.split()), expected_rows)


def test_scored_messages_are_decoded(spark):
    null_fields = (None, None, None, None)
    expected = {
        '{"author": "\\u0110an", "datetime": "2024-03-01T07:30:15.900+07:00", "label": 1}': (
            True,
            "Đan",
            datetime(2024, 3, 1, 0, 30, 15),
            1,
            "OFFENSIVE",
        ),
        '{"label": 0, "datetime": "2024-02-30T00:00:00Z"}': (
            True,
            None,
            None,
            0,
            "CLEAN",
        ),
        '{"label": -1, "more": {"a": 1, "a": 2}}': (True, None, None, -1, "HATE"),
        '{"label": "1"}': (True, *null_fields),
        '{"label": 1.0}': (True, *null_fields),
        '{"label": 4294967296}': (True, *null_fields),
        '{"label": 1} tail': (False, *null_fields),
        '[{"label": 1}]': (False, *null_fields),
        '{"label": 1': (False, *null_fields),
        None: (False, *null_fields),
    }
    decoded_df = messages.decode_scored(make_payload_df(spark, expected))
    assert_decoded_rows(
        decoded_df, "readable user_name event_time label sentiment", expected
    )


def test_messages_are_routed_by_field_count_and_field_name(spark):
    expected = {
        '{"user": null, "timestamp": "t", "raw_comment": "r", "label": 2}': (
            "detail",
            "detail",
            "HATE",
            None,
        ),
        '{"user": "u", "raw_comment": "r", "label": 0}': (
            "ignored",
            "detail",
            "CLEAN",
            None,
        ),
        '{"raw_comment": "r", "label": 1}': ("count", "detail", "OFFENSIVE", None),
        '{"sentiment": "HATE", "count": 7}': ("count", "count", "HATE", 7),
        '{"sentiment": "HATE", "count": "7"}': ("count", "count", "HATE", None),
        '{"user": "u", "most_hate_speech": 3}': ("count", "offender", None, None),
        "{}": ("ignored", "ignored", None, None),
        "7": ("unreadable", "unreadable", None, None),
    }
    routed_df = messages.route_messages(make_payload_df(spark, expected))
    assert_decoded_rows(
        routed_df, "kind_by_count kind_by_name sentiment count", expected
    )


def test_only_top_level_timestamp_is_truncated(spark):
    short = "2024-03-01T07:30:15"
    nested = '"x": {"a": 1, "a": "}", "timestamp": "%s"}' % ("9" * 30)
    expected = {
        f'{{"timestamp" : "{short}.000Z", "n": 1.50}}': [
            f'{{"timestamp" : "{short}", "n": 1.50}}'
        ],
        f'{{{nested}, "timestamp": "{short}\\u005a"}}': [
            f'{{{nested}, "timestamp":"{short}"}}'
        ],
        f'{{"\\u0074imestamp": "{short}Z", {nested}}}': [
            f'{{"timestamp":"{short}", {nested}}}'
        ],
        f'{{"timestamp": 5, {nested}}}': [f'{{"timestamp": 5, {nested}}}'],
    }
    routed_df = messages.route_messages(make_payload_df(spark, expected))
    assert_decoded_rows(messages.with_short_timestamps(routed_df), "payload", expected)


def test_duplicate_keys_in_unknown_fields_do_not_drop_comments(spark):
    def make_item(text, extra_fields=""):
        comment = '{"topLevelComment": {"snippet": {"textDisplay": "%s"}}}' % text
        return '{%s"snippet": %s}' % (extra_fields, comment)

    duplicate_key_item = make_item("first", '"etag": "x", "etag": "y", ')
    items = [duplicate_key_item, "null", "5", '{"snippet": 1}', make_item("last")]
    body = '{"nextPageToken": "n", "items": [%s]}' % ", ".join(items)
    raw_df = create_local_df(
        spark, [(1, body), (2, body[:-1])], "page_id bigint, body string"
    )

    parsed_df = pages.parse_pages(raw_df)

    expected_report = [
        (1, "ok", "n", 5, 2, 2, None),
        (2, "unreadable", None, 0, 0, 0, body[:-1]),
    ]
    assert_same_rows(pages.page_report(parsed_df), expected_report)
    comments_df = pages.flatten_comments(parsed_df).select(
        "page_id", "item_index", "comment_text"
    )
    assert_same_rows(comments_df, [(1, 0, "first"), (1, 4, "last")])
