"""A small test dataset of edge-case rows.

All names, addresses, comments and malformed payloads here are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from threadwarden import schemas

START = datetime(2024, 3, 1, 23, 58, tzinfo=UTC)

TEXTS = [
    None,
    "",
    " \t\n\u00a0",
    "Việt Nam ĐẸPPP quá :) kkk https://a.test/x #vui top10, ko dc!",
    "mail a@b.test now, hi @bob. you fool",
    "k k k v/v a$ kk kkk",
    "đi cv nt 😀 cv chơi cv",
    "làm cv\tcv. nt",
    "vie\u0323\u0302t nam \x1cko\x1f ２０ x² “q” it's",
    'a "quoted", back\\slash\\"\r\nand\rmore ',
    "a b c d a b c d e",
    "nan",
    "<s> <pad> </s> <unk> bad",
    "👍🏽 1\ufe0f\u20e3 :)) :( wink",
    "x" * 7997 + " cv cv",
    "xy " * 2666 + "cvs nt",
    "bad worse vui " * 40,
    "ab cv ko " * 1200,
]

TIMES = [
    "2024-03-01T10:00:00Z",
    "2024-03-01T10:59:59.999999999Z",
    "2024-03-01T17:00:00+07:00",
    "2024-02-29T23:30:00-05:30",
    None,
    "2024-02-30T00:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01 10:00:00",
    "yesterday",
    "1969-12-31T23:59:59.5Z",
    "2024-03-01T10:00:00Z\n",
]

AUTHORS = ["An", "an", None, "An ", "", "😀", "￮"]

MALFORMED_JSON = [
    None,
    "",
    "{oops",
    '{"label": 1',
    '{"label": 1} x',
    '{"label": 1}{"label": 2}',
]
MALFORMED_JSON += [
    '[{"label": 1}]',
    "null",
    "7",
    "{'label': 1}",
    "<html>",
    '{"label": 1},null]}',
]

RULES = {
    "emoticon": [
        (":)", "🙂"),
        (":))", "😄"),
        (":(", "🙁"),
        (None, "x"),
        ("", "x"),
        ("🙁", "😢"),
    ],
    "emoji_word": [("🙂", "vui"), ("👍", "tốt"), ("😀", None)],
    "phrase": [
        ("k", "không"),
        ("v/v", "về việc"),
        ("a$", "$1 \\"),
        ("wink", ":)"),
        ("về việc", "vv"),
    ],
    "token": [
        ("ko", "hok"),
        ("hok", "không"),
        ("b", "c"),
        ("a", "b"),
        ("dc", "được rồi"),
    ],
    "": [(" spaced ", '"\r\n')],
}
RULES["token"] += [("p", "q"), ("q", "p"), ("now", ""), ("ko", "never"), ("d", None)]

WORD_LISTS = {
    "ambiguous": ["cv", "nt", "cv", None, "", "ZZ", "more"],
    "compound": [
        "việt nam",
        "công việc",
        "a b",
        "b c d",
        "c d",
        "c d e",
        "a  b",
        "ha",
        None,
        "",
    ],
}

VOCABULARY = "<s> <pad> </s> <unk> bad worse vui không việt_nam a cv".split()


def write(folder: Path, **overrides: list[tuple]) -> str:
    """Write all tables as Parquet, applying per-table row overrides, and return the folder path."""
    for name, rows in {**_build_tables(), **overrides}.items():
        fields = [field.split(" ") for field in schemas.TABLES[name].split(", ")]
        columns = {
            column: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
            for i, (column, data_type) in enumerate(fields)
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def make_page_body(comments: list[dict | None], next_token: str | None = None) -> str:
    """Build the JSON response body for one page of the comment API."""
    items = [
        {"snippet": {"topLevelComment": {"snippet": comment}}} for comment in comments
    ]
    return json.dumps({"nextPageToken": next_token, "items": items})


_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def _build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    rules = [(name, *rule) for name, dict_rules in RULES.items() for rule in dict_rules]
    entries = [(name, entry) for name, words in WORD_LISTS.items() for entry in words]
    splits = ["train", "dev", "train", "test", "train"]
    labels = [0, 1, 2, 0, None, 10, -1, 2, 1, 0, 0]
    return {
        "video_comments": _make_comments(rng),
        "comment_pages": _make_pages(),
        "scored_messages": _make_message_log(rng, _make_scored_payloads()),
        "monitor_messages": _make_message_log(rng, _make_mixed_payloads()),
        "labeled_comments": [
            *zip(range(72), cycle(splits), cycle(TEXTS), cycle(labels)),
            (-5, "Train/2", "bad", 5),
        ],
        "abbreviation_examples": _make_examples(),
        "epoch_logits": _logits(rng),
        "rewrite_rules": [(3 * i - 9, *rule) for i, rule in enumerate(rules)][::-1],
        "word_lists": [(i, *entry) for i, entry in enumerate(entries)],
        "token_vectors": [
            (i if i < 3 else 1000 * i, token, _random_vector(rng, 4))
            for i, token in enumerate(VOCABULARY)
        ],
        "conv_weights": [
            (
                layer,
                width,
                unit_no,
                rng.randint(-2, 2) / 8,
                _random_vector(rng, n_inputs),
            )
            for layer, width, n_units, n_inputs in [
                ("output", 1, 3, 5),
                ("conv", 5, 2, 15),
                ("conv", 2, 3, 6),
                ("input", 1, 3, 4),
            ]
            for unit_no in range(n_units)
        ],
        "expansion_weights": [
            ("công việc", "abb", "cv", 1.0),
            ("công viên", "abb", "cv", 1.0),
            ("công viên", "term", "chơi", -0.75),
            ("công việc", "term", "làm", 0.5),
            ("công viên", "position", "3", 2.0),
            ("công viên", "position", "8000", -9.0),
            ("nhắn tin", "abb", "nt", 1.0),
            ("nhắn tin", "bias", "", -0.25),
            ("nt cv", "position", "7998", 5.0),
        ],
    }


def _random_vector(rng: random.Random, n: int) -> list[float]:
    return [rng.randint(-8, 8) / 8 for _ in range(n)]


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(
        seconds=rng.choice([0, 0, 0.25, 59.999999, 60, 130, 200_000])
    )


def _make_comments(rng: random.Random) -> list[tuple]:
    videos = ["hot", "hot", "hot", "Hot", None]
    rows = [
        (i % 55, rng.choice(videos), author, author and f"https://host.test/{i % 2}")
        + (rng.choice(TIMES), _random_timestamp(rng), text)
        for i, author, text in zip(range(90), cycle(AUTHORS), cycle(TEXTS))
    ]
    return rows + rows[3:6]


def _make_pages() -> list[tuple]:
    comments = [
        {
            "textDisplay": text,
            "authorDisplayName": author,
            "updatedAt": time,
            "likes": [1],
        }
        for text, author, time in zip(TEXTS, cycle(AUTHORS), cycle(TIMES))
    ]
    anonymous = {"textDisplay": "bad", "updatedAt": "never"}
    valid_item = json.loads(make_page_body([anonymous]))["items"][0]
    malformed = [
        None,
        7,
        {},
        {"snippet": "x"},
        {"snippet": {"topLevelComment": {"snippet": []}}},
    ]
    video_url = "https://host.test/watch?v=one"
    pages = [
        (video_url, None, make_page_body(comments[:9], "t1")),
        (video_url, "t1", make_page_body(comments[9:], "t2")),
        (video_url, "t1", make_page_body([anonymous, {}, None], "t3")),
        (video_url, "t2", make_page_body([], "t3")),
        (video_url, "t3", make_page_body([], "t1")),
        (video_url, "lost", make_page_body([], "lost")),
        ("https://host.test/one", None, make_page_body([anonymous], "t1")),
        (
            None,
            None,
            json.dumps(
                {"items": [*malformed, valid_item], "nextPageToken": ""}, indent=1
            ),
        ),
        (None, "", '{"items": {"a": 1}, "error": null, "nextPageToken": 5}'),
        ("two", None, '{"error": {"code": 403}, "nextPageToken": "t9"}'),
        ("two", None, json.dumps({"error": "partial", "items": [valid_item]})),
        ("two", None, json.dumps({"Items": [valid_item]})),
        *(
            ("three", None, body)
            for body in [*MALFORMED_JSON, make_page_body([anonymous])[:-1]]
        ),
    ]
    return [
        (i, url, token, START + timedelta(hours=i % 3), body)
        for i, (url, token, body) in enumerate(pages)
    ]


def _make_scored_payloads() -> list[str | None]:
    labels = [0, 1, 2, 0, 7, -1, None, "1", 1.0, 1.5, 2**31, True, [1]]
    fields = ("label", "author", "datetime", "raw_comment", "clean_comment")
    values = zip(
        labels * 4, cycle(AUTHORS), cycle(TIMES), cycle(TEXTS), cycle(TEXTS[:-1])
    )
    payloads = [json.dumps(dict(zip(fields, row))) for row in values]
    variants = [
        '{"label": 2, "author": null}',
        ' {"label":2,"extra":{"label":0}}\n',
        "{}",
    ]
    return payloads + payloads[:5] + variants + MALFORMED_JSON


def _make_mixed_payloads() -> list[str | None]:
    fields = ("label", "user", "timestamp", "raw_comment", "clean_comment")
    labels = [0, 1, 2, None, 7, "2", 0.5] * 4
    values = zip(
        labels, cycle(AUTHORS[:5]), cycle(TIMES), cycle(TEXTS), cycle(TEXTS[:4])
    )
    details = [{k: v for k, v in zip(fields, row) if v is not None} for row in values]
    names = ["CLEAN", "HATE", "clean", "CLEAN", None, 3]
    counts = [
        {"sentiment": name, "count": n}
        for name, n in zip(
            cycle(names), [5, 9, 2, 2**40, 4, 4, 1, "8", 7.5, None, 3, 3, 0, 9, 6]
        )
    ]
    edge_cases = [
        {"user": "An", "most_hate_speech": 3},
        {"sentiment": "HATE", "count": 99, "id": 1},
        {
            "user": None,
            "timestamp": 20240301,
            "label": None,
            "nested": {"timestamp": TIMES[0]},
        },
        {"nested": {"timestamp": TIMES[0]}, "user": None, "timestamp": TIMES[1]},
        {"label": 1.0, "timestamp": TIMES[2]},
        {},
    ]
    return [
        *map(json.dumps, details + counts + edge_cases + details[:3]),
        *MALFORMED_JSON,
    ]


def _make_message_log(rng: random.Random, payloads: list[str | None]) -> list[tuple]:
    offsets = [(i - 3) ** 9 for i in range(len(payloads))]
    rng.shuffle(offsets)
    return [
        (offset, _random_timestamp(rng), payload)
        for offset, payload in zip(offsets, payloads)
    ]


def _make_examples() -> list[tuple]:
    long_text = "x" * 7998 + " cv làm"
    rows = [
        ("train", "cv", 3, 5, "đi cv chơi", "công viên"),
        ("test", "cv", 3, 5, "đi cv chơi", "công viên"),
        ("dev", "cv", 3, 5, "đi cv chơi", "công viên"),
        ("train", "cv", 3, 5, "đi cv chơi", "công việc"),
        ("train", "cv", 6, 8, "😀 Làm cv nt làm", "công việc"),
        ("train", "nt", 9, 11, "😀 Làm cv nt làm", "nhắn tin"),
        ("dev", "v n", 7, 10, "😀 Làm cv nt làm", "overlap"),
        ("extra", "cv", 7999, 8001, long_text, "công viên"),
        ("test", "làm", 8002, 8005, long_text, "late"),
        ("train", "cv", 0, 2, "cv a_b 12 e\u0301e", None),
        *[("train", None, None, None, None, None)] * 2,
        *(
            ("dev", "cv", start, end, "a cv", "công việc")
            for start, end in [
                (1, 3),
                (2, 2),
                (4, 2),
                (-2, 4),
                (2, 9),
                (2**31 - 1, -(2**31)),
            ]
        ),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def _logits(rng: random.Random) -> list[tuple]:
    nan, inf = float("nan"), float("inf")
    edge_cases = [
        None,
        [],
        [1.0, 2.0],
        [1.0, None, 0.0],
        [nan, 0.0, 0.0],
        [0.0, -inf, 0.0],
        [0.0] * 4,
    ]
    edge_cases += [[0.0, 0.0, 0.0], [1.0, 3.0, 3.0], [900.0, -900.0, 899.0]]
    rows = [
        (1, epoch, split, i // 7, first_id + i)
        + (rng.choice([0, 0, 1, 2, None, 5]), _random_vector(rng, 3))
        for epoch in range(1, 5)
        for split, first_id in [("train", 0), ("dev", 30), ("test", 60)]
        for i in range(18)
    ]
    rows += [(2, 1, "test", 0, i, 1, logits) for i, logits in enumerate(edge_cases)]
    rows += [(3, epoch, "dev", 0, 1, 2, [1.0, 0.0, 0.0]) for epoch in (1, 2)]
    rows += [(4, epoch, "dev", 0, 1, 0, [1.0, 0.0, 0.0]) for epoch in (1, 2)]
    return rows + rows[::5]
