"""Test cleaning rules on known examples, and against brute force on random texts and tables."""

import random
from functools import partial
from itertools import islice, permutations

import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force, odd_tables
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    run_queries_concurrently,
    table,
    to_tuples,
)
from threadwarden.execution import create_local_df
from threadwarden.functions import text
from threadwarden.jobs.scoring import Scorer
from threadwarden.operators.cleaning import Cleaner
from threadwarden.plans import cleaning
from threadwarden.sources.tables import read_table
from threadwarden.sources.topics import stream_folder

# The addresses and names in these examples are synthetic.
EXAMPLES = [
    (text.normalize_text, " ĐẸP   Quá\u00a0", "đẹp quá"),
    (text.strip_urls, "xem https://a.test/x nhé", "xem nhé"),
    (text.strip_urls, "awww.ok", "a"),
    (text.strip_emails, "mail a@b.test now", "mail now"),
    (text.strip_emails, "hi @bob. you fool", "hi @bob. you fool"),
    (partial(text.strip_emails, compat=True), "hi @bob. you fool", ""),
    (text.strip_tags, "@an chào #vui c#sharp # x", "chào c # x"),
    (text.drop_digit_tokens, "top10 hay\t2024 x²", "hay x²"),
    (text.strip_sentence_punct, "a,b.c?d!", "a b c d"),
    (text.normalize_laughter, "kk kkk", "ha ha ha ha"),
    (partial(text.normalize_laughter, compat=True), "kk kkk", "ha ha ha ha k"),
    (text.strip_emoji, "a😀b", "a b"),
    (text.collapse_repeats, "đẹppp quááá good!!", "đẹp quá god!!"),
    (text.strip_symbols, "a_b-c it's 9“x”", "a b c it's x"),
    (text.has_repeated_char, "a  b", False),
    (text.has_repeated_char, "a!!", True),
    (text.has_space, "a\u00a0b", False),
    (text.has_non_alpha, "đẹp", False),
    (text.has_non_alpha, "", False),
]

FRAGMENTS = [*"aabk     @@..#:/_'!1２²Σİ\t\n\u00a0\x1c\x85\u0301\u200d😀𝐚"]
FRAGMENTS += ["kk", "haha", "www.", "http://"]


def random_texts(fragments, n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(n)]


def to_comment_rows(texts):
    return [
        (i, "video", None, None, None, odd_tables.START, text)
        for i, text in enumerate(texts)
    ]


def expected_rows(folder, *rules):
    return [
        (row["comment_id"], *(None if raw is None else rule(raw) for rule in rules))
        for row in table(folder, "video_comments")
        for raw in [row["comment_text"]]
    ]


def test_rules_on_known_examples(spark):
    results = (
        spark.range(1).select(*(rule(lit(raw)) for rule, raw, _ in EXAMPLES)).first()
    )
    assert list(results) == [expected for _, _, expected in EXAMPLES]


def test_full_pipeline_on_known_example(spark, odd_dir):
    raw = "Việt Nam ĐẸPPP quá :) kkk https://a.test/x #vui top10, ko dc!"
    cleaned_df = Cleaner.load(spark, odd_dir).clean(
        create_local_df(spark, [[raw]], "raw string"), "raw"
    )
    assert to_tuples(cleaned_df) == [(raw, "việt_nam đẹp quá ha ha không được rồi")]


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("normalize_text", {}),
        ("strip_urls", {}),
        ("strip_emails", {}),
        ("strip_emails", {"compat": True}),
        ("strip_tags", {}),
        ("drop_digit_tokens", {}),
        ("strip_sentence_punct", {}),
        ("normalize_laughter", {}),
        ("normalize_laughter", {"compat": True}),
        ("strip_emoji", {}),
        ("collapse_repeats", {}),
        ("strip_symbols", {}),
    ],
)
def test_rule_on_random_texts(spark, name, options):
    texts = random_texts(FRAGMENTS, 5000)
    df = create_local_df(spark, zip(texts), "raw string")
    assert_same_rows(
        df.select("raw", getattr(text, name)(col("raw"), **options)),
        [(raw, getattr(brute_force, name)(raw, **options)) for raw in texts],
    )


@pytest.mark.query("normalize_laughter")
def test_normalize_laughter(result, data_dir):
    rule = brute_force.normalize_laughter
    expected = expected_rows(data_dir, rule, partial(rule, compat=True))
    assert_same_rows(result, expected)


@pytest.mark.query("collapse_repeats")
def test_collapse_repeats(result, data_dir):
    expected = expected_rows(data_dir, brute_force.collapse_repeats)
    assert_same_rows(result, expected)


def expected_phrases(folder):
    rule = brute_force.cleaner(folder).expand_phrases
    return expected_rows(folder, rule, partial(rule, compat=True))


@pytest.mark.query("expand_phrases")
def test_expand_phrases(result, data_dir):
    assert_same_rows(result, expected_phrases(data_dir))


@pytest.mark.query("segment_words")
def test_segment_words(result, data_dir):
    assert_same_rows(
        result, expected_rows(data_dir, brute_force.cleaner(data_dir).segment_words)
    )


@pytest.mark.parametrize("seed", range(3))
def test_random_dictionaries_with_chained_rules(spark, tmp_path, seed):
    rng = random.Random(seed)
    fragments = [*"aabbc    $\\*(", "\t", "😀", "kk", "."]

    def random_string():
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    names = ["emoticon"] * 4 + ["phrase", "token"] * 20
    compounds = [" ".join(rng.choices("abc$", k=rng.randint(1, 4))) for _ in range(12)]
    folder = odd_tables.write(
        tmp_path,
        video_comments=to_comment_rows(random_texts(fragments, 3000, seed)),
        rewrite_rules=[
            (i, name, random_string(), random_string()) for i, name in enumerate(names)
        ],
        word_lists=[(i, "compound", entry) for i, entry in enumerate(compounds)],
    )
    reference = brute_force.cleaner(folder)
    steps = ("emoticon_to_emoji", "expand_tokens", "segment_words")
    expected = {name: expected_rows(folder, getattr(reference, name)) for name in steps}
    expected["expand_phrases"] = expected_phrases(folder)
    expected["clean_comments"] = expected_rows(folder, reference.clean)
    for name, future in run_queries_concurrently(spark, folder, expected).items():
        assert_same_rows(future.result(), expected[name])


@pytest.mark.query("clean_comments")
def test_clean_comments(result, data_dir):
    expected = expected_rows(data_dir, brute_force.cleaner(data_dir).clean)
    assert_same_rows(result, expected)


def test_clean_comments_on_random_texts(spark, tmp_path):
    words = [" cv ", " nt ", " k ", " ko ", " now ", ":)", " a b ", " wink ", " v/v "]
    comments = to_comment_rows(random_texts(FRAGMENTS + words, 10_000))
    folder = odd_tables.write(tmp_path, video_comments=comments)
    expected = expected_rows(folder, brute_force.cleaner(folder).clean)
    assert_same_rows(cleaning.clean_comments(spark, folder), expected)


def test_clean_comments_with_dictionaries_too_large_to_broadcast(
    spark, odd_dir, large_dictionaries
):
    expected = expected_rows(odd_dir, brute_force.cleaner(odd_dir).clean)
    assert_same_rows(cleaning.clean_comments(spark, odd_dir), expected)


def test_segment_words_with_lexicon_too_large_for_regex(spark, tmp_path):
    rng = random.Random(2)
    syllables = [f"âm{i}" for i in range(150)]
    compounds = [" ".join(rng.choices(syllables, k=2 + i % 3)) for i in range(20_000)]
    texts = [" ".join(rng.choices(compounds, k=4)) for _ in range(500)]
    folder = odd_tables.write(
        tmp_path,
        video_comments=to_comment_rows(texts + odd_tables.TEXTS),
        word_lists=[(i, "compound", entry) for i, entry in enumerate(compounds)],
    )
    expected = expected_rows(folder, brute_force.cleaner(folder).segment_words)
    assert_same_rows(cleaning.segment_words(spark, folder), expected)


def test_cleaner_in_compat_mode(spark, odd_dir):
    comments_df = read_table(spark, odd_dir, "video_comments")
    cleaned_df = Cleaner.load(spark, odd_dir).clean(
        comments_df, "comment_text", compat=True
    )
    expected = expected_rows(
        odd_dir, partial(brute_force.cleaner(odd_dir).clean, compat=True)
    )
    assert_same_rows(cleaned_df.select("comment_id", "clean_text"), expected)


def test_clean_comments_with_empty_dictionaries(spark, tmp_path):
    folder = odd_tables.write(
        tmp_path,
        rewrite_rules=[],
        word_lists=[],
        abbreviation_examples=[],
        expansion_weights=[],
    )
    expected = expected_rows(folder, brute_force.cleaner(folder).clean)
    assert_same_rows(cleaning.clean_comments(spark, folder), expected)


@pytest.mark.query("clean_comments_compat")
def test_clean_comments_compat(result, data_dir):
    clean = brute_force.cleaner(data_dir).clean
    cleaned_rows = expected_rows(data_dir, partial(clean, compat=True), clean)
    expected = [(comment_id, old, old != new) for comment_id, old, new in cleaned_rows]
    assert any(differs for _, _, differs in expected)
    assert_same_rows(result, expected)


@pytest.mark.query("cleaning_step_audit")
def test_cleaning_step_audit(result, data_dir):
    trace_rows = expected_rows(data_dir, brute_force.cleaner(data_dir).trace)
    traces = [trace for _, trace in trace_rows if trace]
    expected = [
        (
            step,
            sum(trace[step] != trace[step - 1] for trace in traces),
            sum(trace[step] == "" != trace[step - 1] for trace in traces),
            sum(len(trace[step]) for trace in traces),
        )
        for step in range(1, 17)
    ]
    audit = to_tuples(result)
    assert_same_rows([(step, *counts) for step, _, *counts in audit], expected)
    assert [step for step, name, *_ in audit if name == "emoticon_to_emoji"] == [2, 10]


@pytest.mark.query("unknown_words")
def test_unknown_words(result, data_dir):
    vocabulary = {row["token"] for row in table(data_dir, "token_vectors")}
    occurrences = {}
    for row in table(data_dir, "video_comments"):
        for word in (
            brute_force.cleaner(data_dir).clean(row["comment_text"] or "").split()
        ):
            occurrences.setdefault(word, []).append(row)
    expected = [
        (word, len(rows))
        + tuple(
            len({row[key] for row in rows} - {None})
            for key in ("comment_id", "video_id")
        )
        for word, rows in occurrences.items()
        if word not in vocabulary
    ]
    assert_same_rows(result, expected)


def test_long_adversarial_texts_take_linear_time(spark, odd_dir):
    units = "a|ab|a.|a@|@| |\t|k |kk |a b |cv |:)|www|1a|😀".split("|")
    df = create_local_df(
        spark, [["x" + unit * 150_000 + "x"] for unit in units], "raw string"
    )
    cleaned_df = Cleaner.load(spark, odd_dir).clean(df.repartition(8), "raw")
    # A regex with catastrophic backtracking would take hours on any of these inputs.
    assert len(to_tuples(cleaned_df.select("clean_text"))) == len(units)


def test_large_slang_dictionary_avoids_shuffle_and_supports_streaming(
    spark, odd_dir, tmp_path
):
    rules = [tuple(rule.values()) for rule in table(odd_dir, "rewrite_rules")]
    slang = list(map("".join, islice(permutations("bcdfglmnpqrstvxz", 5), 200_000)))
    rules += [(10**6 + i, "token", key, f"a{key}") for i, key in enumerate(slang)]
    folder = odd_tables.write(tmp_path, rewrite_rules=rules)
    texts = [row["comment_text"] for row in table(odd_dir, "video_comments")]
    create_local_df(
        spark, zip([*texts, f"{slang[0]} {slang[-1]}!"]), "raw string"
    ).write.parquet(f"{tmp_path}/texts")
    scorer = Scorer.load(spark, folder)

    plan = get_physical_plan(
        scorer.cleaner.clean(spark.read.parquet(f"{tmp_path}/texts"), "raw")
    )
    scored_df = scorer.score(
        stream_folder(spark, f"{tmp_path}/texts", "raw string"), "raw"
    )
    scored_df.writeStream.trigger(availableNow=True).start(
        f"{tmp_path}/scored", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()

    assert (
        "Scan parquet" in plan and "Exchange" not in plan and "ExistingRDD" not in plan
    )
    expected = [
        *map(brute_force.cleaner(odd_dir).clean, texts),
        f"a{slang[0]} a{slang[-1]}",
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scored").select("clean_text"), zip(expected)
    )


def test_clean_comments_with_broadcast_dictionaries(
    spark, odd_dir, medium_dictionaries
):
    expected = expected_rows(odd_dir, brute_force.cleaner(odd_dir).clean)
    assert_same_rows(cleaning.clean_comments(spark, odd_dir), expected)
