"""Tests for source mixing: target allocation, splitting-tree sampling and end-to-end mixes."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    to_records,
    table,
    to_tuples,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, random_words, words_of
from threadwarden.llm import queries
from threadwarden.llm.mixing import Mix, MixConfig
from threadwarden.llm.splitting_tree import sample_hypergeometric, split_quotas

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def expected_source_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            name for name, weight in weights.items() if scale * weight > 3 * sizes[name]
        ]
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = 3.0 * sizes[name]
            del weights[name]
    return targets


def check_usage(usage, rows):
    """Check sizes and targets, and that each source's sample is within half a word of its target."""
    docs = {doc_id: (len(words_of(text)), source) for doc_id, text, source in rows}
    sizes, sampled_words = Counter(), Counter()
    for size, source in docs.values():
        sizes[source] += size
    targets = expected_source_targets(sizes)
    assert sorted(row["doc_id"] for row in usage) == sorted(docs)
    for row in usage:
        size, source = docs[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (size, sizes[source])
        assert (
            row["target"] == pytest.approx(targets[source])
            and 0 <= row["taken"] <= 3 * size
        )
        sampled_words[source] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = ["big"] * 300 + ["Z"] * 40 + ["é"] * 60 + ["tiny", "", *[None] * 20]
    rows = [
        (" ".join(random_words(rng, rng.randrange(1, 40))), source)
        for source in sources
    ]
    rows += [(text, "odd") for text in EDGE_CASE_TEXTS] + [
        (None, "void"),
        ("long " * 50_000, "big"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows, start=-5)]


@pytest.mark.parametrize(
    "urn", [(7, 20, 9), (18, 20, 15), (3, 1000, 500), (0, 0, 0), (5, 5, 2)]
)
def test_samples_follow_hypergeometric_distribution(spark, urn):
    n_successes, n_total, n_draws = urn
    sample_col = sample_hypergeometric(*(lit(n).cast("long") for n in urn), col("id"))
    counts = dict(to_tuples(spark.range(40_000).groupBy(sample_col.alias("k")).count()))
    for k in range(n_draws + 1):
        n_combinations = math.comb(n_successes, k) * math.comb(
            n_total - n_successes, n_draws - k
        )
        assert counts.pop(k, 0) / 40_000 == pytest.approx(
            n_combinations / math.comb(n_total, n_draws), abs=0.01
        )
    assert not counts


def test_large_population_samples_have_expected_mean_and_std(spark):
    sample_col = sample_hypergeometric(
        *(lit(n * 10**6).cast("long") for n in (1, 4, 2)), col("id")
    )
    samples = np.array(to_tuples(spark.range(400).select(sample_col)))
    expected_std = math.sqrt(2e6 * 0.25 * 0.75 * 0.5)
    assert samples.mean() == pytest.approx(500_000, abs=expected_std / 5)
    assert samples.std() == pytest.approx(expected_std, rel=0.15)


@pytest.mark.parametrize("n_shards", [1, 7, 100])
def test_shards_get_disjoint_slots_and_balanced_sizes(spark, n_shards):
    quotas = [5000, 0, 3, 1234, 77]
    root = spark.range(1).select(lit(quotas).cast("array<long>").alias("quotas"))
    slots, sizes = defaultdict(list), Counter()
    for shard, source_index, start, count in to_tuples(
        split_quotas(root, n_shards, seed=1)
    ):
        slots[source_index] += range(start, start + count)
        sizes[shard] += count
    assert [sorted(slots[i]) for i in range(5)] == [
        list(range(quota)) for quota in quotas
    ]
    assert (
        sorted(sizes) == list(range(n_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_mix_meets_word_targets_and_is_deterministic(spark, rows):
    config = MixConfig((1, 2, 3), whole_documents=False, n_shards=5, block_words=32)
    docs = frame(
        spark, [*rows, *rows[:3], (None, "no id", "big")], SOURCE_DOCUMENT_SCHEMA
    )
    mix = Mix.plan(docs, config)
    usage = mix.usage().toArrow()

    check_usage(to_records(usage), rows)
    assert_same_rows(Mix.plan(docs.repartition(7), config).usage(), usage)
    n_words = Counter()
    for row in to_records(mix.documents()):
        n_words[row["doc_id"]] += len(words_of(row["text"]))
    assert n_words == {
        row["doc_id"]: row["taken"] for row in to_records(usage) if row["taken"]
    }


def test_whole_documents_are_unchanged_and_shuffled_within_shards(spark, rows):
    docs = frame(spark, rows[:-1], SOURCE_DOCUMENT_SCHEMA)
    config = MixConfig(
        {"big": 1, "é": 1, None: 0.1}, share=0.5, n_shards=4, block_words=16
    )
    mixed_df = Mix.plan(docs, config).documents()

    assert mixed_df.columns == docs.columns
    sampled_rows = to_tuples(
        mixed_df.select(spark_partition_id(), "doc_id", "text", "source")
    )
    assert {row[1:] for row in sampled_rows} <= set(rows)
    total_words = sum(len(words_of(text)) for _, text, _ in rows[:-1])
    for source, weight in {**config.weights, "Z": 0}.items():
        n_words = sum(len(words_of(row[2])) for row in sampled_rows if row[3] == source)
        assert n_words == pytest.approx(0.5 * total_words * weight / 2.1, abs=20)
    for shard in range(4):
        sources = [row[3] for row in sampled_rows if row[0] == shard]
        assert sum(a != b for a, b in zip(sources, sources[1:])) > len(sources) / 4 > 5


def test_shard_count_scales_with_mix_size(spark):
    docs = frame(
        spark,
        [(i, "four words each time", "ab"[i % 2]) for i in range(2000)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    mix = Mix.plan(docs, MixConfig((1, 1), block_words=8, shard_words=80))
    assert_same_rows(
        mix.draws.groupBy("shard").sum("taken"), [(i, 80) for i in range(100)]
    )


@pytest.mark.parametrize("given", [[], [(1, None, None), (2, " ", "a")]])
def test_input_without_words_produces_empty_mix(spark, given):
    mix = Mix.plan(
        frame(spark, given, SOURCE_DOCUMENT_SCHEMA), MixConfig((1, 2, 3), n_shards=2)
    )
    assert_same_rows(mix.usage(), [(row[0], 0, 0, 0.0, 0, []) for row in given])
    assert to_tuples(mix.documents()) == []


def test_query_meets_targets_without_python_udfs(spark, sample_dir):
    usage = queries.source_mix(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(usage)
    )
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in table(sample_dir, "documents")
    ]
    check_usage(to_records(usage), rows)
