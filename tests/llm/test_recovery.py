"""Tests that task retries do not change results. Failures are injected after a task's last row."""

import random

import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpora import frame, random_words
from tests.test_recovery import fail_first_attempt
from threadwarden.llm import queries
from threadwarden.llm.mixing import Mix, MixConfig

JOBS = {
    "mix": lambda docs: Mix.plan(
        docs, MixConfig((1, 3), n_shards=2, block_words=20)
    ).usage(),
    "token store": lambda docs: queries.write_token_ids(docs).read(),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_task_retries_do_not_change_samples_or_offsets(spark, job):
    rng = random.Random(11)
    rows = [(i, " ".join(random_words(rng, i % 17)), "ab"[i % 2]) for i in range(200)]
    docs = frame(spark, rows, "doc_id long, text string, source string")
    assert_same_rows(job(fail_first_attempt(docs)), job(docs))
