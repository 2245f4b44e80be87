"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is materialized as Parquet in the shared directory and read back, so losing an executor only
recomputes part of one stage. All stages except the last return rows of ``documents`` with their
columns unchanged, including any extra columns. Empty input produces empty output at every stage.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from threadwarden.execution import SESSION_DEFAULTS, staged
from threadwarden.llm import queries
from threadwarden.llm.decontamination import decontaminate
from threadwarden.llm.jaccard_join import drop_near_duplicates
from threadwarden.llm.language_id import LanguageIdentifier
from threadwarden.llm.mixing import Mix, MixConfig


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in one labelled language."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group, dropping null ids."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return decontaminate(docs, queries.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents 0-3 times so each source, including null, meets its target weight."""
    return Mix.plan(docs, MixConfig(queries.SOURCE_WEIGHTS)).documents()


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token ids, preserving order and repeats, and return the file digests."""
    return queries.token_digests(queries.write_token_ids(docs, keep_order=True))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _apply_stages(STAGES, spark, sf_dir)


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the token files to the ``--output`` directory."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    parser.add_argument("--tokenizer-dir", help="by default the variable TOKENIZER_DIR")
    args = parser.parse_args(arguments)
    spark = (
        SparkSession.builder.appName("corpus")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    mixed_df = _apply_stages(STAGES[:-1], spark, args.data)
    store = queries.write_token_ids(
        mixed_df, args.output, args.tokenizer_dir, keep_order=True
    )
    store.shards().orderBy("shard").show()


if __name__ == "__main__":
    main()
