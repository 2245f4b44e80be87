"""Clean, score and monitor user comments. A topic is a folder or kafka://<servers>/<name>."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadwarden.execution import SESSION_DEFAULTS, repartition_small_scan
from threadwarden.jobs import importing, scoring, training
from threadwarden.jobs.scoring import Scorer
from threadwarden.jobs.store import CommentStore
from threadwarden.models import serving
from threadwarden.models.classifier import ARCHITECTURES
from threadwarden.operators.cleaning import Cleaner
from threadwarden.operators.corpus import DEV, TEST, TRAIN, filter_valid_rows
from threadwarden.operators.pages import filter_pages_by_video
from threadwarden.plans.catalog import all_queries
from threadwarden.sources.csv_files import (
    read_named_csv_partitions,
    read_csv_partitions,
)
from threadwarden.sources.page_files import PAGE_FORMATS, read_comment_pages
from threadwarden.sources.tables import has_table, read_table
from threadwarden.sources.topics import open_topic
from threadwarden.streaming.application import ModerationPipeline
from threadwarden.streaming.dashboard import Dashboard, Relay
from threadwarden.streaming.monitor import Monitor
from threadwarden.streaming.running import Progress, await_all
from threadwarden.streaming.scoring import PageScoring


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query and show its first rows, or write the full result as Parquet."""
    result_df = all_queries()[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def import_assets(
    spark: SparkSession,
    rules: str,
    lists: str,
    examples: str,
    weights: str,
    output: str,
) -> None:
    """Import CSV files and an abbreviation model into an assets folder for the other commands."""
    table_dirs = zip(importing.SHEET_TABLES, (rules, lists, examples), strict=True)
    csv_dfs = (
        read_csv_partitions(spark, table, csv_dir) for table, csv_dir in table_dirs
    )
    importing.import_assets(
        *csv_dfs, read_table(spark, weights, "expansion_weights"), output
    )


def score_pages(
    spark: SparkSession,
    pages: str,
    assets: str,
    output: str,
    quarantine: str,
    video: str | None = None,
    page_format: str = "parquet",
    model: str | None = None,
) -> None:
    """Score the pages in the landing folder and publish one message per comment."""
    pages_df = read_comment_pages(spark, pages, page_format)
    pages_df = filter_pages_by_video(pages_df, video) if video else pages_df
    scorer = Scorer.load(spark, assets, model)
    scoring.publish_scored_pages(pages_df, scorer, open_topic(output), quarantine)


def score_archive(
    spark: SparkSession, data: str, assets: str, output: str, model: str | None = None
) -> None:
    """Score the full comment archive and write the result as a table."""
    archive_df = read_table(spark, data, "video_comments")
    scoring.score_archive(archive_df, Scorer.load(spark, assets, model), output)


def merge_comments(spark: SparkSession, data: str, output: str) -> None:
    """Upsert fetched comments into the comment store, keeping the latest version of each."""
    CommentStore(spark, output).merge_load(read_table(spark, data, "video_comments"))


def train_classifier(
    spark: SparkSession, data: str, model: str, design: str = "words"
) -> None:
    """Train a classifier, save its best epoch and evaluate it on the test split."""
    training.train_and_evaluate(_load_corpus(spark, data), model, ARCHITECTURES[design])
    for name in ("history", "test_report", "test_confusion"):
        read_table(spark, model, name).show()


def train_serving_model(
    spark: SparkSession, data: str, assets: str, model: str
) -> None:
    """Train the convolutional model used by the scoring jobs on pretrained word vectors."""
    corpus_df = repartition_small_scan(filter_valid_rows(_load_corpus(spark, data)))
    serving.train_conv_head(
        corpus_df, read_table(spark, assets, "token_vectors"), model
    )
    read_table(spark, model, "history").show()


def build_serving_model(
    spark: SparkSession, data: str, assets: str, model: str, output: str
) -> None:
    """Train word vectors and a head on cleaned text, evaluate them and score any input pages."""
    archive_df = read_table(spark, data, "video_comments")
    corpus_df = _load_corpus(spark, data)
    scorer = training.build_serving_model(
        archive_df, corpus_df, Cleaner.load(spark, assets), model
    )
    training.evaluate_scorer(corpus_df, scorer, f"{output}/evaluation")
    if has_table(spark, data, "comment_pages"):
        pages_df = read_table(spark, data, "comment_pages")
        topic = open_topic(f"{output}/scored")
        scoring.publish_scored_pages(pages_df, scorer, topic, f"{output}/quarantine")
    read_table(spark, f"{output}/evaluation", "test_report").show()


def train_expansions(spark: SparkSession, data: str, output: str) -> None:
    """Train a model on labeled examples to expand ambiguous abbreviations."""
    examples_df = read_table(spark, data, "abbreviation_examples")
    predictions_df = training.train_and_apply_expansions(examples_df, output)
    predictions_df.selectExpr(
        "avg(CAST(predicted = origin AS int)) AS held_out_accuracy"
    ).show()


def stream_pages(
    spark: SparkSession,
    pages: str,
    assets: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    page_format: str = "parquet",
    model: str | None = None,
    drain: bool = False,
) -> None:
    """Score and publish comments as pages arrive in the landing folder."""
    job = PageScoring(Scorer.load(spark, assets, model), open_topic(output), quarantine)
    pages_df = read_comment_pages(spark, pages, page_format, stream=True)
    await_all(job.start(pages_df, Progress(checkpoint, drain)))


def monitor(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    leaderboard: str | None = None,
    drain: bool = False,
) -> None:
    """Consume scored messages and publish detail records and running counts."""
    scored_df = open_topic(source).read_stream(spark)
    progress = Progress(checkpoint, drain)
    queries = Monitor(open_topic(output)).start(scored_df, progress)
    if leaderboard:
        queries += Monitor(open_topic(leaderboard)).start_leaderboard(
            scored_df, progress
        )
    await_all(queries)


def relay(
    spark: SparkSession,
    source: str,
    output: str,
    log: str,
    checkpoint: str,
    drain: bool = False,
) -> None:
    """Forward the monitor's messages with truncated timestamps, and log each arrival."""
    job = Relay(spark, open_topic(output), log)
    await_all(
        job.start(open_topic(source).read_stream(spark), Progress(checkpoint, drain))
    )


def dashboard(
    spark: SparkSession, source: str, output: str, checkpoint: str, drain: bool = False
) -> None:
    """Update the dashboard's counters and feeds from the monitor's messages."""
    job = Dashboard(spark, output, by_name=True)
    await_all(
        job.start(open_topic(source).read_stream(spark), Progress(checkpoint, drain))
    )
    job.summary().show()


def moderate(
    spark: SparkSession,
    pages: str,
    assets: str,
    output: str,
    checkpoint: str,
    page_format: str = "parquet",
    model: str | None = None,
    train_on: str | None = None,
    design: str = "words",
    scored_topic: str | None = None,
    mixed_topic: str | None = None,
    drain: bool = False,
) -> None:
    """Run scoring, monitor and dashboard together, optionally training a classifier first."""
    if train_on:
        corpus_df = _load_corpus(spark, train_on)
        cleaner = Cleaner.load(spark, assets)
        model = model or f"{output}/model"
        scorer = training.load_or_train_scorer(
            corpus_df, cleaner, model, ARCHITECTURES[design]
        )
    else:
        scorer = Scorer.load(spark, assets, model)
    topics = (
        location and open_topic(location) for location in (scored_topic, mixed_topic)
    )
    job = ModerationPipeline(spark, scorer, output, *topics)
    pages_df = read_comment_pages(spark, pages, page_format, stream=True)
    await_all(job.start(pages_df, Progress(checkpoint, drain)))
    job.summary().show()


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labeled_comments`` table, falling back to train.csv, dev.csv and test.csv."""
    if has_table(spark, data_dir, "labeled_comments"):
        return read_table(spark, data_dir, "labeled_comments")
    paths = {split: f"{data_dir}/{split}.csv" for split in (TRAIN, DEV, TEST)}
    return read_named_csv_partitions(spark, "labeled_comments", paths)


_COMMANDS = (
    query,
    import_assets,
    score_pages,
    score_archive,
    merge_comments,
    train_classifier,
    train_serving_model,
    build_serving_model,
    train_expansions,
    stream_pages,
    monitor,
    relay,
    dashboard,
    moderate,
)

# Each parameter of a command function, except ``spark``, becomes a CLI option.
_OPTIONS = {
    "name": {
        "help": "one of the queries below",
        "choices": all_queries(),
        "metavar": "NAME",
    },
    "data": {"help": "folder of input tables"},
    "assets": {"help": "folder of dictionaries, word lists and models"},
    "model": {"help": "model folder: a new one for training, or one to score with"},
    "train_on": {
        "help": "folder of annotated comments, used unless the model is already trained"
    },
    "rules": {
        "help": "folder with emoticon.csv, emoji_word.csv, phrase.csv and token.csv"
    },
    "lists": {"help": "folder with ambiguous.csv and compound.csv"},
    "examples": {
        "help": "folder with train.csv, dev.csv and test.csv of annotated abbreviations"
    },
    "weights": {"help": "folder of the abbreviation model"},
    "design": {"help": "kind of classifier", "choices": ARCHITECTURES},
    "pages": {"help": "folder in which comment pages land"},
    "page_format": {
        "help": "json is one raw response per file",
        "choices": PAGE_FORMATS,
    },
    "video": {"help": "link of the only video to score"},
    "source": {"help": "topic to read"},
    "output": {"help": "folder or topic to write"},
    "scored_topic": {"help": "topic between scoring and monitor"},
    "mixed_topic": {"help": "topic between monitor and dashboard"},
    "leaderboard": {"help": "topic for the ranking of offenders"},
    "quarantine": {"help": "folder for pages and items that cannot be scored"},
    "log": {"help": "folder for the arrival log"},
    "checkpoint": {"help": "folder for saved progress"},
    "drain": {"help": "stop after catching up", "action": "store_true"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the command-line argument parser."""
    parser = argparse.ArgumentParser("threadwarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTIONS[parameter.name],
            )
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command. Cluster configuration comes from ``spark-submit``."""
    options = vars(build_parser().parse_args(argv))
    builder = SparkSession.builder.appName("threadwarden").config(map=SESSION_DEFAULTS)
    options.pop("run")(builder.getOrCreate(), **options)
