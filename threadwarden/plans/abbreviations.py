"""Abbreviation disambiguation queries: examples, feature extraction and expansion prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from threadwarden.execution import run_concurrently, repartition_small_scan
from threadwarden.jobs.training import train_and_apply_expansions
from threadwarden.operators import abbreviations, examples
from threadwarden.operators.abbreviations import ExpansionModel
from threadwarden.operators.lookup import Lookup
from threadwarden.sources.folders import new_scratch_path
from threadwarden.sources.tables import read_table


def merge_abbreviation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the train, dev and test splits, deduplicate them and validate each span."""
    return examples.merge_sheets(_read_examples(spark, data_dir))


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the context vocabulary and IDF weights used to predict expansions."""
    return examples.fit_context_terms(_read_examples(spark, data_dir)).to_table(spark)


def abbreviation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each example's sparse feature vector from its abbreviation, position and context."""
    return abbreviations.example_features(_read_examples(spark, data_dir))


def splice_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace abbreviations in the example comments with their annotated expansions."""
    return examples.apply_annotations(_read_examples(spark, data_dir))


def find_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate every ambiguous abbreviation in the comments."""
    return _read_comments_with_spans(spark, data_dir).select(
        "comment_id", inline("spans")
    )


def predict_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expansion of each ambiguous abbreviation in the comments."""
    model, comments_df = run_concurrently(
        spark,
        lambda: ExpansionModel.load(spark, data_dir),
        lambda: _read_comments_with_spans(spark, data_dir),
    )
    predictions_df = model.predict(comments_df, "comment_text", "spans")
    return predictions_df.select("comment_id", inline("spans")).drop("end_index")


def resolve_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each ambiguous abbreviation with the expansion predicted from its context."""
    lookup, model = run_concurrently(
        spark,
        lambda: _load_abbreviation_lookup(spark, data_dir),
        lambda: ExpansionModel.load(spark, data_dir),
    )
    comments_df = _read_comments(spark, data_dir).withColumnRenamed(
        "comment_text", "clean_text"
    )
    return abbreviations.resolve_abbreviations(
        comments_df, "clean_text", lookup, model, "n_replaced"
    )


def evaluate_expansion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's accuracy per abbreviation against the annotated expansions."""
    examples_df = _read_examples(spark, data_dir)
    valid_df = repartition_small_scan(
        examples.dedup_keep_last(examples_df).filter(examples.is_usable()), examples_df
    )
    predictions_df = ExpansionModel.load(spark, data_dir).predict_examples(valid_df)
    return abbreviations.expansion_accuracy(predictions_df)


def train_expansion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on the train split and predict expansions for the dev and test splits."""
    scratch_dir = new_scratch_path(spark, "expansions")
    predictions_df = train_and_apply_expansions(
        _read_examples(spark, data_dir), scratch_dir
    )
    return predictions_df.select(
        "example_id", "split_name", "abb", "origin", "predicted"
    )


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "abbreviation_examples")


def _read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    comments_df = read_table(spark, data_dir, "video_comments")
    return repartition_small_scan(comments_df.select("comment_id", "comment_text"))


def _load_abbreviation_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    return abbreviations.build_abbreviation_lookup(
        read_table(spark, data_dir, "word_lists")
    )


def _read_comments_with_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    comments_df = _read_comments(spark, data_dir)
    lookup = _load_abbreviation_lookup(spark, data_dir)
    return abbreviations.find_abbreviations(
        comments_df, "comment_text", lookup, "spans"
    )
