"""Import manually maintained dictionaries, word lists and examples from CSV files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from threadwarden.execution import run_concurrently, staged
from threadwarden.operators import dictionaries, examples
from threadwarden.operators.ordering import with_row_number_in_group
from threadwarden.operators.tfidf import Tfidf
from threadwarden.sources.csv_files import read_csv_partitions
from threadwarden.sources.tables import read_table, replace_table, write_tables

# Asset tables that are maintained manually as CSV.
SHEET_TABLES = ("rewrite_rules", "word_lists", "abbreviation_examples")

_ASSET_COLUMNS = (
    "asset_kind",
    "asset_name",
    "entry_no",
    "entry_key",
    "entry_value",
    "entry_weight",
)


def import_dictionaries(
    spark: SparkSession, sheets_path: str, blank_report_path: str
) -> DataFrame:
    """Load the dictionaries, write a report of rules with blank cells, and describe each rule."""
    rules = staged(read_csv_partitions(spark, "rewrite_rules", sheets_path))
    replace_table(dictionaries.blank_rules(rules), blank_report_path)
    return dictionaries.describe_rules(rules)


def import_assets(
    rules: DataFrame,
    word_lists: DataFrame,
    sheets: DataFrame,
    weights: DataFrame,
    folder: str,
) -> None:
    """Write all cleaning pipeline assets to one folder, overwriting any previous import.

    Merges the example sheets and fits the TF-IDF context terms for the abbreviation model's
    ``weights`` once, so downstream jobs do not have to reread the examples.
    """
    merged = examples.merge_sheets(sheets)
    write_tables(
        folder,
        replace=True,
        rewrite_rules=rules,
        word_lists=word_lists,
        abbreviation_examples=merged,
        context_terms=Tfidf.fit(merged, "cmt").to_table(rules.sparkSession),
        expansion_weights=weights,
    )


def list_assets(spark: SparkSession, folder: str) -> DataFrame:
    """List the usable entries in an assets folder by ``asset_kind``, name and entry number."""
    read = partial(read_table, spark, folder)

    def number_entries(
        df: DataFrame, group_col: str, order_by: list[str], *cols: str
    ) -> DataFrame:
        return with_row_number_in_group(df, group_col, order_by, "place").selectExpr(
            group_col, "place", *cols
        )

    rules = read("rewrite_rules").filter(dictionaries.VALID_RULE_PREDICATE)
    words = (
        read("word_lists")
        .filter("entry_text <> ''")
        .groupBy("list_name", "entry_text")
        .agg(F.min("entry_id").alias("entry_id"))
    )
    weights = read("expansion_weights")
    weight_keys = ["feature", "origin"]
    loaders = {
        "rule": lambda: number_entries(
            rules, "dict_name", ["rule_order"], "rule_key", "rule_value"
        ),
        "word": lambda: number_entries(words, "list_name", ["entry_id"], "entry_text"),
        "weight": lambda: number_entries(
            weights, "feature_kind", weight_keys, *weight_keys, "weight"
        ),
        "example": lambda: examples.merge_sheets(read("abbreviation_examples")).select(
            "split_name", "merged_index", "abb", "origin"
        ),
        "term": lambda: read("context_terms").selectExpr(
            "'context'", "term_index", "term", "NULL", "idf"
        ),
    }
    entries = (
        df.select(lit(kind), "*").toDF(*_ASSET_COLUMNS[: len(df.columns) + 1])
        for kind, df in zip(
            loaders, run_concurrently(spark, *loaders.values()), strict=True
        )
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), entries)
