"""Train an abbreviation disambiguation model from annotated examples.

The model is a multinomial logistic regression on the same features used at inference: the
abbreviation, the positions it spans and the TF-IDF weights of the comment's terms. The output is
a model folder for :class:`abbreviations.ExpansionModel`, which the cleaning pipeline uses.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from threadwarden.execution import (
    reliable_checkpoint,
    run_concurrently,
    collect_bounded,
    create_local_df,
)
from threadwarden.functions.arrays import (
    bind,
    nested_literal,
    bucketed_map_literal,
    value_in,
)
from threadwarden.models.inference import check_model_size
from threadwarden.operators.abbreviations import BIAS_KEY, MAX_MEANINGS, span_features
from threadwarden.operators.tfidf import Tfidf
from threadwarden.sources.tables import write_tables

# Strength of the elastic-net penalty, relative to the summed cross-entropy loss. Few terms are
# predictive of a meaning, so the penalty is mostly L1, which keeps the other weights at 0.
REG_PARAM = 0.1
MAX_FEATURES = 200_000

_L1_RATIO = 0.9
# The abbreviation alone rules out most meanings, so its weights get a tenth of the penalty. MLlib has
# no per-feature regularization, so the feature is scaled 10x for fitting and its weights are rescaled.
_ABBREVIATION, _RELIEF = "abb:", 10
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4


def train_expansion_model(
    examples: DataFrame, folder: str, reg_param: float = REG_PARAM
) -> None:
    """Train on valid, annotated examples and write ``expansion_weights`` and ``context_terms``."""
    spark = examples.sparkSession
    n_examples, tfidf = run_concurrently(
        spark, examples.count, lambda: Tfidf.fit(examples, "cmt")
    )
    if not n_examples:
        raise ValueError("there are no usable examples to learn from")
    train_df = reliable_checkpoint(
        examples.select("origin", span_features(tfidf).alias("features"))
    )
    meanings, keys = run_concurrently(
        spark,
        lambda: _collect_sorted_distinct(
            train_df.select("origin"), MAX_MEANINGS, "meanings"
        ),
        lambda: _collect_sorted_distinct(
            train_df.select(explode("features.key")), MAX_FEATURES, "features"
        ),
    )
    check_model_size(len(meanings) * len(keys))

    weight_rows = [(BIAS_KEY, [0.0])]
    if len(meanings) > 1:
        model = LogisticRegression(
            family="multinomial",
            regParam=reg_param / n_examples,
            elasticNetParam=_L1_RATIO,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(
            train_df.select(
                _to_sparse_vector(col("features"), keys).alias("features"),
                value_in(_places(meanings), col("origin")).alias("label"),
            )
        )
        biases = model.interceptVector.toArray()
        weights = model.coefficientMatrix.toArray()
        weights = weights * [
            _RELIEF if key.startswith(_ABBREVIATION) else 1 for key in keys
        ]
        weight_rows = [(BIAS_KEY, biases), *zip(keys, weights.T)]
    key = split("key", ":", 2)
    weights = (
        create_local_df(spark, weight_rows, "key string, weights array<double>")
        .select("key", posexplode("weights").alias("place", "weight"))
        .filter((col("weight") != 0) | (col("key") == BIAS_KEY))
        .select(
            nested_literal(meanings, "array<string>")[col("place")].alias("origin"),
            key[0].alias("feature_kind"),
            key[1].alias("feature"),
            "weight",
        )
    )
    write_tables(folder, expansion_weights=weights, context_terms=tfidf.to_table(spark))


def _collect_sorted_distinct(df: DataFrame, limit: int, name: str) -> list[str]:
    return sorted(
        row[name] for row in collect_bounded(df.toDF(name).distinct(), limit, name)
    )


def _places(values: list[str]) -> Column:
    return bucketed_map_literal(
        {value: index for index, value in enumerate(values)}, "int"
    )


def _to_sparse_vector(features: Column, keys: list[str]) -> Column:
    """Build a sparse vector by parsing JSON, since MLlib has no column function that creates one."""
    key_to_index = _places(keys)

    def index_feature(feature: Column) -> Column:
        key, value = feature["key"], feature["value"]
        value = when(key.startswith(_ABBREVIATION), value * _RELIEF).otherwise(value)
        return struct(value_in(key_to_index, key).alias("place"), value.alias("value"))

    def serialize_vector(entries: Column) -> Column:
        fields = dict(
            type=0, size=len(keys), indices=entries["place"], values=entries["value"]
        )
        vector = struct(*(lit(value).alias(name) for name, value in fields.items()))
        return to_json(struct(vector.alias("vector")))

    vector_json = bind(sort_array(transform(features, index_feature)), serialize_vector)
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
