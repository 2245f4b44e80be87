"""Train word embeddings from co-occurrence counts.

Each word is represented by its positive pointwise mutual information (PPMI) with its neighbours (Levy,
Goldberg and Dagan, 2015). These context vectors are hashed to a fixed width and reduced by PCA. Every
step is an aggregation or a join, so unlike with Word2Vec the vocabulary need not fit on one machine.
"""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    signum,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from threadwarden import schemas
from threadwarden.execution import (
    reliable_checkpoint,
    skew_join,
    create_local_df,
    staged,
)
from threadwarden.functions import text
from threadwarden.functions.arrays import l2_normalize
from threadwarden.functions.sequences import SPECIAL_TOKENS
from threadwarden.operators.ordering import with_row_number

DIMENSIONS = 16
WINDOW_SIZE = 2

_PROFILE_WIDTH_PER_DIMENSION = 32
# Smoothing added to a pair's observed and expected counts, so rare pairs do not get an inflated PMI.
_PSEUDOCOUNT = 8


def train_word_vectors(
    df: DataFrame,
    column: str,
    dimensions: int = DIMENSIONS,
    window_size: int = WINDOW_SIZE,
) -> DataFrame:
    """Return a ``token_vectors`` table with an embedding for every word in the texts.

    Special tokens come first, with zero vectors. Words follow by descending frequency, with unit vectors.
    """
    spark = df.sparkSession
    special_rows = [
        (i, token, [0.0] * dimensions) for i, token in enumerate(SPECIAL_TOKENS)
    ]
    special_df = create_local_df(spark, special_rows, schemas.TABLES["token_vectors"])
    pairs = count_cooccurrences(df, column, window_size)
    if pairs.isEmpty():
        return special_df
    context_df = reliable_checkpoint(
        _build_context_vectors(pairs, dimensions * _PROFILE_WIDTH_PER_DIMENSION)
    )
    pca_model = PCA(k=dimensions, inputCol="profile", outputCol="reduced").fit(
        context_df
    )
    embedding = l2_normalize(vector_to_array(col("reduced"))).cast("array<float>")
    words_df = pca_model.transform(context_df).select(
        "token", "n_token", embedding.alias("embedding")
    )
    indexed_df = with_row_number(
        words_df, [desc("n_token"), "token"], "token_id", start=len(SPECIAL_TOKENS)
    )
    return special_df.union(indexed_df.select(*special_df.columns))


def count_cooccurrences(df: DataFrame, column: str, window_size: int) -> DataFrame:
    """Count co-occurrences (``n``) of each ``token`` and ``neighbour`` within ``window_size`` words.

    The word in a single-word text is paired with itself, so it still gets a context vector.
    Co-occurrence is symmetric, so each pair is counted once and mirrored only after aggregation.
    """
    words, n_words = col("words"), size("words")
    lead_cols = [f"ahead_{offset}" for offset in range(1, window_size + 1)]
    shifted = (
        F.slice(words, i, n_words).alias(name)
        for i, name in enumerate(lead_cols, start=2)
    )
    pair_counts = staged(
        df.select(
            F.filter(text.words(col(column)), lambda w: ~w.isin(*SPECIAL_TOKENS)).alias(
                "words"
            )
        )
        .select(
            when(n_words == 1, concat(words, words)).otherwise(words).alias("words")
        )
        .select(inline(arrays_zip(words, *shifted)).alias("word", *lead_cols))
        .select("word", stack(lit(window_size), *lead_cols).alias("other"))
        .filter("other IS NOT NULL")
        .groupBy(
            least("word", "other").alias("low"), greatest("word", "other").alias("high")
        )
        .agg(count("*").alias("n"))
    )
    return pair_counts.selectExpr(
        "stack(2, low, high, if(low = high, 2 * n, n), high, low, if(low = high, 0L, n))"
        " AS (token, neighbour, n)"
    ).filter("n > 0")


def _build_context_vectors(pairs: DataFrame, width: int) -> DataFrame:
    """Build a PPMI vector of size ``width`` per ``token`` by signed feature hashing of its neighbours."""
    totals = staged(pairs.groupBy("token").agg(F.sum("n").alias("n_token")))
    n_pairs = totals.agg(F.sum("n_token")).first()[0]
    expected_count = col("n_token") / n_pairs * col("n_neighbour")
    pmi = log((col("n") + _PSEUDOCOUNT) / (expected_count + _PSEUDOCOUNT))
    neighbour_hash = xxhash64("neighbour")
    neighbour_totals = totals.toDF("neighbour", "n_neighbour")
    pairs = skew_join(pairs, neighbour_totals, "neighbour", salt=col("token"))
    return (
        skew_join(pairs, totals, "token", salt=col("neighbour"))
        .groupBy(
            "token",
            "n_token",
            pmod(neighbour_hash, lit(width)).cast("int").alias("place"),
        )
        .agg(F.sum(signum(neighbour_hash) * greatest(pmi, lit(0.0))).alias("sum"))
        .groupBy("token", "n_token")
        .agg(sort_array(collect_list(struct("place", "sum"))).alias("sums"))
        .select(
            "token",
            "n_token",
            array_to_vector(_to_dense_array(col("sums"), width)).alias("profile"),
        )
    )


def _to_dense_array(entries: Column, width: int) -> Column:
    """Convert sparse (``place``, ``sum``) structs, sorted by index, to a zero-filled dense array."""

    def left_pad_entry(entry: Column, i: Column) -> Column:
        n_zeros = entry.place - coalesce(get(entries, i - 1).place + 1, lit(0))
        return array_append(array_repeat(lit(0.0), n_zeros), entry["sum"])

    dense_prefix = flatten(transform(entries, left_pad_entry))
    return F.slice(concat(dense_prefix, array_repeat(lit(0.0), width)), 1, width)
