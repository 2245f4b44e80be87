"""Deterministic shuffling and batching of a training split."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from threadwarden.execution import repartition_small_scan, with_column_once
from threadwarden.functions.arrays import nested_literal
from threadwarden.operators.ordering import with_row_number

SEED = 1234
BATCH_SIZE = 128
EPOCHS = 20

# Two rows make the same swap decision in every round with probability 1 / 2**_SWAP_ROUNDS. With
# many more rounds, the generated method grows too large for the JVM to compile.
_SWAP_ROUNDS = 10


def assign_batches(
    df: DataFrame,
    key: str,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Repeat the rows per ``epoch`` with a ``batch_no``; only an epoch's last batch may be partial.

    The result depends only on the seed and the set of keys. Rows are sorted once, by a hash of
    their unique ``key``. Each epoch then permutes the row positions arithmetically using the
    swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), so extra epochs need no extra sorts.
    """
    indexed_df = with_row_number(df, [xxhash64(lit(seed), key), key], "_place", start=0)
    n_rows = max(indexed_df.count(), 1)
    rng = random.Random(seed)
    pivots = [[rng.getrandbits(62) for _ in range(_SWAP_ROUNDS)] for _ in range(epochs)]
    shuffled_df = repartition_small_scan(indexed_df).select(
        "*",
        posexplode(nested_literal(pivots, "array<array<bigint>>")).alias(
            "epoch", "_pivots"
        ),
    )
    position = col("_place")
    for round_no in range(_SWAP_ROUNDS):
        # Pair positions that sum to the pivot (mod n_rows); a shared hash decides if they swap.
        pivot = get("_pivots", round_no)
        partner = pmod(pivot - position, lit(n_rows))
        should_swap = xxhash64(pivot, greatest(position, partner)) < 0
        shuffled_df = shuffled_df.withColumn(
            "_place", when(should_swap, partner).otherwise(position)
        )
    # Block predicate pushdown through the swaps: the filter expression would double each round.
    shuffled_df = with_column_once(shuffled_df, "_place", position)
    output_cols = {
        "epoch": col("epoch") + 1,
        "batch_no": expr(f"_place div {batch_size:d}"),
    }
    return shuffled_df.withColumns(output_cols).drop("_place", "_pivots")
