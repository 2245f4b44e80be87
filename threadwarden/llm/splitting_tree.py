"""Allocation of exact quotas to shards that simulates a uniform shuffle with built-in expressions.

If all blocks were shuffled and split in two, the per-source counts in one part would follow the
multivariate hypergeometric distribution. Sampling from it at each node of a binary tree gives the
counts for every shard without shuffling any blocks, and the counts sum exactly to the quotas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    col,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from threadwarden.functions.arrays import bind

_LEVELS_PER_STAGE = 6
_NODE_FIELDS = ("shard", "n_shards", "counts", "firsts")


def uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform value in [0, 1), so that task retries are deterministic."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def sample_hypergeometric(
    n_successes: Column, n_total: Column, n_draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``n_draws`` draws without replacement.

    The population has ``n_total`` items, of which ``n_successes`` are successes. Uses single-pass
    weighted reservoir sampling over the possible counts, deriving each weight from the previous
    one. Counts over ten standard deviations from the mean are negligible in double precision.
    """
    mean = zeroifnull(try_divide(n_successes.cast("double") * n_draws, n_total))
    radius = 10 * sqrt(mean) + 10
    min_count = greatest(lit(0), n_draws + n_successes - n_total, floor(mean - radius))
    max_count = least(n_successes, n_draws, ceil(mean + radius))

    def make_state(choice: Column, probability: Column) -> Column:
        return struct(choice.alias("choice"), probability.alias("share"))

    def update_reservoir(acc: Column, k: Column) -> Column:
        """Process count ``k``. ``share`` is the last count's fraction of the cumulative weight."""
        ratio = (
            (n_successes - k + 1)
            / k
            * (n_draws - k + 1)
            / (n_total - n_successes - n_draws + k)
        )
        probability = 1 - 1 / (1 + acc["share"] * ratio)
        choice = when(uniform(key, k) < probability, k).otherwise(acc["choice"])
        return when(k == acc["choice"], acc).otherwise(make_state(choice, probability))

    return aggregate(
        sequence(min_count, max_count),
        make_state(min_count, lit(1.0)),
        update_reservoir,
    )["choice"]


def split_quotas(root: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split a single row's ``quotas`` array across shards whose sizes differ by at most one block.

    Returns ``shard``, ``source_no``, ``first`` and ``count``: the range of that source's slots
    assigned to the shard. A source's ranges are disjoint and cover ``0 .. quota - 1``.
    """
    nodes = root.select(
        lit(0).alias("shard"),
        lit(n_shards).alias("n_shards"),
        col("quotas").alias("counts"),
        transform("quotas", lambda quota: quota * 0).alias("firsts"),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(inline(_split_node(seed))).filter("n_shards > 0")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(min(1 << level, 4096), "shard")
    return nodes.select(
        "shard",
        posexplode(arrays_zip("firsts", "counts")).alias("source_no", "stretch"),
    ).selectExpr(
        "shard", "source_no", "stretch.firsts as first", "stretch.counts as count"
    )


def _split_node(seed: int) -> Column:
    """Split a node into two children, sampling the left child's counts one source at a time."""
    shard, n_shards, counts, starts = map(col, _NODE_FIELDS)
    n_left = shiftright(n_shards, 1)
    n_blocks = aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)
    left_size = floor(n_blocks / n_shards) * n_left + least(n_blocks % n_shards, n_left)

    def make_state(n_total: Column, n_draws: Column, samples: Column) -> Column:
        return struct(
            n_total.alias("n_all"), n_draws.alias("n_wanted"), samples.alias("drawn")
        )

    def sample_source(state: Column, count: Column) -> Column:
        key = xxhash64(lit(seed), shard, n_shards, size(state["drawn"]))
        return bind(
            sample_hypergeometric(count, state["n_all"], state["n_wanted"], key),
            lambda k: make_state(
                state["n_all"] - count,
                state["n_wanted"] - k,
                concat(state["drawn"], array(k)),
            ),
        )

    def make_node(*fields: Column) -> Column:
        return struct(
            *(
                field.alias(name)
                for field, name in zip(fields, _NODE_FIELDS, strict=True)
            )
        )

    def make_children(state: Column) -> Column:
        left_counts = state["drawn"]
        right_counts = zip_with(counts, left_counts, lambda count, k: count - k)
        right_starts = zip_with(starts, left_counts, lambda start, k: start + k)
        return array(
            make_node(shard, n_left, left_counts, starts),
            make_node(shard + n_left, n_shards - n_left, right_counts, right_starts),
        )

    empty_samples = array().cast("array<long>")
    return aggregate(
        counts,
        make_state(n_blocks, left_size, empty_samples),
        sample_source,
        make_children,
    )
