"""Skew-aware joins between a large table and a smaller one."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.columns import row_hash
from lodgelens.sources.scratch import checkpointed

# As a hash table, this many rows of a key and a few numeric columns take about 300 MB.
BROADCAST_ROWS = 4_000_000
ROWS_PER_TASK = 1_000_000
SAMPLED_ROWS_PER_TASK = 100
MAX_SALTED_KEYS = 10_000
MAX_FAN_OUT = 100
# With 64-bit words, these settings give the Bloom filter a false positive rate of about 1 in 30.
BLOOM_KEYS_PER_WORD = 8
BLOOM_BITS_SET_PER_KEY = 4


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    lookup_rows: int | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
    even_lookup: bool = False,
) -> DataFrame:
    """Join `rows` to a narrow `lookup` without concentrating a skewed key in one task.

    A lookup with at most `broadcast_rows` rows is broadcast, so `rows` is not shuffled. Larger lookups use
    `salted_join`; an anti join shuffles only the rows that `split_by_bloom_filter` cannot rule out.
    `how` is `inner`, `left`, `left_semi` or `left_anti`. Pass `lookup_rows` if the lookup's row count is already
    known. Set `even_lookup` if the lookup has no skewed keys, which can avoid sorting `rows`.
    """
    lookup_rows = lookup.count() if lookup_rows is None else lookup_rows
    if lookup_rows <= broadcast_rows:
        return (_null_safe_join if match_nulls else _plain_join)(
            rows, F.broadcast(lookup), keys, how
        )

    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strategy = (
        "shuffle_hash"
        if even_lookup and lookup_rows <= shuffle_partitions * rows_per_task
        else "merge"
    )
    join = partial(
        salted_join,
        match_nulls=match_nulls,
        rows_per_task=rows_per_task,
        strategy=strategy,
    )
    if how == "left_anti" and rows.select(*keys).dtypes == lookup.select(*keys).dtypes:
        candidates, unmatched = split_by_bloom_filter(rows, lookup, keys, lookup_rows)
        return join(candidates, lookup, keys, how).unionByName(unmatched)
    return join(rows, lookup, keys, how)


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], expected_key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches in `lookup` and definite non-matches.

    Uses a size-capped Bloom filter for about `expected_key_count` distinct keys, broadcast as a table of 64-bit words.
    The join keys must have the same types on both sides. Null is treated as a regular key value.
    """
    key_hash = F.xxhash64(*keys)
    num_words = min(expected_key_count // BLOOM_KEYS_PER_WORD + 1, BROADCAST_ROWS)
    word_index = F.pmod(
        F.shiftrightunsigned("_digest", 6 * BLOOM_BITS_SET_PER_KEY), num_words
    )
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))"
        for n in range(BLOOM_BITS_SET_PER_KEY)
    )
    bitmask = F.expr(" | ".join(bit_exprs))
    bloom_filter = (
        lookup.select(key_hash.alias("_digest"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed = rows.withColumn("_digest", key_hash).join(
        F.broadcast(checkpointed(bloom_filter)), word_index == F.col("_word"), "left"
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    candidates, unmatched = (
        probed.filter(condition).drop("_digest", "_word", "_bits")
        for condition in (might_match, ~might_match)
    )
    return candidates, unmatched


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
    strategy: str = "merge",
) -> DataFrame:
    """Run a shuffle join, salting the skewed keys of `rows` into buckets of about `rows_per_task` rows.

    Only the lookup rows for those keys are replicated. `strategy` is the join hint, `merge` or `shuffle_hash`.
    """
    join = _null_safe_join if match_nulls else _plain_join
    # The row hash distributes rows from the same input partition, and the partition ID distributes duplicate rows.
    # Unlike a random salt, both are deterministic across task retries.
    salt_hash = F.xxhash64(F.spark_partition_id(), row_hash(rows))
    skewed_keys = F.broadcast(_find_skewed_keys(rows, keys, rows_per_task))
    rows = join(rows, skewed_keys, keys, "left")
    lookup = join(lookup, skewed_keys, keys, "left")
    salt = F.when(
        F.col("_splits").isNotNull(), F.pmod(salt_hash, "_splits").cast("int")
    ).otherwise(0)
    salts = F.sequence(F.lit(0), F.coalesce("_splits", F.lit(1)) - 1)
    salted = rows.withColumn("_salt", salt).drop("_splits")
    replicated_lookup = lookup.withColumn("_salt", F.explode(salts)).drop("_splits")
    # Without the hint Spark might still broadcast: it estimates sizes from compressed files and ignores replication.
    return join(salted, replicated_lookup.hint(strategy), [*keys, "_salt"], how).drop(
        "_salt"
    )


def prepare_many_to_many_join(
    lookup: DataFrame, key: str, max_fan_out: int = MAX_FAN_OUT
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable inner `lookup_join` function for a lookup that may itself have skewed keys.

    The few tasks holding a high fan-out key would otherwise emit all of its output rows. The join sides
    are swapped for those keys to distribute that work across the cluster.
    """
    key_counts = lookup.groupBy(key).agg(F.count("*").alias("_copies"))
    lookup_rows, max_key_count = (
        key_counts.agg(F.sum("_copies"), F.max("_copies")).fillna(0).first()
    )
    if max_key_count <= max_fan_out:
        return lambda rows: lookup_join(
            rows, lookup, [key], lookup_rows=lookup_rows, even_lookup=True
        )

    skewed_keys = checkpointed(
        key_counts.filter(F.col("_copies") > max_fan_out).select(key)
    )
    filter_by_skew = partial(
        lookup_join, lookup=skewed_keys, keys=[key], lookup_rows=skewed_keys.count()
    )
    unskewed_lookup = filter_by_skew(lookup, how="left_anti")
    join_unskewed = partial(
        lookup_join,
        lookup=unskewed_lookup,
        keys=[key],
        lookup_rows=unskewed_lookup.count(),
        even_lookup=True,
    )
    skewed_lookup = filter_by_skew(lookup, how="left_semi").repartition(
        lookup.sparkSession.sparkContext.defaultParallelism
    )

    def join(rows: DataFrame) -> DataFrame:
        return join_unskewed(rows).unionByName(
            lookup_join(skewed_lookup, filter_by_skew(rows, how="left_semi"), [key])
        )

    return join


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each group's `summary` row to its rows. Null keys form a group, as they do in `groupBy`.

    Adaptive query execution broadcasts the summary if it is small at runtime, and splits skewed
    partitions otherwise. It could not split a plain join, which would reuse the partitioning of the
    summary's aggregate; the null-safe keys force a separate shuffle of the summary.
    """
    return _null_safe_join(rows, summary, by, how)


def _plain_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(keys), how)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_key_{index}" for index, name in enumerate(keys)}
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> {alias}" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Sample `rows` to find keys too frequent for one task, with the salt bucket count (`_splits`) for each.

    Keys outside the top `MAX_SALTED_KEYS` hold under 0.01% of the rows each and are joined unsalted. The checkpoint
    ensures that both sides of the join see the same keys.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / rows_per_task)
    num_buckets = (
        F.ceil(F.count("*") / (rows_per_task * fraction)).cast("int").alias("_splits")
    )
    buckets_per_key = (
        rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(num_buckets)
    )
    return checkpointed(
        buckets_per_key.filter("_splits > 1")
        .orderBy(F.desc("_splits"))
        .limit(MAX_SALTED_KEYS)
    )
