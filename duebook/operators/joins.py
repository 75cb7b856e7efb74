"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows.

No join hints are used: Spark broadcasts a side only after checking its size, and otherwise shuffles both and
lets adaptive query execution (AQE) split skewed partitions. AQE splits only certain plan shapes, which these
functions produce. It also measures compressed bytes, which underestimates keys with very similar rows, so
the joins that fan out detect and salt their hot keys explicitly.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of rows per salt bucket of a hot key.
PIECE_ROWS = 1_000_000
# Maximum number of keys to salt, largest first. The rest are joined unsalted.
MAX_SALTED_KEYS = 100

_SAMPLES_PER_SALT = 100


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _hide_key_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression so that the planner cannot reuse their existing partitioning."""
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that was just deduplicated or aggregated by the join key.

    By default, Spark reuses the lookup's partitioning for the join, or the join's for the next step, which prevents
    AQE from splitting a hot key. Broadcast joins are unaffected. ``where`` is an additional join condition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()] + (
        [] if where is None else [where]
    )
    joined = _hide_key_partitioning(df, keys).join(
        _hide_key_partitioning(lookup, keys).withColumnsRenamed(key_aliases),
        conditions,
        how,
    )
    return _hide_key_partitioning(joined.drop(*key_aliases.values()), keys)


def with_match_flag(
    df: DataFrame, lookup: DataFrame, on: str, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``lookup``. Null keys never match."""
    lookup_keys = lookup.select(on, F.lit(True).alias(flag_column)).distinct()
    return lookup_join(df, lookup_keys, on, "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def hot_keys(df: DataFrame, on: str) -> dict[object, int]:
    """Sample the key column and map each key with too many rows for one task to its number of salt buckets."""
    if df.isStreaming:
        return {}
    sampled = (
        df.select(on).dropna().sample(min(1.0, _SAMPLES_PER_SALT / PIECE_ROWS), seed=0)
    )
    salt_counts = sampled.groupBy(on).agg(
        F.ceil(F.count("*") / _SAMPLES_PER_SALT).alias("_pieces")
    )
    return dict(
        salt_counts.filter("_pieces > 1")
        .orderBy(F.desc("_pieces"), on)
        .take(MAX_SALTED_KEYS)
    )


def _add_salt(
    skewed: DataFrame,
    other: DataFrame,
    on: str,
    salt_counts: Mapping[object, int],
    spread: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, bucketing hot-key rows in ``skewed`` and replicating those in ``other`` per bucket."""
    hot_key_salt_count = F.create_map(
        *(F.lit(value) for entry in salt_counts.items() for value in entry)
    )[F.col(on)]
    num_salts = (
        F.when(F.col(on).isin(*salt_counts), hot_key_salt_count)
        .otherwise(1)
        .cast("long")
    )
    salted = skewed.withColumn("_salt", F.pmod(spread, num_salts))
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted, replicated


def _salted_join(
    skewed: DataFrame,
    other: DataFrame,
    on: str,
    salt_counts: Mapping[object, int],
    spread: Column,
) -> DataFrame:
    """Inner join on the key and salt, so that each bucket of a hot key is joined independently."""
    salted, replicated = _add_salt(skewed, other, on, salt_counts, spread)
    return salted.join(replicated, [on, "_salt"])


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    spread_by: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Inner join with a skewed left side, salting hot keys by ``spread_by``, which must vary within a key.

    Hot keys are detected from ``keys_from``, if given, to avoid computing ``left`` twice when it is itself a join.
    """
    salt_counts = (
        {}
        if can_broadcast(right)
        else hot_keys(left if keys_from is None else keys_from, on)
    )
    return (
        _salted_join(left, right, on, salt_counts, F.xxhash64(spread_by)).drop("_salt")
        if salt_counts
        else left.join(right, on)
    )


def skew_left_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left join with a skewed right side, where one left row may match a large share of the right rows.

    AQE can split only the left side of a left join, but either side of an inner join. So unless ``right``
    can be broadcast, matched rows come from an inner join and unmatched rows from a check against the
    distinct keys. Both joins use null-safe equality, which keeps their left sides identical so that they share
    one scan and one shuffle, unless a key needs salting. A hot key's right rows may all be identical, so they are
    salted by source partition ID, which is stable across task retries.
    """
    if can_broadcast(right):
        return left.join(right, on, "left")
    non_null_right = right.filter(F.col(on).isNotNull()).withColumnRenamed(
        on, "_matched"
    )
    join_condition = F.col(on).eqNullSafe(F.col("_matched"))
    salt_counts = hot_keys(right, on)
    matched = left.join(non_null_right, join_condition)
    if salt_counts:
        salted = _salted_join(right, left, on, salt_counts, F.spark_partition_id())
        matched = salted.select(*matched.drop("_matched").columns)
    unmatched = left.join(
        non_null_right.select("_matched").distinct(), join_condition, "left"
    ).filter(F.col("_matched").isNull())
    return matched.unionByName(unmatched, allowMissingColumns=True).drop("_matched")


def join_with_single_shuffle(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    matches: DataFrame,
    by: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup, on).join(matches, by, "left")``, shuffling and sorting the wide ``df`` only once.

    Only the key columns of ``df`` are joined to ``matches``. Each array of matches is then shuffled together with
    ``df``, which co-locates it with its row. The window's sort is reused for the join with ``lookup``. The matches
    for each ``by`` value must fit in one array. Hot ``on`` keys are salted as in :func:`skew_join`.
    """
    match_struct = F.struct(*matches.drop(by).columns)
    match_lists = (
        matches.repartition(by)
        .groupBy(by)
        .agg(F.collect_list(match_struct).alias("_list"))
    )
    combined = df.unionByName(
        df.select(by, on).join(match_lists, by), allowMissingColumns=True
    )
    join_keys = [on]
    if salt_counts := hot_keys(df if keys_from is None else keys_from, on):
        combined, lookup = _add_salt(combined, lookup, on, salt_counts, F.xxhash64(by))
        join_keys.append("_salt")
    row_matches = F.first("_list", ignorenulls=True).over(
        Window.partitionBy(*join_keys, by)
    )
    enriched = (
        combined.repartition(*join_keys)
        .withColumn("_found", row_matches)
        .filter(F.col("_list").isNull())
    )
    return (
        enriched.join(lookup, join_keys)
        .select("*", F.inline_outer("_found"))
        .drop("_list", "_found", "_salt")
    )


def prefilter_by_keys(df: DataFrame, key_source: DataFrame, on: str) -> DataFrame:
    """Semi-join ``df`` to the keys of ``key_source`` if only the keys can be broadcast; otherwise return it unchanged."""
    keys = key_source.select(on)
    return (
        df.join(keys, on, "left_semi")
        if can_broadcast(keys) and not can_broadcast(df)
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
