"""Last-write-wins deduplication and upserts for versioned rows, unaffected by arrival order or duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import join_group_summary, lookup_join
from lodgelens.sources.scratch import checkpointed


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key, comparing `version_cols` in order."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*version_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def upsert_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    unversioned: bool = False,
) -> DataFrame:
    """Replace all rows for each changed key with its latest version, and insert new keys.

    Changes always supersede target rows that have no version. Rows for unchanged keys are preserved,
    including duplicates. Key matching is null-safe.
    Set `unversioned` if no target row has a version, to skip the scan for target rows newer than the changes.
    """
    if unversioned:
        latest_df = checkpointed(latest_per_key(changes_df, keys, version_cols))
        return lookup_join(
            target_df, latest_df.select(*keys), keys, "left_anti", match_nulls=True
        ).unionByName(latest_df)

    changed_keys = changes_df.select(*keys).distinct()
    unchanged_df = lookup_join(
        target_df, changed_keys, keys, "left_anti", match_nulls=True
    )
    # Each key has at most one versioned target row, so this join cannot be skewed.
    matched_df = join_group_summary(
        target_df.filter(F.isnotnull(version_cols[0])), changed_keys, keys
    )
    return unchanged_df.unionByName(
        latest_per_key(changes_df.unionByName(matched_df), keys, version_cols)
    )
