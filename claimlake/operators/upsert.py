"""Key-based upserts into a partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, broadcast, coalesce, col, explode, lit

from claimlake.functions import row_hash
from claimlake.operators.joins import key_hash, sparse_lookup, split_by_hashes
from claimlake.session import materialize
from claimlake.sources.published import PublishedTable

# Broadcast up to this many incoming keys (about 100 MB of MD5 keys) to avoid shuffling the existing keys.
MOST_BROADCAST_KEYS = 1_000_000


def list_affected_partitions(df: DataFrame, table: PublishedTable) -> list:
    """Return the distinct values of the table's partition column in ``df``. These are months, so the list is short."""
    return [value for (value,) in df.select(table.partition_by).distinct().collect()]


def upsert(table: PublishedTable, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Insert ``updates``, replacing existing rows with the same keys. Return each key with a ``was_stored`` flag.

    ``updates`` must have one row per key and no null keys. It is read more than once, so it should be materialized.
    A row that changes partition is removed from the old one. Only changed partitions are rewritten, and they are
    published together; repeating the same upsert writes nothing. Only key columns are read from unaffected
    partitions, and only existing rows that may be replaced are shuffled.
    """
    if table.current() is None:
        table.replace(updates)
        return updates.select(*keys, lit(False).alias("was_stored"))

    partition_col = table.partition_by
    existing_keys = table.read().select(*keys, col(partition_col).alias("stored_in"))
    replaced_keys = materialize(
        _filter_matching_keys(existing_keys, updates.select(keys)), "replaced"
    )
    matches = sparse_lookup(updates.select(*keys, partition_col), replaced_keys, keys)

    if changed_partitions := _find_changed_partitions(table, updates, matches, keys):
        hash_col = key_hash(keys, replaced_keys)
        candidates, unaffected = split_by_hashes(
            table.read(changed_partitions), hash_col, replaced_keys.select(hash_col)
        )
        merged = updates.filter(
            col(partition_col).isin(changed_partitions)
        ).unionByName(candidates.join(replaced_keys, keys, "left_anti"))
        table.publish(table.write(merged, changed_partitions, keeping=unaffected))
    return matches.select(*keys, col("stored_in").isNotNull().alias("was_stored"))


def _filter_matching_keys(existing: DataFrame, incoming_keys: DataFrame) -> DataFrame:
    """Return existing rows that match an incoming key. Large key sets are prefiltered by hash to reduce the shuffle."""
    keys = incoming_keys.columns
    if incoming_keys.count() <= MOST_BROADCAST_KEYS:
        return existing.join(broadcast(incoming_keys), keys, "left_semi")
    hash_col = key_hash(keys, existing, incoming_keys)
    shared_hashes = materialize(
        existing.select(hash_col).join(
            incoming_keys.select(hash_col), "key_hash", "left_semi"
        ),
        "shared-keys",
    )
    (existing, _), (incoming_keys, _) = (
        split_by_hashes(df, hash_col, shared_hashes) for df in (existing, incoming_keys)
    )
    return existing.join(incoming_keys, keys, "left_semi")


def _find_changed_partitions(
    table: PublishedTable, updates: DataFrame, matches: DataFrame, keys: list[str]
) -> list:
    """Return the partitions that gain or lose a key, or in which a row's content changes."""
    partition_col = table.partition_by
    is_new_or_moved = ~col(partition_col).eqNullSafe(col("stored_in"))
    new_and_old_partitions = explode(
        array(partition_col, coalesce("stored_in", partition_col))
    )
    partition_flags = (
        matches.withColumn("place", new_and_old_partitions)
        .groupBy("place")
        .agg(bool_or(is_new_or_moved))
        .collect()
    )
    changed_partitions = [
        partition for partition, has_key_changes in partition_flags if has_key_changes
    ]
    if partitions_to_compare := [
        partition
        for partition, has_key_changes in partition_flags
        if not has_key_changes
    ]:
        new_hashes, old_hashes = (
            df.select(*keys, partition_col, row_hash(updates.columns).alias("hash"))
            for df in (
                updates.filter(col(partition_col).isin(partitions_to_compare)),
                table.read(partitions_to_compare),
            )
        )
        changed_partitions += list_affected_partitions(
            new_hashes.join(old_hashes, new_hashes.columns, "left_anti"), table
        )
    return changed_partitions
