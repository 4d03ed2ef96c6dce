"""Convert a stream of versioned records into a changelog of the latest value per key."""

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Each state row requires a Python call, which costs far more than processing one key, so keys are hashed into buckets.
# Changing the bucket count invalidates existing checkpoints.
STATE_BUCKETS = 2**14

# A JSON object mapping each key in the bucket to its latest [at, serial, value].
_STATE_SCHEMA = "newest string"


def latest_version_changelog(versions_df: DataFrame) -> DataFrame:
    """Convert a ``(key, at, serial, value)`` stream into a ``(change, value)`` changelog.

    When a key receives a newer version (ordered by ``at``, then ``serial``) with a different value, the new value is
    emitted with change 1 and the previous one is retracted with -1. The latest version per key is kept in small
    state store buckets, and each micro-batch reads only the buckets for its keys. Rows with a null ``at`` are
    unversioned: they pass through with change 0 and do not update state.
    """

    def deduplicate_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values(["at", "serial"]).drop_duplicates(
                "key", keep="last"
            )

    def update_state(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        incoming = {}
        for batch in batches:
            for key, *version, _bucket in batch.to_numpy(object).tolist():
                incoming[key] = max(incoming.get(key, version), version)
        stored = json.loads(state.get[0]) if state.exists else {}
        updates = {}
        changes = []
        for key, (*version, is_version) in incoming.items():
            if not is_version:
                changes.append((0, version[-1]))
            elif version > stored.get(key, []):
                updates[key], values = version, [version[-1], *stored.get(key, [])[-1:]]
                if len(set(values)) == len(values):
                    changes += zip((1, -1), values)
        if updates:
            state.update((json.dumps(stored | updates),))
        if changes:
            yield pd.DataFrame(changes, columns=["change", "value"])

    df = versions_df.selectExpr(
        "key",
        "coalesce(at, 0) AS at",
        "serial",
        "value",
        "at IS NOT NULL AS is_version",
    )
    # Deduplicate each Arrow batch before the shuffle so that a hot key does not overload one task.
    deduped_df = df.mapInPandas(deduplicate_batches, df.schema)
    buckets = deduped_df.withColumn(
        "bucket", pmod(xxhash64("key"), lit(STATE_BUCKETS))
    ).groupBy("bucket")
    schema = "change long, value string"
    return buckets.applyInPandasWithState(
        update_state, schema, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
