from collections import Counter

from holdfast.runtime import create_small_df
from holdfast.streaming import changes
from holdfast.streaming.runner import start_stream

SCHEMA = "key string, at long, serial long, value string"


def test_keys_in_same_state_bucket_are_versioned_independently(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(changes, "STATE_BUCKETS", 2)

    def process_batch(rows):
        emitted = Counter()
        source = str(tmp_path / "source")
        create_small_df(spark, rows, SCHEMA).write.parquet(source, mode="append")
        changelog_df = changes.latest_version_changelog(
            spark.readStream.schema(SCHEMA).parquet(source)
        )
        query = start_stream(
            changelog_df,
            lambda df, _: emitted.update(df.collect()),
            str(tmp_path / "output"),
            None,
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 2
        return emitted

    assert process_batch([(f"k{n}", 5, n, f"v{n}") for n in range(40)]) == {
        (1, f"v{n}"): 1 for n in range(40)
    }
    batch = [
        ("k1", 6, 0, "new"),
        ("k2", 4, 99, "late"),
        ("k3", 7, 0, "v3"),
        ("k4", 5, 9, "tie"),
        ("x", None, 1, "odd"),
    ]
    assert process_batch(batch) == Counter(
        [(1, "new"), (-1, "v1"), (1, "tie"), (-1, "v4"), (0, "odd")]
    )
