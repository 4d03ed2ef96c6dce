"""Check that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import pytest
from holdfast.operators.validation import with_violations
from holdfast.queries import streams
from holdfast.runtime import create_small_df
from holdfast.sources.versioned import KeyedTable
from holdfast.streaming import exports, monitoring, scoring
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture(autouse=True)
def few_state_partitions(set_conf):
    set_conf("spark.sql.shuffle.partitions", "2")


def run_with_restarts(start_stream, table_name, base_dir, between_runs=lambda: None):
    """Stream a table as three files, simulating a crash after each of the first two micro-batches.

    The first crash leaves the batch's output complete but its checkpoint commit missing. The second also
    leaves the output incomplete.
    """
    rows = samples.edge_case_tables()[table_name]
    source = base_dir / "source"
    output = base_dir / "output"
    batch_size = len(rows) // 3 + 1
    for batch_id in range(3):
        samples.write_table(
            source / f"{batch_id}.parquet",
            table_name,
            rows[batch_id * batch_size : (batch_id + 1) * batch_size],
        )
        start_stream(str(source), str(output)).awaitTermination()
        if batch_id < 2:
            commit_markers = [
                output / "checkpoint/commits" / name
                for name in (f"{batch_id}", f".{batch_id}.crc")
            ]
            for marker in [*commit_markers, *output.glob("**/version=1/_SUCCESS")]:
                marker.unlink(missing_ok=True)
            between_runs()
    return str(output)


def current_risk(spark, output):
    return scoring.current_risk_table(spark, output).read()


def daily_risk(spark, output):
    return monitoring.daily_risk_table(spark, output).read()


@pytest.mark.parametrize(
    ("job", "result", "statement"),
    [
        (
            scoring.serve_requests,
            scoring.served_requests,
            streams.SCORE_REQUEST_STREAM_SQL,
        ),
        (scoring.track_current_risk, current_risk, streams.CURRENT_RISK_STREAM_SQL),
        (monitoring.track_daily_risk, daily_risk, streams.DAILY_RISK_STREAM_SQL),
    ],
    ids=["verdicts", "current_risk", "daily_risk"],
)
def test_scoring_streams_resume(
    spark, awkward_tables, tmp_path, job, result, statement
):
    model_path = f"{awkward_tables}/model_terms.parquet"
    output = run_with_restarts(
        lambda source, sink: job(spark, source, model_path, sink),
        "score_requests",
        tmp_path,
    )
    assert_matches_sql(result(spark, output), statement, awkward_tables)


def test_violation_counts_resume(spark, awkward_tables, tmp_path):
    output = run_with_restarts(
        lambda *paths: monitoring.track_violations(spark, *paths),
        "score_requests",
        tmp_path,
    )
    counts_df = monitoring.violations_table(spark, output).read()
    assert_matches_sql(counts_df, streams.REQUEST_VIOLATIONS_STREAM_SQL, awkward_tables)


def test_export_rates_resume(spark, awkward_tables, tmp_path):
    output = run_with_restarts(
        lambda *paths: exports.track_export_rates(spark, *paths),
        "export_lines",
        tmp_path,
    )
    assert_matches_sql(
        exports.export_rates(spark, output),
        streams.EXPORT_CHURN_RATES_STREAM_SQL,
        awkward_tables,
    )
    assert spark.read.parquet(f"{output}/quarantine").count() == 11


def test_invalid_requests_are_quarantined_unmodified(spark, awkward_tables, tmp_path):
    source = f"{awkward_tables}/score_requests.parquet"
    model_path = f"{awkward_tables}/model_terms.parquet"
    scoring.serve_requests(spark, source, model_path, str(tmp_path)).awaitTermination()
    expected_df = (
        with_violations(spark.read.parquet(source))
        .where("NOT is_valid")
        .drop("is_valid")
        .distinct()
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("version")
    assert (
        sorted(map(repr, quarantined_df.collect()))
        == sorted(map(repr, expected_df.collect()))
        != []
    )


def test_redelivered_requests_are_deduplicated_before_shuffle(
    spark, awkward_tables, tmp_path
):
    first, second, *_ = samples.edge_case_tables()["score_requests"]
    samples.write_table(
        tmp_path / "source/0.parquet", "score_requests", [first] * 5000 + [second]
    )
    model_path = f"{awkward_tables}/model_terms.parquet"
    output = str(tmp_path / "output")
    stream = scoring.serve_requests(spark, str(tmp_path / "source"), model_path, output)
    stream.awaitTermination()
    (dedup_operator,) = stream.lastProgress.stateOperators
    assert (
        dedup_operator.numRowsUpdated,
        dedup_operator.customMetrics["numDroppedDuplicateRows"],
    ) == (2, 0)


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["at"], snapshot_interval=2)
    batches = [
        [("a", 1), (None, 5)],
        [("a", 3), ("a", 2), ("b", 1)],
        [(None, 4)],
        [("b", 2), ("a", 0)],
    ]
    batch_dfs = [create_small_df(spark, rows, "key string, at int") for rows in batches]
    with pytest.raises(FileNotFoundError):
        table.read()
    for batch_id, batch_df in enumerate(batch_dfs):
        table.upsert(batch_id, batch_df)
    assert_same_rows(table.read().collect(), [("a", 3), ("b", 2), (None, 5)])


def test_export_stream_updates_state_only_for_customers_in_batch(spark, tmp_path):
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    batches = [
        [samples.csv_line(f"S-{n}") for n in range(50)],
        [samples.csv_line("S-7", contract="Two year")] * 2000,
    ]
    for day, lines in enumerate(batches):
        samples.write_table(
            source / f"{day}.parquet",
            "export_lines",
            samples.make_export("a.csv", day, 100 * day, lines),
        )
        stream = exports.track_export_rates(spark, str(source), output)
        stream.awaitTermination()
    (state_operator,) = stream.lastProgress.stateOperators
    assert (state_operator.numRowsUpdated, state_operator.numRowsTotal) == (1, 50)
    rates_df = (
        exports.export_rates(spark, output)
        .where("field = 'contract'")
        .select("category", "n_customers")
    )
    assert dict(rates_df.collect()) == {"Month-to-month": 49, "Two year": 1}
