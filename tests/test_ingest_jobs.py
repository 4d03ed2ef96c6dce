"""Test the file ingestion jobs. All malformed lines and payloads are synthetic."""

import json
import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from holdfast import cli
from holdfast.plans import ingest, predict
from holdfast.queries import ingest as ingest_queries
from holdfast.queries import sql_parts as sql
from holdfast.sources.customers import read_customers
from holdfast.sources.lines import read_numbered_lines
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows


def write_lines(path, lines, modified_at=0):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\r\n" for line in lines), encoding="utf-8")
    os.utime(path, (modified_at, modified_at))
    return str(path)


def test_lines_are_numbered_across_file_splits(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", "700")
    for name, n_lines, modified_at in (("b", 200, 60), ("a", 3, 120)):
        write_lines(
            tmp_path / f"{name}.txt",
            [f"{name} {line_no}" for line_no in range(1, n_lines + 1)],
            modified_at,
        )
    lines = sorted(read_numbered_lines(spark, str(tmp_path)).collect())
    assert [row.line_id for row in lines] == list(range(1, 204))
    assert all(row.line == f"{row.file_name[-5]} {row.line_no}" for row in lines)
    assert (lines[0].line, lines[-1].line, str(lines[0].modified_at)) == (
        "b 1",
        "a 3",
        "1970-01-01 00:01:00",
    )


def test_incremental_ingest_does_not_reingest_rows(spark, tmp_path):
    source = tmp_path / "exports"
    output = str(tmp_path / "out")
    write_lines(
        source / "b.csv",
        ["\ufeff" + samples.HEADER, *[samples.csv_line("S-1")] * 2, "", "cut,off"],
        120,
    )
    assert ingest.ingest_exports(spark, str(source), output).count() == 3
    write_lines(
        source / "a.csv", [samples.HEADER, samples.csv_line("S-2", tenure="NA")], 60
    )
    rows = (
        ingest.ingest_exports(spark, str(source), output)
        .select("accepted", "customer_id", "tenure")
        .collect()
    )
    assert_same_rows(
        rows,
        [(True, "S-1", 2), (True, "S-1", 2), (False, None, None), (True, "S-2", None)],
    )
    (rejected,) = spark.read.parquet(f"{output}/quarantine").collect()
    assert (rejected.file_name[-5:], rejected.line_no, rejected.line) == (
        "b.csv",
        5,
        "cut,off",
    )


@pytest.mark.parametrize("kind", ["exports", "messages"])
def test_ids_are_unique_and_stable_with_late_or_replaced_files(
    spark, awkward_tables, tmp_path, kind
):
    source = tmp_path / "source"
    output = str(tmp_path / "out")

    def write_and_ingest(name, customer_ids, modified_at):
        if kind == "exports":
            write_lines(
                source / name,
                [samples.HEADER, *map(samples.csv_line, customer_ids)],
                modified_at,
            )
            rows = (
                ingest.ingest_exports(spark, str(source), output)
                .select("line_id", "customer_id")
                .collect()
            )
        else:
            write_lines(
                source / name,
                [samples.payload(customer_id=cid) for cid in customer_ids],
                modified_at,
            )
            responses_df = predict.predict_messages(
                spark, str(source), f"{awkward_tables}/model_terms.parquet", output
            )
            rows = responses_df.select("message_id", "customer_id").collect()
        assert len(dict(rows)) == len(rows)
        return dict(rows)

    initial = write_and_ingest("b.txt", ["S-1", "S-2"], 120)
    after_late_file = write_and_ingest("a.txt", ["S-3"], 60)
    after_replacement = write_and_ingest("b.txt", ["S-4", "S-2", "S-5"], 30)
    assert initial.items() < after_late_file.items() < after_replacement.items()
    assert [after_replacement[line_id] for line_id in sorted(after_replacement)] == [
        "S-1",
        "S-2",
        "S-3",
        "S-4",
        "S-5",
    ]


def test_merge_is_order_independent_and_recovers_from_partial_write(
    spark, awkward_tables, tmp_path
):
    snapshot = f"{awkward_tables}/subscribers.parquet"
    lines_df = spark.read.parquet(f"{awkward_tables}/export_lines.parquet")
    ingest.merge_exports(
        spark, snapshot, lines_df.where("file_name <> 'late.csv'"), str(tmp_path)
    )
    samples.write_table(
        tmp_path / "customers/version=1/half-written.parquet", "subscribers", []
    )
    merged_df = ingest.merge_exports(
        spark, snapshot, lines_df.where("file_name <> 'new.csv'"), str(tmp_path)
    )
    assert_matches_sql(
        merged_df, ingest_queries.MERGE_EXPORTS_INTO_SUBSCRIBERS_SQL, awkward_tables
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 11


PREPARED_SQL = f"""
SELECT min(line_id) AS line_id, {sql.format_each(sql.FIELDS)}, {sql.CHURNED}::INT AS label
FROM (SELECT * REPLACE (coalesce({sql.number("total_charges")}, 0) AS total_charges,
                        senior_citizen::VARCHAR AS senior_citizen)
      FROM {sql.ACCEPTED_EXPORTS})
GROUP BY {sql.format_each(sql.FIELDS)}, churn
"""


@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables"])
def test_prepare_cleans_rows_and_stratifies_split(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    prepared_df = ingest_queries.prepare_training_data(spark, data_dir)
    assert_matches_sql(prepared_df.drop("split"), PREPARED_SQL, data_dir)
    counts = Counter(prepared_df.select("split", "label").collect())
    n_test = counts["test", 0] + counts["test", 1]
    n_positive = counts["train", 1] + counts["test", 1]
    assert n_test == (counts.total() + 4) // 5
    assert abs(counts["test", 1] - n_test * n_positive / counts.total()) <= 0.5


def test_rerunning_prepare_from_cli_overwrites_splits(spark, tmp_path):
    lines = [
        samples.csv_line(
            f"S-{n}", tenure=n % 10, churn="Yes" if n % 2 else "No", gender=""
        )
        for n in range(12)
    ]
    source = write_lines(tmp_path / "a.csv", [samples.HEADER, *lines])
    output = str(tmp_path / "out")
    for test_fraction in ("0.2", "0.4"):
        cli.main(
            [
                "prepare",
                "--source",
                source,
                "--output",
                output,
                "--test-share",
                test_fraction,
            ]
        )
    assert spark.read.parquet(f"{output}/test").count() == 4
    summary = {
        "clean_rows": 10,
        "clean_columns": 20,
        "missing_values": 10,
        "train_rows": 6,
        "test_rows": 4,
    }
    assert [row.asDict() for row in spark.read.json(f"{output}/summary").collect()] == [
        summary
    ]


def test_csv_snapshot_header_is_case_insensitive(spark, tmp_path):
    header = samples.HEADER.title().replace("_", "")
    lines = [
        samples.csv_line("S-1", total_charges=" "),
        samples.csv_line("S-2", tenure="NA", contract='"a, ""b"""'),
    ]
    expected = [
        samples.make_customer("S-1", total_charges=" "),
        samples.make_customer("S-2", tenure=None, contract='a, "b"'),
    ]
    customers_df = read_customers(
        spark, write_lines(tmp_path / "customers.csv", [header, *lines])
    )
    assert customers_df.dtypes == samples.frame(spark, "subscribers", expected).dtypes
    assert [row.asDict() for row in customers_df.collect()] == expected


def test_invalid_snapshot_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks required columns: tenure, churn"):
        header = samples.HEADER.replace("tenure", "age").replace("churn", "left")
        read_customers(spark, write_lines(tmp_path / "a.csv", [header]))
    with pytest.raises(PySparkException, match="tenure must be a bigint, not: two"):
        lines = [samples.HEADER, samples.csv_line("S-1", tenure="two")]
        read_customers(spark, write_lines(tmp_path / "b.csv", lines)).collect()


def test_predict_messages_is_idempotent(spark, awkward_tables, tmp_path):
    records = [
        samples.payload(customer_id="S-1"),
        "",
        samples.payload(),
        '{"tenure": 3}',
        "{",
    ]
    write_lines(tmp_path / "records/a.json", records)
    model = f"{awkward_tables}/model_terms.parquet"
    output = str(tmp_path / "out")
    for _ in range(2):
        responses_df = predict.predict_messages(
            spark, str(tmp_path / "records"), model, output
        )
    assert sorted(
        responses_df.select(
            "line_no", "customer_id", "status", "churn_prediction"
        ).collect()
    ) == [
        (1, "S-1", "scored", "Yes"),
        (3, None, "scored", "Yes"),
        (4, None, "incomplete", None),
        (5, None, "malformed", None),
    ]
    quarantined = (
        spark.read.parquet(f"{output}/quarantine").select("payload", "status").collect()
    )
    assert_same_rows(
        quarantined, [(json.dumps({"tenure": 3}), "incomplete"), ("{", "malformed")]
    )


def test_predict_without_model_raises_descriptive_error(
    spark, awkward_tables, tmp_path
):
    messages = f"{awkward_tables}/request_messages.parquet"
    output = str(tmp_path / "out")
    for model_path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError, match="no saved model"):
            predict.predict_messages(spark, messages, str(model_path), output)
    with pytest.raises(ValueError, match="no saved model"):
        predict.predict_messages(
            spark, messages, samples.frame(spark, "model_terms", []), output
        )
