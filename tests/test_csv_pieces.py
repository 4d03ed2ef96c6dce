"""Test that splitting large CSV files across tasks returns the same records as an unsplit read."""

import gzip
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from holdfast.sources import csv_pieces
from holdfast.sources.headed_csv import read_csv_text

# Synthetic raw CSV fields, including some with stray quotes.
FIELDS = [
    "plain",
    "",
    "NA",
    " C:\\é ",
    '5" disk',
    '""',
    '""""',
    '"a,b"',
    '"\n"',
    '"x\r\ny"',
    '"x\ry"',
    '"a"b',
    ' "a',
]
FIELDS += ['"a" b"', '"\n\n,\n"', '"""\n"""', '"\n1,""two"",3\n"', '",\n,"']


@pytest.fixture
def cut_files(monkeypatch, set_conf):
    def enable_splitting():
        monkeypatch.setattr(csv_pieces, "LARGEST_WHOLE_FILE", 200)
        set_conf("spark.sql.files.maxPartitionBytes", "200")
        set_conf("spark.sql.files.maxRecordsPerFile", "2")

    return enable_splitting


def make_edge_case_csv(n_records, ending="\n"):
    rng = random.Random(n_records)
    records = (
        f"{index},{rng.choice(FIELDS)},{rng.choice(FIELDS)}"
        for index in range(n_records)
    )
    return ending.join(['no.,"a, ""b""",note', *records])


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_split_read_spans_partitions_and_matches_unsplit_read(
    spark, tmp_path, cut_files, ending
):
    source = tmp_path / "notes 100%.csv"
    source.write_bytes(make_edge_case_csv(200, ending).encode("utf-8-sig"))
    unsplit_df = read_csv_text(spark, str(source))
    expected = Counter(unsplit_df.collect())
    cut_files()
    split_df = read_csv_text(spark, str(source))
    assert (
        split_df.schema == unsplit_df.schema
        and Counter(split_df.collect()) == expected
        and expected.total() == 200
    )
    assert max(Counter(split_df.select(spark_partition_id()).collect()).values()) < 25


def test_multiline_field_can_span_multiple_blocks(spark, tmp_path, cut_files):
    note = "2,looks like a record\n" * 50
    source = tmp_path / "notes.csv"
    source.write_text(f'id,note\n1,"{note}"\n2,short\n3,"{note}"\n')
    cut_files()
    assert sorted(read_csv_text(spark, str(source)).collect()) == [
        ("1", note),
        ("2", "short"),
        ("3", note),
    ]


def test_reads_directory_with_large_small_and_compressed_files(
    spark, tmp_path, cut_files
):
    contents = {
        "shop=north/a.csv": make_edge_case_csv(40).encode(),
        "shop=north/b.csv": make_edge_case_csv(41).encode(),
        "shop=north/c.csv": make_edge_case_csv(2).encode(),
        "shop=south/d.csv": make_edge_case_csv(42, "\r\n").encode(),
        "shop=south/e.csv.gz": gzip.compress(make_edge_case_csv(100).encode()),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    expected = Counter(read_csv_text(spark, str(tmp_path)).collect())
    cut_files()
    assert (
        Counter(read_csv_text(spark, str(tmp_path)).collect()) == expected
        and expected.total() == 225
    )


def test_split_size_is_bounded_for_large_files(spark, tmp_path, cut_files):
    source = tmp_path / "notes.csv"
    source.write_text("id,note\n" + '1,"one\ntwo\nthree"\n' * 300)
    cut_files()
    input_files = {
        Path(urlparse(uri).path)
        for uri in read_csv_text(spark, str(source)).inputFiles()
    }
    assert max(split_file.stat().st_size for split_file in input_files - {source}) < 250


@pytest.mark.parametrize(
    "other", ["id,note\n" + "1,a\n" * 100 + "2,b,c\n", "id,remark\n" + "1,a\n" * 100]
)
def test_split_read_fails_on_extra_field_or_header_mismatch(
    spark, tmp_path, cut_files, other
):
    (tmp_path / "a.csv").write_text("id,note\n" + "1,a\n" * 200)
    (tmp_path / "b.csv").write_text(other)
    cut_files()
    df = read_csv_text(spark, str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        df.collect()
