from pathlib import Path

from holdfast.sources.lines import read_numbered_lines


def test_line_numbering_checkpoint_is_smaller_than_source_file(spark, tmp_path):
    def get_checkpoint_sizes():
        return {
            path: path.stat().st_size
            for path in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*part-*")
        }

    source = tmp_path / "records.txt"
    before = get_checkpoint_sizes()
    source.write_text(
        "".join(f"{line_no} {'some field, ' * 40}\n" for line_no in range(1, 5001))
    )
    lines_df = read_numbered_lines(spark, str(source))
    assert lines_df.where("startswith(line, line_no || ' ')").count() == 5000
    assert (
        sum(size for path, size in get_checkpoint_sizes().items() if path not in before)
        < source.stat().st_size / 3
    )
