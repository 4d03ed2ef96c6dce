import inspect

import pytest

from holdfast import cli


@pytest.mark.parametrize("job", cli.JOBS.values(), ids=cli.JOBS)
def test_job_options_match_function_signature(job):
    signature = inspect.signature(job.run)
    signature.bind("spark", **dict.fromkeys(job.paths))
    signature.bind("spark", **dict.fromkeys([*job.paths, *job.settings]))


def test_missing_path_arguments_are_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["score", "--source", "customers.csv"])
    assert "required: --model, --output" in capsys.readouterr().err
