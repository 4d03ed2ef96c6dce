"""Test parsing of numbers, CSV lines and JSON payloads. All malformed input is synthetic."""

import json
import math
import random
import re

import pytest
from pyspark.sql.functions import col, struct

from holdfast.functions import decisions
from holdfast.functions.csv_fields import split_csv_line
from holdfast.functions.numbers import floor_divide, parse_integer, parse_number
from holdfast.operators.exports import parse_export_lines
from holdfast.operators.messages import parse_messages
from holdfast.runtime import create_small_df
from holdfast.spec import FeatureSpec
from tests import samples

SPEC = FeatureSpec(key="id", target="y", numeric=("n",), categorical=("c", "d"))


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_decimal_strings(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    valid = {
        " 1.5 ": 1.5,
        "1e3": 1000,
        "+.5E-1": 0.05,
        "5.": 5,
        "\t-7\r\n": -7,
        "\x0b8\x0c": 8,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "1d",
        "1f",
        "0x1p3",
        "$5",
        "1,000",
        "1e",
        "1e999",
        "\u0661",
        "\xa01",
    ]
    assert evaluate(spark, parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid = {
        " +07 ": 7,
        "-9223372036854775808": -(2**63),
        "\x0b3\n": 3,
        "0" * 30 + "1": 1,
    }
    invalid = ["9223372036854775808", "7.0", "1e2", "", "-", "1L"]
    assert evaluate(spark, parse_integer, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_floor_division_is_exact(spark):
    values = [-13, -12, -1, 0, 11, 12, 2**63 - 1, -(2**63)]
    assert evaluate(spark, lambda value: floor_divide(value, 12), values, "bigint") == [
        v // 12 for v in values
    ]


def test_probability_at_threshold_is_flagged_but_predicts_negative_class(spark):
    def build_response(p):
        return struct(
            decisions.predicted_class(p),
            *decisions.response_columns(p),
            decisions.percent_text(p),
        )

    assert evaluate(
        spark, build_response, [0.5, 0.49996, 0.73249, 1.0, None], "double"
    ) == [
        (0, "Yes", 0.5, "50.0%"),
        (0, "No", 0.5, "50.0%"),
        (1, "Yes", 0.7325, "73.3%"),
        (1, "Yes", 1.0, "100.0%"),
        (None, None, None, None),
    ]


def reference_split_line(line):
    tokens, fields = [], []
    for token in line.split(","):
        if tokens and tokens[-1].count('"') % 2:
            tokens[-1] += "," + token
        else:
            tokens.append(token)
    for token in tokens:
        if '"' not in token:
            fields.append(token)
        elif (
            len(token) > 1
            and token[0] == token[-1] == '"'
            and '"' not in token[1:-1].replace('""', "")
        ):
            fields.append(token[1:-1].replace('""', '"'))
        else:
            return None
    return fields


def test_split_csv_line_matches_reference_on_random_lines(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('"",,a \\\n\U0001f600', k=rng.randrange(9)))
        for _ in range(4000)
    ]
    lines.append('"' + 'x,""' * 50_000 + '",y')
    assert evaluate(spark, split_csv_line, lines) == [
        reference_split_line(line) for line in lines
    ]


def test_rejected_lines_include_reason(spark):
    expected_reasons = {
        samples.csv_line("S-1"): None,
        samples.csv_line("S-1", gender='Fe"male'): "misplaced quote",
        "S-1,Female": "too few fields",
        samples.csv_line("S-1") + ",": "too many fields",
        samples.csv_line('"NULL"'): "customer_id is missing",
        samples.csv_line("S-1", tenure=" "): "tenure is no bigint",
        samples.csv_line("S-1", monthly_charges="inf"): "monthly_charges is no double",
    }
    lines_df = samples.frame(
        spark,
        "export_lines",
        samples.make_export("a.csv", 0, 0, ["", *expected_reasons]),
    )
    assert (
        dict(parse_export_lines(lines_df).select("line", "reason").collect())
        == expected_reasons
    )


def reference_parse_payload(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return False, None, None, None
    return (
        True,
        reference_parse_number(record.get("n")),
        reference_parse_category(record.get("c")),
        reference_parse_category(record.get("d")),
    )


def reference_parse_number(value):
    is_decimal = re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", str(value), re.ASCII
    )
    return (
        float(str(value)) if is_decimal and math.isfinite(float(str(value))) else None
    )


def reference_parse_category(value):
    if isinstance(value, str):
        return value
    return json.dumps(value) if isinstance(value, int) else None


def test_parse_messages_matches_reference_on_random_payloads(spark):
    values = [
        *'1 -0 1.0 2.5e1 1E2 1e999 12345678901234567890123 true null NaN 01 +1 .5 [] [1,"a"] {}'.split(),
        *[
            '"1"',
            '" 1.5 "',
            '"1.0"',
            '"true"',
            '""',
            '"[x]"',
            '"{}"',
            '"Infinity"',
            r'"é\n\""',
            "'a'",
        ],
        *[r'"\q"', '"a\tb"', '{"c": "inner"}', '{"x": 1, "x": 2}'],
    ]
    templates = ["{%s}"] * 12 + [
        " {%s}\n",
        "[{%s}]",
        "{%s}}",
        "{%s},{}",
        "{%s} x",
        "{%s}]}",
        "{%s,}",
        "\ufeff{%s}",
    ]
    rng = random.Random(2)
    payloads = ["", " ", "null", "1", '"a"', '""', "{}", "[]", "{}/**/"]
    for _ in range(5000):
        keys = rng.choices(
            ["n", "c", "d", "C", "other", "\\" + "u0063"], k=rng.randrange(1, 5)
        )
        payload = rng.choice(templates) % ", ".join(
            f'"{key}": {rng.choice(values)}' for key in keys
        )
        offset = rng.randrange(len(payload))
        payloads.append(
            rng.choice(
                [payload] * 5
                + [payload[:offset], payload[:offset] + payload[offset + 1 :]]
            )
        )
    parsed = parse_messages(
        create_small_df(spark, [(text,) for text in payloads], "payload string"), SPEC
    ).collect()
    assert [
        (row, reference_parse_payload(row.payload))
        for row in parsed
        if row[1:] != reference_parse_payload(row.payload)
    ] == []
