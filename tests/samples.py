"""Small test tables. All customers, requests and malformed lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from holdfast.runtime import create_small_df
from holdfast.sources import schemas
from holdfast.spec import SUBSCRIBERS, FeatureSpec

START = datetime(2025, 1, 6, 23, 30)
HEADER = ",".join(schemas.CUSTOMER_SCHEMA.names)

DEFAULT_FIELDS = {
    "tenure": 2,
    "monthly_charges": 70.5,
    "total_charges": 141.0,
    **{name: choices[0] for name, choices in SUBSCRIBERS.choices.items()},
}

_SCORE_COLUMNS = {
    "customer_id": pa.string(),
    "label": pa.int32(),
    "score": pa.float64(),
}
_SCHEMAS = {
    "subscribers": to_arrow_schema(schemas.CUSTOMER_SCHEMA),
    "export_lines": to_arrow_schema(schemas.EXPORT_LINE_SCHEMA),
    "score_requests": to_arrow_schema(schemas.REQUEST_SCHEMA),
    "request_messages": to_arrow_schema(schemas.MESSAGE_SCHEMA),
    "holdout_scores": pa.schema({"model": pa.string(), **_SCORE_COLUMNS}),
    "fold_scores": pa.schema(
        {"grid_id": pa.int64(), "fold": pa.int32(), **_SCORE_COLUMNS}
    ),
    "grid_points": pa.schema(
        {"grid_id": pa.int64(), "model": pa.string(), "params": pa.string()}
    ),
    "model_terms": to_arrow_schema(schemas.TERM_SCHEMA),
}

# A dataset from a different domain, used to verify that the models depend only on the feature spec.
GYM_SPEC = FeatureSpec(
    key="member",
    target="quit",
    numeric=("visits", "fee"),
    categorical=("plan", "towel"),
)
GYM_SCHEMA = (
    "row_key string, visits bigint, fee double, plan string, towel string, label int"
)


def make_gym_members(n: int = 600) -> list[tuple]:
    """Generate cleaned rows where few visits and a monthly plan predict churn. Includes nulls and rare values."""
    rng, rows = random.Random(5), []
    for index in range(n):
        visits = rng.randrange(30)
        plan = rng.choice(["monthly", "monthly", "yearly", "family", None])
        churn_prob = 1 / (1 + math.exp(0.2 * visits - 1 - 1.5 * (plan == "monthly")))
        fee = None if index % 50 == 0 else round(rng.uniform(10, 90), 2)
        plan = "founder's \\ plan" if index == 7 else plan
        rows.append(
            (
                f"m{index}",
                visits,
                fee,
                plan,
                rng.choice(["Yes", "No"]),
                int(rng.random() < churn_prob),
            )
        )
    return rows


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _SCHEMAS[table]), path)


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = from_arrow_schema(_SCHEMAS[table], prefer_timestamp_ntz=True)
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_customer(customer_id: str | None, **changes: object) -> dict:
    defaults = {
        **DEFAULT_FIELDS,
        "senior_citizen": 0,
        "total_charges": "141.0",
        "churn": "No",
    }
    return {"customer_id": customer_id, **defaults, **changes}


def make_request(request_id: int, **changes: object) -> dict:
    timestamp = START + timedelta(minutes=request_id)
    metadata = {
        "request_id": request_id,
        "channel": "web",
        "submitted_at": timestamp,
        "received_at": timestamp,
    }
    return metadata | DEFAULT_FIELDS | changes


def term(
    term_id: int, field: str, category: str | None, weight: float, version: int = 1
) -> dict:
    return dict(
        zip(
            schemas.TERM_SCHEMA.names,
            (term_id, version, field, category, 0.0, 1.0, weight),
        )
    )


def csv_line(customer_id: str, **changes: object) -> str:
    row = make_customer(customer_id, **changes)
    return ",".join(str(row[name]) for name in schemas.CUSTOMER_SCHEMA.names)


def make_export(name: str, day: int, first_id: int, lines: list[str]) -> list[dict]:
    """Build the rows for one export file, including the header."""
    exported_at = START + timedelta(days=day)
    return [
        {
            "line_id": first_id + index,
            "file_name": name,
            "exported_at": exported_at,
            "line_no": index + 1,
            "line": line,
        }
        for index, line in enumerate([HEADER, *lines])
    ]


def payload(**changes: object) -> str:
    return json.dumps({**DEFAULT_FIELDS, **changes})


def message(message_id: int, text: str | None) -> dict:
    sender = {
        "customer_id": f"S-{message_id}" if message_id % 4 else None,
        "caller": "crm",
    }
    return {"message_id": message_id, **sender, "received_at": START, "payload": text}


def edge_case_tables() -> dict[str, list[dict]]:
    """Build all standard tables with nulls, ties, duplicates, hot keys and boundary values."""
    rng = random.Random(3)
    return {
        "subscribers": _subscribers(rng),
        "export_lines": _export_lines(),
        "score_requests": _requests(rng),
        "request_messages": _messages(),
        "holdout_scores": _holdout_scores(rng),
        "fold_scores": _fold_scores(rng),
        "grid_points": [
            {"grid_id": grid_id, "model": model, "params": json.dumps({"n": grid_id})}
            for grid_id, model in enumerate(
                ["random_forest"] * 4 + ["boosted_trees"] * 2, 1
            )
        ],
        "model_terms": _model_terms(),
    }


def _random_fields(rng: random.Random) -> dict:
    categorical = {
        name: rng.choice(values) for name, values in SUBSCRIBERS.choices.items()
    }
    numeric = {"tenure": rng.randrange(73), "monthly_charges": rng.randrange(400) / 4}
    return {
        **categorical,
        **numeric,
        "phone_service": "Yes",
        "total_charges": float(rng.randrange(8000)),
    }


def _subscribers(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(60):
        fields = _random_fields(rng)
        cast_fields = {
            "senior_citizen": int(fields["senior_citizen"]),
            "total_charges": str(fields["total_charges"]),
        }
        rows.append(
            make_customer(
                f"S-{index}",
                **{**fields, **cast_fields},
                churn=rng.choice(["Yes", "No", "No"]),
            )
        )
    rows += [make_customer(f"copy-{index}") for index in range(40)]
    charges = [" ", "", None, "0", "-0.0", "NaN", "inf", "1d", "$5", "1,000"]
    charges += [" 1.5\t", "1e3", "1e999", "5.", ".5", "-7"]
    rows += [
        make_customer(f"c{index}", tenure=index % 2, total_charges=text)
        for index, text in enumerate(charges)
    ]
    amounts = [math.nan, math.inf, -math.inf, None, -3.0, 200.0, 9e6]
    rows += [
        make_customer(f"m{index}", monthly_charges=amount)
        for index, amount in enumerate(amounts)
    ]
    rows += [
        make_customer(f"t{index}", tenure=months)
        for index, months in enumerate([-1, -12, -13, 72, 900, None])
    ]
    rows += [
        make_customer(f"o{index}", churn=text)
        for index, text in enumerate(["yes", "Yes ", None, "", "Yes"])
    ]
    contracts = [
        "",
        "nan",
        None,
        "One year ",
        "month-to-month",
        "\uff5e",
        "\U0001f600",
        "it's \\ ${x}",
        "n" * 600,
    ]
    rows += [
        make_customer(f"É-{index}", contract=text)
        for index, text in enumerate(contracts)
    ]
    return [
        *rows,
        make_customer("lines", payment_method='one\r\n"two"\rthree\n'),
        {"customer_id": ""},
    ]


def _export_lines() -> list[dict]:
    quoted_line = ",".join(
        f'"{field}"' for field in csv_line("S-3", churn="Yes").split(",")
    )
    latest_lines = [
        csv_line("S-1", contract="Two year"),
        csv_line("S-1", contract="One year"),
        csv_line("N-1", payment_method='"Cheque, ""gift"""', total_charges=" "),
        csv_line(
            "N-2",
            tenure=" +7 ",
            senior_citizen="NA",
            monthly_charges="1e2",
            contract="null",
        ),
        quoted_line,
    ]
    malformed_lines = [
        "",
        " ",
        HEADER,
        csv_line("N/A"),
        csv_line("N-3", tenure="7.0"),
        csv_line("N-3", tenure="9223372036854775808"),
        csv_line("N-3", monthly_charges="free"),
        csv_line("N-3", gender='Fe"male'),
        csv_line("N-3", gender='"Female" '),
        csv_line("N-3")[:40],
        csv_line("N-3") + ",extra",
        csv_line("N-3").replace(",", ";"),
    ]
    earliest_lines = [
        csv_line("S-1", contract="Weekly"),
        csv_line("N-4"),
        csv_line("N-4"),
        csv_line("s-1", churn=""),
    ]
    return [
        *make_export(
            "middle.csv",
            1,
            0,
            [csv_line("N-1", contract="Trial", churn="Yes"), *malformed_lines],
        ),
        *make_export("new.csv", 2, 100, latest_lines),
        *make_export("late.csv", 0, 200, earliest_lines),
        *make_export("empty.csv", 3, 300, []),
    ]


def _requests(rng: random.Random) -> list[dict]:
    overrides = [
        {"tenure": 72, "monthly_charges": 200.0, "total_charges": 0.0},
        {"tenure": 73, "gender": "female"},
        {"tenure": None, "monthly_charges": math.nan, "total_charges": math.inf},
        {"monthly_charges": -0.01, "total_charges": None},
        {"contract": "Month\u2011to\u2011month", "partner": ""},
        {"contract": None, "phone_service": "No"},
        {"submitted_at": None},
        *[{}] * 80,
    ]
    rows = [
        {
            "request_id": index,
            "customer_id": rng.choice(
                ["S-1", "S-1", "S-1", "S-2", "o2", "o4", "closed", None]
            ),
            "channel": rng.choice(["web", "Web", "store", None]),
            "submitted_at": START + timedelta(hours=rng.randrange(-30, 30, 3)),
            "received_at": START + timedelta(minutes=index),
            **_random_fields(rng),
            **override,
        }
        for index, override in enumerate(overrides)
    ]
    return rows + rows[:12] + rows[1:2] * 30


def _messages() -> list[dict]:
    payloads = [
        payload(),
        payload(tenure="2", senior_citizen=0, total_charges=None),
        payload(partner=True, contract="Weekly", tenure=500),
        payload(gender=1.5, partner=["No"], dependents={"a": 1}),
        payload(gender="1.5", partner="[No]", monthly_charges="1,000"),
        payload(device={"contract": "Two year"}, note="x" * 5000),
        payload().replace("tenure", "Tenure"),
        f" \n{payload()}\t",
        payload()[:-1],
        payload() + " x",
        payload() * 2,
        f"[{payload()}]",
        *("{}", "", "ping", None),
    ]
    rows = [message(index, text) for index, text in enumerate(payloads)]
    return rows + rows[::3]


def _holdout_scores(rng: random.Random) -> list[dict]:
    tied_scores = [
        (int(rng.random() < score), score)
        for score in (rng.randrange(11) / 10 for _ in range(60))
    ]
    scores_by_model = {
        "random_forest": tied_scores,
        "boosted_trees": tied_scores,
        "logistic_regression": [(rng.randrange(2), rng.random()) for _ in range(70)],
        "baseline_logreg": [
            (1, 0.9),
            (1, 0.8),
            (1, 0.7),
            (0, 0.5),
            (0, -0.0),
            (0, 0.0),
        ],
        "flat": [(index % 3 // 2, 0.25) for index in range(90)],
        "leavers": [(1, 0.5), (1, 1.0), (None, 0.3), (2, 0.3)],
        "stayers": [(0, 0.7)],
        "failed": [(1, None), (0, math.nan), (1, -1.0), (0, 1.01)],
    }
    customer_ids = ["S-1", "S-1", "S-2", "S-3", "S-4", "É-2", "closed"]
    return [
        {
            "model": model,
            "customer_id": rng.choice(customer_ids),
            "label": label,
            "score": score,
        }
        for model, labeled_scores in scores_by_model.items()
        for label, score in labeled_scores
    ]


def _fold_scores(rng: random.Random) -> list[dict]:
    def make_scores() -> list[dict]:
        return [
            {
                "fold": index % 6,
                "customer_id": f"S-{index}",
                "label": index // 6 % 2,
                "score": rng.randrange(9) / 8,
            }
            for index in range(48)
        ]

    tied = make_scores()
    failed = [
        {**row, "score": None} if row["fold"] == 2 else row for row in make_scores()
    ]
    scores_by_grid_id = {
        1: make_scores(),
        2: tied,
        3: tied,
        4: failed,
        5: make_scores(),
        99: make_scores(),
    }
    return [
        {"grid_id": grid_id, **row}
        for grid_id, rows in scores_by_grid_id.items()
        for row in rows
    ]


def _model_terms() -> list[dict]:
    current_terms = [
        ("intercept", None, 0, 1, -0.25),
        ("intercept", "again", 0, 1, -0.25),
        ("tenure", None, 30, 20, -0.9),
        ("tenure", "again", 2, 0, 0.001),
        ("monthly_charges", None, 60, 30, 0.3),
        ("total_charges", None, 190, 2000, 0.1),
        ("senior_citizen", "1", 0, 1, 0.4),
        ("contract", "Month-to-month", 0, 1, 0.25),
        ("contract", "Month-to-month", 0, 1, 0.5),
        ("contract", None, 0, 1, -2),
        ("internet_service", "Fiber optic", 0, 1, 0.75),
        ("shoe_size", "42", 0, 1, 9),
        *((name, "Yes", 0, 1, 0.125) for name in SUBSCRIBERS.categorical[7:13]),
    ]
    previous_terms = [
        (version, "tenure", None, 2, 10, (version - 3) / 7) for version in range(1, 7)
    ]
    terms = [*((9, *term) for term in current_terms), *previous_terms]
    return [
        dict(zip(_SCHEMAS["model_terms"].names, (index, *term)))
        for index, term in enumerate(terms)
    ]
