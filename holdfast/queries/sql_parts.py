"""DuckDB SQL fragments shared by the ``*_SQL`` statements. Each relation is a parenthesised subquery."""

from collections.abc import Iterable

from holdfast.functions.csv_fields import NULL_VALUES
from holdfast.sources.schemas import CUSTOMER_SCHEMA
from holdfast.spec import SUBSCRIBERS

NUMERIC = SUBSCRIBERS.numeric
CATEGORICAL = SUBSCRIBERS.categorical
FIELDS = SUBSCRIBERS.fields
SEGMENTS = SUBSCRIBERS.segments
CUSTOMER_COLUMNS = CUSTOMER_SCHEMA.names


def format_each(
    names: Iterable[str], template: str = "{0}", separator: str = ", "
) -> str:
    """Format ``template`` with each name and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def unpivot(relation: str, columns: Iterable[str], alias: str, keep: str = "") -> str:
    """Build a subquery that unpivots ``columns``, with the column name in ``field`` and its value in ``alias``."""
    selects = (
        f"SELECT '{name}' AS field, {name} AS {alias}, {keep} FROM source"
        for name in columns
    )
    return (
        f"(WITH source AS MATERIALIZED (FROM {relation}) {' UNION ALL '.join(selects)})"
    )


def number(expr: str) -> str:
    """Build an expression that parses a string as a finite double, or yields null if it is invalid."""
    pattern = r"[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'TRY_CAST({expr} AS DOUBLE)')} END"


def try_cast_bigint(expr: str) -> str:
    """Build an expression that parses a string as a bigint, or yields null if it is invalid."""
    pattern = r"[[:space:]]*[+-]?\d+[[:space:]]*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS BIGINT) END"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def is_allowed(name: str) -> str:
    """Build a predicate that checks whether the scoring form accepts a field's value. It never yields null."""
    if name in SUBSCRIBERS.ranges:
        low, high = SUBSCRIBERS.ranges[name]
        return f"coalesce(isfinite({name}) AND {name} BETWEEN {low} AND {high}, false)"
    return f"coalesce({name} IN {SUBSCRIBERS.choices[name]}, false)"


def scored(relation: str) -> str:
    """Build a subquery that adds the current model's probability ``p`` to a relation of preprocessed fields."""
    log_odds = (
        f"(SELECT sum({TERM_CONTRIBUTION} ORDER BY term_id) FROM {CURRENT_TERMS})"
    )
    return f"(SELECT *, 1 / (1 + exp(-{log_odds})) AS p FROM {relation})"


def correlations(relation: str, columns: Iterable[str]) -> str:
    """Build a subquery that computes the Pearson correlation for every ordered pair of ``columns``."""
    selects = (
        f"""SELECT '{a}' AS field_a, '{b}' AS field_b, count(*) AS n_pairs,
                   CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
            FROM source WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a in columns
        for b in columns
    )
    return (
        f"(WITH source AS MATERIALIZED (FROM {relation}) {' UNION ALL '.join(selects)})"
    )


CHURNED = "coalesce(churn = 'Yes', false)"

STORED_SUBSCRIBERS = f"(SELECT * REPLACE ({finite_or_null('monthly_charges')} AS monthly_charges) FROM subscribers)"

TYPED_SUBSCRIBERS = f"""(
    SELECT * REPLACE ({number('total_charges')} AS total_charges, senior_citizen::VARCHAR AS senior_citizen),
           total_charges AS raw_charge
    FROM {STORED_SUBSCRIBERS}
)"""

FILLED_SUBSCRIBERS = f"(SELECT * REPLACE (coalesce(total_charges, 0) AS total_charges) FROM {TYPED_SUBSCRIBERS})"

CLEAN_SUBSCRIBERS = f"""(
    SELECT min(customer_id) AS row_key, {format_each(FIELDS)}, {CHURNED}::INT AS label
    FROM {FILLED_SUBSCRIBERS}
    GROUP BY {format_each(FIELDS)}, churn
)"""

DISTINCT_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM score_requests)"

VALIDATED_REQUESTS = f"""(
    SELECT *, concat_ws(',', {format_each(f"CASE WHEN NOT {is_allowed(name)} THEN '{name}' END" for name in FIELDS)})
              AS violations
    FROM {DISTINCT_REQUESTS}
)"""

CURRENT_TERMS = "(FROM model_terms WHERE model_version = (SELECT max(model_version) FROM model_terms))"

_SCALED_TERM = f"WHEN '{{0}}' THEN coalesce(({finite_or_null('{0}')} - center) / if(spread = 0, 1, spread), 0)"
_INDICATOR_TERM = "WHEN '{0}' THEN ({0} IS NOT DISTINCT FROM category)::INT"
TERM_CONTRIBUTION = f"""weight * CASE field
    WHEN 'intercept' THEN 1 {format_each(NUMERIC, _SCALED_TERM, " ")} {format_each(CATEGORICAL, _INDICATOR_TERM, " ")} ELSE 0
END"""

REQUEST_RESPONSES = f"""(
    SELECT *, coalesce(submitted_at, received_at) AS made_at,
           CASE WHEN violations = '' THEN if(p >= 0.5, 'Yes', 'No') END AS churn_prediction,
           CASE WHEN violations = '' THEN round(p, 4) END AS churn_probability
    FROM {scored(VALIDATED_REQUESTS)}
)"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*),'
EXPORT_FIELDS = f"""(
    SELECT *, [
        if(text IN {NULL_VALUES}, NULL, text)
        FOR text IN [
            if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(line || ',', '{_CSV_FIELD}', 1)
        ]
    ] AS fields
    FROM export_lines
    WHERE line_no <> 1 AND regexp_full_match(line || ',', '(?:{_CSV_FIELD}){{{len(CUSTOMER_COLUMNS)}}}')
)"""

ACCEPTED_EXPORTS = f"""(
    WITH texts AS (
        SELECT line_id, exported_at, {format_each(f"fields[{i}] AS {name}" for i, name in enumerate(CUSTOMER_COLUMNS, 1))}
        FROM {EXPORT_FIELDS}
    )
    SELECT * REPLACE (
        {try_cast_bigint('senior_citizen')} AS senior_citizen,
        {try_cast_bigint('tenure')} AS tenure,
        {number('monthly_charges')} AS monthly_charges
    )
    FROM texts
    WHERE customer_id IS NOT NULL
      AND (senior_citizen IS NULL OR {try_cast_bigint('senior_citizen')} IS NOT NULL)
      AND (tenure IS NULL OR {try_cast_bigint('tenure')} IS NOT NULL)
      AND (monthly_charges IS NULL OR {number('monthly_charges')} IS NOT NULL)
)"""

LATEST_EXPORTS = f"""(
    FROM {ACCEPTED_EXPORTS}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC, line_id DESC) = 1
)"""

_JSON_CATEGORY = """CASE WHEN json_type(document, '$.{0}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                         THEN document ->> '$.{0}' END AS {0}"""
_JSON_NUMBER = number("(document ->> '$.{0}')") + " AS {0}"
PARSED_MESSAGES = f"""(
    WITH documents AS (
        SELECT DISTINCT ON (message_id) message_id, customer_id,
               CASE WHEN json_valid(payload) AND regexp_matches(payload, '^[[:space:]]*[{{]') THEN payload END
               AS document
        FROM request_messages
    )
    SELECT message_id, customer_id, document IS NOT NULL AS well_formed,
           {format_each(NUMERIC, _JSON_NUMBER)}, {format_each(CATEGORICAL, _JSON_CATEGORY)}
    FROM documents
)"""
