"""Explicit schemas for text and streaming sources, and for saved logistic regression models."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from holdfast.spec import SUBSCRIBERS


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMER_SCHEMA = _build_schema(
    customer_id=StringType(),
    gender=StringType(),
    senior_citizen=LongType(),
    partner=StringType(),
    dependents=StringType(),
    tenure=LongType(),
    phone_service=StringType(),
    multiple_lines=StringType(),
    internet_service=StringType(),
    online_security=StringType(),
    online_backup=StringType(),
    device_protection=StringType(),
    tech_support=StringType(),
    streaming_tv=StringType(),
    streaming_movies=StringType(),
    contract=StringType(),
    paperless_billing=StringType(),
    payment_method=StringType(),
    monthly_charges=DoubleType(),
    total_charges=StringType(),
    churn=StringType(),
)

EXPORT_LINE_SCHEMA = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    exported_at=TimestampNTZType(),
    line_no=LongType(),
    line=StringType(),
)

REQUEST_SCHEMA = _build_schema(
    request_id=LongType(),
    customer_id=StringType(),
    channel=StringType(),
    submitted_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    tenure=LongType(),
    monthly_charges=DoubleType(),
    total_charges=DoubleType(),
    **dict.fromkeys(SUBSCRIBERS.categorical, StringType()),
)

MESSAGE_SCHEMA = _build_schema(
    message_id=LongType(),
    customer_id=StringType(),
    caller=StringType(),
    received_at=TimestampNTZType(),
    payload=StringType(),
)

TERM_SCHEMA = _build_schema(
    term_id=LongType(),
    model_version=LongType(),
    field=StringType(),
    category=StringType(),
    center=DoubleType(),
    spread=DoubleType(),
    weight=DoubleType(),
)
