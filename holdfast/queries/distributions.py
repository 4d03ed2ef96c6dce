"""Queries on the distributions of tenure, monthly charges and total charges in the raw customer table."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.distributions import Distributions, approx_quantiles
from holdfast.queries import sql_parts as sql
from holdfast.sources.tables import load_table
from holdfast.spec import SUBSCRIBERS

_VALUES_AND_SUMMARY = f"""
WITH observed AS (
    FROM {sql.unpivot(sql.TYPED_SUBSCRIBERS, sql.NUMERIC, "value", keep="customer_id")} WHERE value IS NOT NULL
),
sorted AS (SELECT field, list(value ORDER BY value) AS xs, count(*) AS n, stddev_samp(value) AS deviation
           FROM observed GROUP BY field),
quartiles AS (
    SELECT field, n, deviation, xs[1] AS lo, xs[n] - xs[1] AS extent, [
        xs[floor(place)::INT + 1] + (xs[ceil(place)::INT + 1] - xs[floor(place)::INT + 1]) * (place - floor(place))
        FOR place IN [(n - 1) / 4, (n - 1) / 2, 3 * (n - 1) / 4]
    ] AS q
    FROM sorted
),
summary AS (
    SELECT *, q[3] - q[1] AS iqr, q[1] - 1.5 * iqr AS low_fence, q[3] + 1.5 * iqr AS high_fence,
           least(extent / nullif(2 * iqr * pow(n, -1 / 3), 0), 2 * sqrt(n)) AS by_spread,
           if(extent = 0, 1, ceil(greatest(log2(n) + 1, by_spread)))::INT AS k
    FROM quartiles
)
"""


def numeric_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an equal-width histogram of each numeric field, with the bin count derived from the data."""
    return Distributions.of(
        load_table(spark, sf_dir, "subscribers"), SUBSCRIBERS.numeric
    ).histogram()


NUMERIC_HISTOGRAM_SQL = f"""
{_VALUES_AND_SUMMARY},
counts AS (
    SELECT field, if(extent = 0, 0, least(k - 1, floor(k * (value - lo) / extent))) AS bin, count(*) AS n_values
    FROM observed JOIN summary USING (field) GROUP BY ALL
)
SELECT field, bin::INT AS bin,
       if(extent = 0, lo - 0.5, lo + bin * extent / k) AS bin_low,
       if(extent = 0, lo + 0.5, lo + (bin + 1) * extent / k) AS bin_high,
       coalesce(n_values, 0) AS n_values
FROM (SELECT *, unnest(range(k)) AS bin FROM summary) LEFT JOIN counts USING (field, bin)
"""


def density_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each numeric field's kernel density at 200 points, with scaled counts for a histogram overlay."""
    return Distributions.of(
        load_table(spark, sf_dir, "subscribers"), SUBSCRIBERS.numeric
    ).density()


DENSITY_CURVE_SQL = f"""
{_VALUES_AND_SUMMARY},
grid AS (SELECT *, deviation * pow(n, -0.2) AS h, unnest(range(200))::INT AS point_no FROM summary WHERE extent > 0),
points AS (SELECT *, lo + point_no * extent / 199 AS x FROM grid)
SELECT field, point_no, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
       density * n * extent / k AS scaled_count
FROM points JOIN observed USING (field) GROUP BY field, point_no, x, n, extent, k
"""


def box_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier counts of each numeric field."""
    return Distributions.of(
        load_table(spark, sf_dir, "subscribers"), SUBSCRIBERS.numeric
    ).box_summary()


BOX_SUMMARY_SQL = f"""
{_VALUES_AND_SUMMARY}
SELECT field, n AS n_values, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(value) FILTER (value >= low_fence) AS whisker_low, max(value) FILTER (value <= high_fence) AS whisker_high,
       count(*) FILTER (value < low_fence) AS n_below, count(*) FILTER (value > high_fence) AS n_above
FROM observed JOIN summary USING (field) GROUP BY ALL
"""


def outlier_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers whose tenure or charges fall outside the 1.5 IQR fences. Outliers are reported, not removed."""
    subscribers_df = load_table(spark, sf_dir, "subscribers")
    fields = SUBSCRIBERS.numeric
    return Distributions.of(subscribers_df, fields).outliers(
        subscribers_df, SUBSCRIBERS.key, fields
    )


OUTLIER_ROWS_SQL = f"""
{_VALUES_AND_SUMMARY}
SELECT customer_id, field, value, if(value < low_fence, 'low', 'high') AS side,
       if(value < low_fence, low_fence, high_fence) AS fence
FROM observed JOIN summary USING (field) WHERE value NOT BETWEEN low_fence AND high_fence
"""


def approx_numeric_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each numeric field's quartiles and tail percentiles in one scan, with at most 0.01% rank error."""
    return approx_quantiles(
        load_table(spark, sf_dir, "subscribers"), SUBSCRIBERS.numeric
    )
