"""Reference SQL (DuckDB dialect) stating what the typed-table queries return.

Used by the tests to check the Spark plans against an independent engine over
the same Parquet tables, registered as views under their table names.
"""

from __future__ import annotations

from isotherm.schema import HEADER

MAX_TYPED_SQL = """
SELECT City, Country, max(AverageTemperature) AS max_AverageTemperature
FROM city_readings GROUP BY City, Country
"""

AVG_TYPED_SQL = """
SELECT City, Country, avg(AverageTemperature) AS avg_AverageTemperature
FROM city_readings GROUP BY City, Country
"""

MAX_ZERO_FILL_TYPED_SQL = """
SELECT City, Country, max(coalesce(AverageTemperature, 0.0)) AS max_AverageTemperature
FROM city_readings GROUP BY City, Country
"""

AVG_ZERO_FILL_TYPED_SQL = """
SELECT City, Country, avg(coalesce(AverageTemperature, 0.0)) AS avg_AverageTemperature
FROM city_readings GROUP BY City, Country
"""

MAX_NESTED_TYPED_SQL = """
SELECT {'City': City, 'Country': Country} AS "group", max(AverageTemperature) AS max_AverageTemperature
FROM city_readings GROUP BY City, Country
"""

MAX_LENIENT_TYPED_TEXT_SQL = """
SELECT {'City': City, 'Country': Country} AS "group",
       '(' || coalesce(City, '') || ',' || coalesce(Country, '') || ')' AS group_text,
       max(AverageTemperature) AS max_AverageTemperature
FROM city_readings GROUP BY City, Country
"""

GROUP_ROWS_SQL = """
SELECT {'City': City, 'Country': Country} AS "group",
       list({'dt': dt, 'AverageTemperature': AverageTemperature,
             'AverageTemperatureUncertainty': AverageTemperatureUncertainty,
             'City': City, 'Country': Country, 'Latitude': Latitude, 'Longitude': Longitude}) AS "rows"
FROM city_readings GROUP BY City, Country
"""

GROUP_MEASURES_SQL = """
SELECT {'City': City, 'Country': Country} AS "group", list(AverageTemperature) AS measures
FROM city_readings GROUP BY City, Country
"""

DROP_HEADER_LINES_SQL = """
SELECT line_id, file_name, line_no, value FROM reading_lines
WHERE NOT contains(value, 'AverageTemperature')
"""

# Fields of a line under CSV quoting: a quoted field (doubled quotes inside) or
# plain text up to the next comma; each match takes the comma that ends it.
_FIELDS = """regexp_extract_all(value || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""

STRICT_LINE_CHECK_SQL = f"""
WITH parsed AS (
  SELECT line_id, file_name, line_no, value, {_FIELDS} AS f FROM bad_lines
),
verdicts AS (
  SELECT *,
    CASE WHEN value = '' THEN 0 ELSE len(f) END AS field_count,
    CASE WHEN starts_with(f[2], '"') AND ends_with(f[2], '"') AND length(f[2]) >= 2
         THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END AS measure
  FROM parsed
)
SELECT line_id, file_name, line_no, CAST(field_count AS INTEGER) AS field_count,
       line_no = 0 AS is_header,
       (line_no <> 0 AND field_count = 7 AND
        (measure = '' OR regexp_matches(measure, '^[\\x00-\\x20]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[\\x00-\\x20]*$'))
       ) AS accepted
FROM verdicts
"""


UPLOAD_REPORT_SQL = f"""
WITH verdicts AS (
  SELECT c.file_name, c.line_no, c.accepted, u.value,
         {_FIELDS}[2] AS raw_measure
  FROM ({STRICT_LINE_CHECK_SQL}) c JOIN bad_lines u USING (line_id)
)
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (WHERE accepted) AS n_accepted,
       count(*) FILTER (WHERE line_no <> 0 AND NOT accepted) AS n_rejected,
       count(*) FILTER (WHERE accepted AND raw_measure = '') AS n_missing,
       count(*) FILTER (WHERE line_no <> 0 AND value = '{HEADER}') AS n_header_copies
FROM verdicts GROUP BY file_name
"""

READING_PROFILE_SQL = """
SELECT City, Country,
       count(*) AS n_rows,
       count(*) FILTER (WHERE AverageTemperature IS NULL) AS n_missing,
       count(*) FILTER (WHERE isnan(AverageTemperature)) AS n_nan,
       min(dt) AS first_dt, max(dt) AS last_dt,
       max(AverageTemperature) AS max_AverageTemperature,
       max(coalesce(AverageTemperature, 0.0)) AS max_zero_filled
FROM city_readings GROUP BY City, Country
"""


# One row per city and month with a usable date and a finite reading, and its anomaly.
_ANOMALIES = """
WITH months AS (
  SELECT City, Country, date_trunc('month', try_cast(dt AS DATE)) AS month, avg(DISTINCT AverageTemperature) AS value
  FROM city_readings
  WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(dt AS DATE) IS NOT NULL AND isfinite(AverageTemperature)
  GROUP BY ALL
),
anomalies AS (
  SELECT *, value - avg(value) OVER (PARTITION BY City, Country, month(month)) AS anomaly FROM months
)
"""

COUNTRY_ANOMALIES_SQL = f"""{_ANOMALIES}
SELECT Country, CAST(year(month) AS INTEGER) AS year, avg(anomaly) AS anomaly, count(DISTINCT City) AS cities
FROM anomalies GROUP BY ALL
"""

WARMING_TREND_SQL = f"""{_ANOMALIES}
SELECT City, Country,
       CASE WHEN count(month) > 1 THEN 120 * regr_slope(anomaly, year(month) * 12 + month(month)) END AS trend_per_decade,
       count(month) AS months
FROM (SELECT DISTINCT City, Country FROM city_readings) LEFT JOIN anomalies USING (City, Country) GROUP BY ALL
"""

HEAT_RECORDS_SQL = """
WITH highs AS (
  SELECT City, Country, CAST(date_trunc('month', try_cast(dt AS DATE)) AS DATE) AS month, max(AverageTemperature) AS AverageTemperature
  FROM city_readings
  WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(dt AS DATE) IS NOT NULL AND isfinite(AverageTemperature)
  GROUP BY ALL
)
SELECT * FROM (
  SELECT *, max(AverageTemperature) OVER (PARTITION BY City, Country ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
  FROM highs
) WHERE previous_record IS NULL OR AverageTemperature > previous_record
"""


def typed_query_sql() -> dict[str, str]:
    """Reference SQL per query name, for the queries over stored tables."""
    return {
        "max_typed": MAX_TYPED_SQL,
        "avg_typed": AVG_TYPED_SQL,
        "max_zero_fill_typed": MAX_ZERO_FILL_TYPED_SQL,
        "avg_zero_fill_typed": AVG_ZERO_FILL_TYPED_SQL,
        "max_nested_typed": MAX_NESTED_TYPED_SQL,
        "max_lenient_typed_text": MAX_LENIENT_TYPED_TEXT_SQL,
        "group_rows": GROUP_ROWS_SQL,
        "group_measures": GROUP_MEASURES_SQL,
        "drop_header_lines": DROP_HEADER_LINES_SQL,
        "strict_line_check": STRICT_LINE_CHECK_SQL,
        "reading_profile": READING_PROFILE_SQL,
        "upload_report": UPLOAD_REPORT_SQL,
        "country_anomalies": COUNTRY_ANOMALIES_SQL,
        "warming_trend": WARMING_TREND_SQL,
        "heat_records": HEAT_RECORDS_SQL,
    }
