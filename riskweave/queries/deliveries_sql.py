"""Delivery validation, upserts and incremental refreshes in DuckDB SQL."""

from riskweave.queries.common_sql import table_column_names, numeric_column_names
from riskweave.queries.features_sql import INSTALLMENT_FEATURES
from riskweave.sources.schemas import SCHEMAS

_COLUMN_NAMES = table_column_names("bureau")
_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_RECORDS = f"""
    SELECT line_id, file_name,
        [if(text IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL'), NULL, text) FOR text IN
            [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN
                regexp_extract_all(line_text || ',', '{_FIELD},', 1)]] AS texts,
        regexp_full_match(line_text || ',', '({_FIELD},){{{len(_COLUMN_NAMES)}}}') AS well_formed
    FROM bureau_csv_lines
    WHERE line_text != '' AND NOT starts_with(line_text, 'sk_id_bureau,')"""


def _field_text(name: str) -> str:
    return f"texts[{_COLUMN_NAMES.index(name) + 1}]"


def _cast_field(name: str) -> str:
    text = _field_text(name)
    data_type = SCHEMAS["bureau"][name].dataType.simpleString()
    if data_type == "string":
        return text
    is_valid = f"regexp_full_match({text}, '{_DECIMAL}|-?inf')"
    if data_type != "double":
        is_valid += f" AND try_cast({text} AS DOUBLE) % 1 = 0"
    return f"if({is_valid}, try_cast({text} AS {data_type}), NULL)"


_INVALID_NUMBER_CHECKS = ", ".join(
    f"if({_field_text(name)} IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
    for name in numeric_column_names("bureau")
)
_VALIDATED_RECORDS = f"""
    SELECT line_id, file_name, {", ".join(f"{_cast_field(name)} AS {name}" for name in _COLUMN_NAMES)},
        coalesce({_INVALID_NUMBER_CHECKS}) AS bad_number,
        if(sk_id_bureau IS NULL, 'sk_id_bureau', if(sk_id_curr IS NULL, 'sk_id_curr', NULL))
            AS missing_key,
        CASE WHEN NOT well_formed THEN 'shape' WHEN bad_number IS NOT NULL THEN 'number'
            WHEN missing_key IS NOT NULL THEN 'key' END AS reason
    FROM ({_RECORDS})"""

ACCEPTED_CREDITS = f"SELECT line_id, {', '.join(_COLUMN_NAMES)} FROM ({_VALIDATED_RECORDS}) WHERE reason IS NULL"

REJECTED_LINES = f"""
    SELECT line_id, file_name, reason,
        if(reason = 'shape', NULL, coalesce(bad_number, missing_key)) AS column_name
    FROM ({_VALIDATED_RECORDS}) WHERE reason IS NOT NULL"""

INFERRED_TYPES = f"""
    WITH classified AS (
        SELECT column_name, CASE WHEN text IS NULL THEN 'null'
            WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN 'integer'
            WHEN regexp_full_match(text, '{_DECIMAL}|-?inf') THEN 'float' ELSE 'text' END AS class
        FROM (
            SELECT unnest({_COLUMN_NAMES}) AS column_name, unnest(texts) AS text
            FROM ({_RECORDS}) WHERE well_formed)),
    counts AS (
        SELECT column_name, count(*) FILTER (class = 'null') AS n_null,
            count(*) FILTER (class = 'integer') AS n_integer,
            count(*) FILTER (class = 'float') AS n_float, count(*) FILTER (class = 'text') AS n_text
        FROM classified GROUP BY column_name)
    SELECT column_name,
        if(n_text > 0, 'text', if(n_float > 0 OR n_null > 0, 'float', 'integer')) AS kind,
        n_null, n_integer, n_float, n_text
    FROM counts"""

MERGED_BUREAU = f"""
    SELECT * FROM (SELECT * FROM bureau UNION ALL BY NAME ({ACCEPTED_CREDITS}))
    QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY line_id DESC NULLS LAST) = 1"""

REFRESHED_INSTALLMENT_FEATURES = f"""
    SELECT * FROM ({INSTALLMENT_FEATURES}) JOIN (
        SELECT sk_id_curr, max(if(days_instalment < -30, 0, 1)) AS refreshed
        FROM installments_payments GROUP BY sk_id_curr) USING (sk_id_curr)"""
