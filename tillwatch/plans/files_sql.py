"""DuckDB reference queries for the file jobs, with an independent CSV line parser."""

from tillwatch.schema import CLEAN_FIELDS, FEED_FIELDS, SOURCE_FIELDS, Fields

_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "NaN|-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?",
}


def _split_lines_sql(relation: str) -> str:
    return rf"""
        SELECT *,
               line_no <> 1 AND trim(line, ' ') <> '' AS is_data,
               list_transform(
                   regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
                   lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f), '')
               ) AS fields
        FROM {relation}
    """


def _parse_fields_sql(fields: Fields) -> str:
    columns = []
    for position, (name, dtype) in enumerate(fields.items(), start=1):
        expr = f"fields[{position}]"
        if dtype != "string":
            validated_expr = f"if(regexp_full_match({expr}, '{_TYPE_PATTERNS[dtype]}'), {expr}, NULL)"
            expr = f"try_cast({validated_expr} AS {dtype.removesuffix('_ntz')})"
        columns.append(f'{expr} AS "{name}"')
    return ", ".join(columns)


_CLEAN_COLUMNS = ", ".join(f'"{name}"' for name in CLEAN_FIELDS)
_FIRST_BAD_COLUMN = " ".join(
    f"""WHEN fields[{position}] IS NOT NULL AND "{name}" IS NULL THEN '{name}'"""
    for position, name in enumerate(SOURCE_FIELDS, start=1)
)
_BOTH_SOURCES = "(SELECT 'history' AS source, * FROM history_csv UNION ALL SELECT 'recent', * FROM recent_csv)"

_WITH_VALIDATED_LINES = f"""
    WITH typed AS (SELECT *, len(fields) AS n_fields, {_parse_fields_sql(SOURCE_FIELDS)} FROM ({_split_lines_sql(_BOTH_SOURCES)})),
    judged AS (
        SELECT *,
               CASE WHEN n_fields <> 23 THEN NULL {_FIRST_BAD_COLUMN} END AS bad_column,
               is_data AND n_fields = 23 AND bad_column IS NULL AS is_kept
        FROM typed
    ),
    kept AS (SELECT * REPLACE (substr(merchant, 7, 100) AS merchant) FROM judged WHERE is_kept)
"""

CLEANED_TRANSACTIONS = f"{_WITH_VALIDATED_LINES} SELECT {_CLEAN_COLUMNS} FROM kept"

LOADED_ROWS_PER_FILE = f"""
    {_WITH_VALIDATED_LINES}
    SELECT source, file_id, count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
           count(DISTINCT merchant) AS n_merchants,
           min(trans_date_trans_time) AS earliest, max(trans_date_trans_time) AS latest
    FROM kept GROUP BY source, file_id
"""

MALFORMED_LINES = f"""
    {_WITH_VALIDATED_LINES}
    SELECT source, file_id, line_no, line, n_fields::int AS n_fields,
           CASE WHEN n_fields < 23 THEN 'too_few_fields' WHEN n_fields > 23 THEN 'too_many_fields'
                ELSE 'bad_value' END AS reason,
           bad_column
    FROM judged WHERE is_data AND NOT is_kept
"""

LINE_COUNTS_PER_FILE = f"""
    {_WITH_VALIDATED_LINES}
    SELECT source, file_id,
           count(*) FILTER (line_no <> 1) AS n_lines,
           count(*) FILTER (line_no <> 1 AND NOT is_data) AS n_blank,
           count(*) FILTER (is_kept) AS n_kept,
           count(*) FILTER (is_data AND NOT is_kept) AS n_dropped,
           n_dropped / nullif(n_kept + n_dropped, 0) AS dropped_share,
           bool_or(line_no = 1 AND fields IS NOT DISTINCT FROM {list(SOURCE_FIELDS)}) AS header_ok
    FROM judged GROUP BY source, file_id
"""

FEED_HEADER_MISMATCHES = f"""
    WITH files AS (
        SELECT file_id, {list(FEED_FIELDS)} AS declared,
               coalesce(any_value(fields) FILTER (line_no = 1 AND trim(line, ' ') <> ''), []) AS header,
               count(*) FILTER (is_data) AS n_rows
        FROM ({_split_lines_sql("feed_csv")}) GROUP BY file_id
    ),
    compared AS (
        SELECT *, list_filter(
                      generate_series(1, greatest(22, len(header))),
                      lambda i: i > 22 OR header[i] IS DISTINCT FROM declared[i]
                  )[1]::int AS first_mismatch
        FROM files
    )
    SELECT file_id, len(header)::int AS n_header_fields, first_mismatch,
           declared[first_mismatch] AS expected, header[first_mismatch] AS found,
           coalesce(first_mismatch > 19, true) AS safe, n_rows
    FROM compared
"""

TYPED_FEED_LINES = f"""
    SELECT *, hour(trans_date_trans_time)::int AS transaction_hour,
           minute(trans_date_trans_time)::int AS transaction_minute,
           (year(trans_date_trans_time) - year(dob))::int AS age
    FROM (SELECT file_id, {_parse_fields_sql(CLEAN_FIELDS)} FROM ({_split_lines_sql("feed_csv")}) WHERE is_data)
"""
