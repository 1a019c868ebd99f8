"""DuckDB reference SQL for the queries on raw season files."""

from touchline.queries.cells_sql import comma_join, parse_number, start_year, trim
from touchline.schema import BOOKMAKER_COLUMNS, XG_HEADERS

_PARSED_PATHS = r"""
SELECT *,
    len(parts) = 3 AND file_path LIKE '%.csv' AND len([p FOR p IN parts IF p LIKE '.%']) = 0 AS is_input,
    parts[1] AS competition, parts[2] AS division,
    CASE
        WHEN regexp_full_match(parts[3], '[^_]*_\d{4}\.csv') THEN words[2][1:2] || '-' || words[2][3:4]
        WHEN regexp_full_match(parts[3], '[^_]*_\d\d_\d\d(_.*)?\.csv') THEN words[2] || '-' || words[3][1:2]
    END AS season
FROM (SELECT *, string_split(file_path, '/') AS parts, string_split(parts[3], '_') AS words FROM season_files)
"""

FILE_LISTING = f"""
SELECT file_path, is_input,
    if(is_input, competition, NULL) AS competition, if(is_input, division, NULL) AS division,
    if(is_input, season, NULL) AS season, if(is_input, {start_year("season")}, NULL) AS start_year,
    octet_length(file_bytes) AS size_bytes
FROM ({_PARSED_PATHS})
"""

DECODED_FILES = f"""
SELECT file_path, encoding, had_bom, length(file_text) AS char_count, file_text
FROM (
    SELECT file_path, if(utf8 IS NULL, 'latin-1', 'utf-8') AS encoding,
        coalesce(starts_with(utf8, chr(65279)), false) AS had_bom,
        CASE
            WHEN had_bom THEN utf8[2:]
            WHEN utf8 IS NOT NULL THEN utf8
            ELSE array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], '')
        END AS file_text
    FROM (SELECT *, try(decode(file_bytes)) AS utf8 FROM ({_PARSED_PATHS}) WHERE is_input)
)
"""

_PARSED_CSV_CTE = rf"""
WITH lines AS MATERIALIZED (
    SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY place) AS line_no,
        [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM (
        SELECT file_path, unnest(texts) AS line, generate_subscripts(texts, 1) AS place
        FROM (SELECT file_path, regexp_split_to_array(file_text, '\r?\n') AS texts FROM ({DECODED_FILES}))
    )
    WHERE {trim("line")} <> ''
),
headers AS (SELECT file_path, fields AS header FROM lines WHERE line_no = 1),
names AS (
    SELECT file_path, column_name, min(place) AS place
    FROM (SELECT file_path, unnest(header) AS column_name, generate_subscripts(header, 1) AS place FROM headers)
    WHERE {trim("column_name")} <> ''
    GROUP BY ALL
),
records AS MATERIALIZED (
    SELECT file_path, (row_number() OVER (PARTITION BY file_path ORDER BY line_no))::INT AS row_no, header,
        [if(list_contains(['', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null'], field), NULL, field)
            FOR field IN fields] AS cells
    FROM lines JOIN headers USING (file_path)
    WHERE line_no > 1 AND len(fields) <= len(header)
),
filled AS (
    SELECT file_path, row_no, column_name, cells[place] AS cell_text
    FROM records JOIN names USING (file_path)
    WHERE cell_text IS NOT NULL
)
"""

NON_NULL_CELLS = f"{_PARSED_CSV_CTE} SELECT * FROM filled"

INGEST_AUDIT = f"""{_PARSED_CSV_CTE}
SELECT file_path, header IS NULL AS is_empty, coalesce(len(header), 0)::INT AS header_fields,
    count(*) FILTER (line_no > 1 AND len(fields) <= len(header)) AS rows_kept,
    count(*) FILTER (line_no > 1 AND len(fields) < len(header)) AS rows_padded,
    count(*) FILTER (len(fields) > len(header)) AS rows_dropped,
    coalesce(array_to_string(
        [name FOR name IN ['Div', 'Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR', 'HR', 'HY', 'AR', 'AY']
            IF NOT list_contains(coalesce(header, []), name)], ','), '') AS missing_columns
FROM ({_PARSED_PATHS}) LEFT JOIN headers USING (file_path) LEFT JOIN lines USING (file_path)
WHERE is_input
GROUP BY file_path, header
"""

COLUMN_CATALOG = f"""{_PARSED_CSV_CTE}
SELECT column_name, (3 + row_number() OVER (ORDER BY place NULLS LAST, column_name))::INT AS column_no,
    coalesce(files, 0) AS files, coalesce(filled_rows, 0) AS filled_rows
FROM (VALUES ('Div', 1), ('Date', 2), ('Time', 3), ('HomeTeam', 4), ('AwayTeam', 5)) AS fixed(column_name, place)
FULL JOIN (SELECT column_name, count(*) AS files FROM names GROUP BY ALL) USING (column_name)
LEFT JOIN (SELECT column_name, count(*) AS filled_rows FROM filled GROUP BY ALL) USING (column_name)
WHERE column_name NOT IN ('Season', 'Division', 'Competition')
"""

EXPECTED_GOALS = f"""{_PARSED_CSV_CTE}
SELECT file_path, row_no, home_source, away_source,
    {parse_number("cells[list_position(header, home_source)]")} AS home_xg,
    {parse_number("cells[list_position(header, away_source)]")} AS away_xg
FROM (
    SELECT *,
        [name FOR name IN {list(XG_HEADERS["home"])} IF list_contains(header, name)][1] AS home_source,
        [name FOR name IN {list(XG_HEADERS["away"])} IF list_contains(header, name)][1] AS away_source
    FROM records
)
"""

RECORD_IDS = f"""{_PARSED_CSV_CTE}
SELECT file_path, row_no, row_number() OVER (ORDER BY file_path, row_no) - 1 AS match_id FROM records
"""

_HEADERS = {
    "div_code": "Div",
    "match_date": "Date",
    "match_time": "Time",
    "home_team": "HomeTeam",
    "away_team": "AwayTeam",
    **{
        name: name.upper()
        for name in (
            "fthg",
            "ftag",
            "ftr",
            "hthg",
            "htag",
            "htr",
            "hy",
            "ay",
            "hr",
            "ar",
        )
    },
    **{name: name.upper() for name in BOOKMAKER_COLUMNS},
}

UNIFIED_RECORDS = f"""{_PARSED_CSV_CTE}
SELECT file_path, row_no, season, division, competition,
    {comma_join(f"cells[list_position(header, '{header}')] AS {name}" for name, header in _HEADERS.items())},
    coalesce(filled_cells, 0)::INT AS filled_cells
FROM records JOIN (SELECT file_path, season, division, competition FROM ({_PARSED_PATHS})) USING (file_path)
LEFT JOIN (SELECT file_path, row_no, count(*) AS filled_cells FROM filled GROUP BY ALL) USING (file_path, row_no)
"""

STREAMED_RECORDS = f"SELECT * EXCLUDE (filled_cells) FROM ({UNIFIED_RECORDS})"
