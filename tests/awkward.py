"""Generate a directory of synthetic test data with as many dirty values as the table schemas allow."""

import csv
import datetime
import io
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import NOON, UNIFIED_TEXT_TYPES, make_update
from touchline.queries.inputs import get_table_path
from touchline.schema import (
    CARDS,
    FIXTURE_COLUMNS,
    GOALS,
    MATCH_TYPES,
    ODDS,
    SEASON_FILE_TYPES,
    SOURCE_HEADERS,
    UNIFIED_TYPES,
    UPDATE_TYPES,
    to_ddl,
)

_EXPORT_COLUMNS = (
    "season",
    "competition",
    "match_date",
    "home_team",
    "away_team",
    "fthg",
    "ftag",
    "ftr",
    *ODDS,
)
TABLE_TYPES = {
    "season_files": SEASON_FILE_TYPES,
    "unified_matches": UNIFIED_TEXT_TYPES,
    "match_results": MATCH_TYPES,
    "upcoming_fixtures": {name: MATCH_TYPES[name] for name in FIXTURE_COLUMNS},
    "result_updates": UPDATE_TYPES,
    "match_snapshots": {
        "match_id": "bigint",
        **dict.fromkeys(("folder", "dataset", "run_stamp"), "string"),
        "modified_at": "timestamp",
        **{name: MATCH_TYPES[name] for name in _EXPORT_COLUMNS},
    },
}

_TEAMS = [
    *["Orvessa", "Ash"] * 6,
    " ORVESSA\t",
    "a|b",
    "c",
    "a",
    "b|c",
    'Elm "B", North',
    "Alavés",
    "Ένωση",
    "",
    None,
]
_COMPETITIONS = [
    *["la_liga"] * 5,
    "La Liga",
    "superliga_griega",
    " Superliga_Griega ",
    "Unknown",
    "",
    None,
]
_SEASONS = [
    *["20-21"] * 5,
    " 20-21",
    "24-25",
    "24-25",
    "99-00",
    "00-01",
    "2019/2020",
    "x",
    None,
]
_DATES = [datetime.date(2021, 7, 1), datetime.date(2025, 2, 1)]
_DAY_OFFSETS = [0, 0, 0, 1, -1, 7, -7, 30, -400, -1826, -1827, -1825]
_RAW_VALUES_BY_TYPE = {
    "int": [*"0112230112", "2.0", " 1\t", "1e1", "+3", "-1"],
    "double": ["1.85", "2.5", "3.40", " 4 ", "0", "-0.25", ".5", "7."],
    "date": [
        "14/08/93",
        "1/2/2021",
        "01/01/68",
        "01/01/69",
        " 12/09/20 ",
        "2021-02-28",
        "29/02/20",
        "30/09/20",
    ],
    "string": [*"HDAHDAHDA", "h", " d\t"],
}
_MALFORMED_VALUES = [
    "",
    " ",
    "-",
    "NaN",
    "Infinity",
    "1,85",
    "7/2",
    "2.5",
    "1d",
    "1e999",
    "3000000000",
    "31/02/93",
    "12/31/99",
]


def _random_match(rng: random.Random, match_id: int) -> dict:
    date = rng.choice(_DATES) + datetime.timedelta(days=rng.choice(_DAY_OFFSETS))
    return {
        "match_id": match_id,
        "season": rng.choice(_SEASONS),
        "competition": rng.choice(_COMPETITIONS),
        "division": rng.choice(
            ["1", "01", "2.0", "two\r\nlines", '"', "#", "\\", None]
        ),
        "div_code": rng.choice(["SP1", "sp1", "E0", "all", " ", None]),
        "match_date": rng.choice([*[date] * 12, None]),
        **{name: rng.choice(_TEAMS) for name in ("home_team", "away_team")},
        **{name: rng.choice([0, 0, 1, 1, 2, 3, 7, None]) for name in (*GOALS, *CARDS)},
        "ftr": rng.choice([*"HHHDDAAHHHDDAA", "d", " H\t", "X", ""]),
        "htr": rng.choice([*"HDA", " D ", " ", "x", None]),
        **{
            name: rng.choice(
                [*[1.5, 2.1, 2.6, 3.25, 3.5] * 3, 1.0, 0.0, -2.0, 45.0, None, None]
            )
            for name in ODDS
        },
        **{
            name: rng.choice([0.1, 1.37, 2.2, None, None])
            for name in ("home_xg", "away_xg")
        },
    }


def _random_text_row(rng: random.Random, row_id: int) -> dict:
    def random_value(name: str, data_type: str) -> str | None:
        dirty_rate = (
            0.7
            if name.startswith(("vc", "ar", "hxg"))
            else 0.015 if name.startswith("ft") else 0.25
        )
        return (
            None
            if rng.random() < dirty_rate
            else rng.choice(
                _MALFORMED_VALUES
                if rng.random() < dirty_rate
                else _RAW_VALUES_BY_TYPE[data_type]
            )
        )

    keys = {
        name: value
        for name, value in _random_match(rng, row_id).items()
        if name in FIXTURE_COLUMNS[1:8]
    }
    del keys["match_date"]
    values = {
        name: random_value(name, data_type)
        for name, data_type in UNIFIED_TYPES.items()
        if name != "row_id"
    }
    return {
        **values,
        **keys,
        "division": rng.choice(["1", "1", "2", None]),
        "row_id": row_id,
    }


def _random_csv_bytes(rng: random.Random) -> bytes:
    columns = [
        name
        for name in list(UNIFIED_TYPES)[4:]
        if name.startswith("ft") or rng.random() < 0.9
    ]
    header = [(name, SOURCE_HEADERS[name]) for name in columns]
    edge_case_headers = [
        ("hxg", "HXg"),
        ("axg", "xg_away"),
        ("hy", "HY"),
        ("hy", ""),
        ("hy", " "),
        ("season", "Season"),
    ]
    header += rng.sample(
        [
            *edge_case_headers,
            ("hy", "fthg"),
            ("hy", "a.b `c`"),
            ("hy", "row_no"),
            ("hy", "prob_d"),
        ],
        4,
    )
    rng.shuffle(header)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(source_name for _, source_name in header)
    for _ in range(rng.randrange(25)):
        row = _random_text_row(rng, 0)
        fields = [
            rng.choice(["", "NA", "#N/A"]) if row[name] is None else row[name]
            for name, _ in header
        ]
        writer.writerow(
            rng.choice(
                [
                    *[fields] * 40,
                    fields[:-2],
                    [*fields, ""],
                    [],
                    [""] * len(fields),
                    [" \t"],
                ]
            )
        )
    return buffer.getvalue().encode(
        rng.choice(["utf-8", "utf-8-sig", "latin-1"]), errors="replace"
    )


def _random_season_files(rng: random.Random) -> list[dict]:
    folders = ["la liga/1", "superliga_griega/01", "Ένωση/top tier"]
    names = [
        "A_20_21.csv",
        "A_2021.csv",
        "A_00_01_copy.csv",
        "A_2019_2020.csv",
        "A.csv",
    ]
    contents = {
        f"{folder}/{name}": _random_csv_bytes(rng)
        for folder in folders
        for name in names
    }
    ignored_paths = [
        "a/A_2021.csv",
        "a/b/c/A_2021.csv",
        "a/b/.A_2021.csv",
        ".a/b/A_2021.csv",
        "a/b/A.CSV",
        "a/b/notes.txt",
    ]
    contents |= {path: _random_csv_bytes(rng) for path in ignored_paths}
    contents |= {
        "a/b/A_9900.csv": b"",
        "a/b/B_9900.csv": b"\r\n \n",
        "a/b/C_9900.csv": b"Div,Only",
    }
    return [
        {"file_path": path, "modified_at": NOON, "file_bytes": content}
        for path, content in contents.items()
    ]


def _random_updates(rng: random.Random) -> list[dict]:
    versions = [_random_match(rng, rng.randrange(400, 560)) for _ in range(250)]
    updates = [
        make_update(n, row["match_id"], rng.randrange(3), row, rng.random() < 0.2)
        for n, row in enumerate(versions)
    ]
    return rng.choices(updates, k=400)


def _random_exports(rng: random.Random) -> list[dict]:
    rows = [_random_match(rng, match_id) for match_id in range(12)]
    runs = [
        *[
            ("intermediate", "all", stamp, hour)
            for stamp, hour in (("1", 5), ("2", 3), ("0", 5))
        ],
        *[
            ("intermediate", "a/b=c", None, 2),
            ("intermediate", "a/b=c", "9", 1),
            ("intermediate", "", "1", 0),
        ],
        *[
            ("processed", "all", None, 9),
            ("processed", "orphan", None, 9),
            ("elsewhere", "stray", "1", 9),
        ],
    ]
    return [
        {
            **row,
            "folder": folder,
            "dataset": dataset,
            "run_stamp": stamp,
            "modified_at": NOON.replace(hour=hour),
        }
        for folder, dataset, stamp, hour in runs
        for row in rng.choices(rows, k=15)
    ]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Return random edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "season_files": _random_season_files(rng),
        "unified_matches": [_random_text_row(rng, row_id) for row_id in range(600)],
        "match_results": [
            _random_match(rng, match_id)
            for match_id in rng.sample(range(-20, 480), 500)
        ],
        "upcoming_fixtures": [
            _random_match(rng, match_id) for match_id in range(480, 600)
        ],
        "result_updates": _random_updates(rng),
        "match_snapshots": _random_exports(rng),
    }


def write_data_folder(data_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, types in TABLE_TYPES.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(types)))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)
