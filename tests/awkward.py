"""Edge-case test data: the smallest tables extended with synthetic, schema-valid rows."""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa

from railtidy import schema
from tests.support import read_rows, write_rows

_NUMBER_TEXTS = (
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "-3",
        "+4",
        "7.",
        ".5",
        "6,5",
        "1,234.5",
        "4e1",
        "1e999",
        "90",
    ),
    *(
        "1d",
        "0x1p3",
        "inf",
        "NaN",
        "\N{NO-BREAK SPACE}12\t",
        "1 2",
        "\N{ARABIC-INDIC DIGIT FIVE}",
    ),
)
_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -2.0,
    0.5,
    5.0,
    15.0,
    30.0,
    4000.0,
)
_DATE_TEXTS = (
    *(None, "2019-3", "3/2019", "2019/03", " 28/02/2020\t", "02/29/2020"),
    *("0001-01", "9999-12"),
)
_UNPARSEABLE_DATES = ("", "2021-13", "02/30/2020", "0000-01", "19-03", "2019/03/01")
_DATES = (
    None,
    datetime.date(1, 1, 1),
    datetime.date(2025, 12, 31),
    datetime.date(9999, 12, 31),
)
_SERVICES = (None, "", "NATIONAL", " national ", "Night")
_STATIONS = (
    *(
        None,
        "",
        " ",
        "-",
        "N4",
        "0",
        "A",
        "AB",
        "ba",
        "ABCDE",
        "ABCDF",
        "ABCFG",
        "ABFGH",
    ),
    *(
        "5t ulbin",
        "SAINT  ULBIN",
        "ST-ULBIN",
        'SAY "HI", NOW',
        "TWO\nLINES",
        "BACK\\SLASH",
    ),
    *("\N{LATIN CAPITAL LETTER E WITH ACUTE}VRY", "E\N{COMBINING ACUTE ACCENT}VRY"),
    *("\N{STEAM LOCOMOTIVE}HALT", "\N{FULLWIDTH LATIN CAPITAL LETTER Z}HALT"),
)


def _generate_raw_report(rng: random.Random, dates: tuple = _DATE_TEXTS) -> dict:
    return {
        "report_date": rng.choice(dates),
        "service": rng.choice(_SERVICES),
        **{column: rng.choice(_STATIONS[:12]) for column in schema.ROUTE_COLUMNS},
        **{column: rng.choice(_NUMBER_TEXTS) for column in schema.MEASURE_COLUMNS},
        rng.choice(schema.ROUTE_COLUMNS): rng.choice(_STATIONS),
        "arr_comments": rng.choice((None, "", 'a;"b"\r\nc')),
    }


def _generate_file_text(rng: random.Random) -> str:
    def format_field(text: str | None) -> str:
        unquoted = (
            not any(char in (text or "") for char in ';"\n') and rng.random() < 0.8
        )
        return (text or "") if unquoted else '"' + (text or "").replace('"', '""') + '"'

    lines = [";".join(schema.EXPORT_HEADERS.values())]
    for _ in range(40):
        report = _generate_raw_report(rng)
        fields = [format_field(report.get(column)) for column in schema.RAW_COLUMNS] + [
            "surplus"
        ]
        lines.append(";".join(fields[: rng.choice((0, 7, 26, 26, 27))]))
    return "".join(line + rng.choice(("\n", "\r\n")) for line in lines)


def _generate_table_rows(rng: random.Random) -> dict[str, list[dict]]:
    midnight = datetime.datetime(2024, 3, 31)
    raw_rows = [_generate_raw_report(rng) for _ in range(300)]
    feed_rows = [
        {
            "delivery_id": i,
            "received_at": midnight
            + datetime.timedelta(seconds=rng.choice((-1, 0, 9000))),
            **_generate_raw_report(rng, _DATE_TEXTS * 3 + _UNPARSEABLE_DATES),
        }
        for i in range(300)
    ]
    typed_rows = [
        {
            "report_id": i,
            "report_date": rng.choice(_DATES),
            "service": rng.choice(_SERVICES),
            **{
                column: rng.choice((None, "", "A", "a"))
                for column in schema.ROUTE_COLUMNS
            },
            **{column: rng.choice(_NUMBERS) for column in schema.MEASURE_COLUMNS},
        }
        for i in range(200)
    ]
    csv_text = _generate_file_text(rng)
    texts = [
        csv_text,
        "\N{BYTE ORDER MARK}" + _generate_file_text(rng).rstrip("\r\n"),
        "Date\n",
        "",
    ]
    station_columns = ("gare_origine", "gare_destination", "via_station")
    audit_entries = [
        {
            "run_id": run_id,
            "entry_no": i,
            "metric": rng.choice(("a", "A", "b", "c", "column_dropped")),
            "metric_value": rng.choice((None, "1", "1.0", "2,5", "nan")),
            "category": rng.choice(("x", "X", "")),
            "reason": "",
        }
        for run_id in range(2, 14)
        for i in range(5)
    ]
    return {
        "route_months_raw": [*raw_rows, *raw_rows[:50], {}, {}],
        "route_month_feed": [*feed_rows, *feed_rows[:50]],
        "route_months": [*typed_rows, {"report_id": -1}],
        "export_files": [
            {
                "file_id": i,
                "file_name": "a.csv",
                "delivered_at": midnight,
                "file_text": text,
            }
            for i, text in enumerate([*texts, csv_text], start=-1)
        ],
        "timetable_legs": [
            {
                "leg_id": i,
                **{column: rng.choice(_STATIONS) for column in station_columns},
            }
            for i in range(500)
        ],
        "audit_runs": [
            {
                "run_id": run_id,
                "dataset_name": rng.choice(("", "d")),
                "finished_at": midnight,
            }
            for run_id in range(12)
        ],
        "audit_entries": [*audit_entries, *audit_entries[:20]],
    }


def write_edge_case_tables(base_dir: str, out_dir: Path) -> str:
    for table, rows in _generate_table_rows(random.Random(7)).items():
        base = read_rows(base_dir, table)
        write_rows(
            out_dir,
            table,
            pa.concat_tables([base, pa.Table.from_pylist(rows, base.schema)]),
        )
    return str(out_dir)
