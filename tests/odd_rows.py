"""Edge-case rows for every input table. All test data, including corrupted text, is synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import make_bar, day, make_csv_line_rows, weekly
from tidecast.sources.tables import SCHEMAS

_FIRST_ID = 9 * 10**17
_LOADED = date(2021, 6, 1)
_LATE = date(2024, 6, 1)
# This local time does not exist in New York because of the DST transition.
_DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30)


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(_FIRST_ID + i, *row) for i, row in enumerate(rows)]


def _make_daily_rows(series_id: str, values, stride: int = 1) -> list[tuple]:
    return [(series_id, day(i * stride), y) for i, y in enumerate(values)]


def _make_dated_csv_lines(header: str, row_template: str, n_rows: int) -> list[str]:
    return [header, *(row_template.format(d=day(i), n=i) for i in range(n_rows))]


DATE_TEXTS = [
    "2021-03-14 02:30:00",
    "2021-03-14T02:30:00",
    " 3/4/21 ",
    "3.4 2021",
    "29-02-2020",
    "1/1/99",
    "29/02/2021",
    "2021-02-30",
    "2021-01-01 24:00:00",
    "2021-01-01 10:00:60",
    "2021-1-1",
    "2021",
    "2021-01-01\n",
    "\t2021-01-01",
    "1/1/202",
    "0000-01-01",
    "٢٠٢١-01-01",
    "1500-02-28",
    "",
    None,
]
VALUE_TEXTS = [
    "5",
    "5.",
    ".5",
    " +5.25 ",
    "-1e3",
    "1e",
    "12est",
    "12 kg",
    "1,250.5%",
    "$3",
    "-",
    "NaN",
    "inf",
    "1e999",
    "5d",
    "0x10",
    "5\n",
    "\t5",
    "٥",
    ".",
    "",
    None,
]

CSV_FILES = {
    "data/odd/bom.csv": [
        '\ufeff"a,b",Close',
        "",
        "  ",
        "2021-01-01,1",
        "2021-01-03,x",
        "3/1/21,4",
    ],
    "data/odd/bom in row.csv": ['\ufeff"a,b",c', '\ufeff"1,2",3'],
    "data/odd/blank.csv": ["", "   "],
    "data/odd/header only.csv": ["user_id,item_id,rating"],
    "data/odd/ragged.csv": ["a,b", "1,2,3"],
    "data/odd/open quote.csv": ["a,b", '1,"2""'],
    "data/odd/quotes.csv": [
        "item_id,,text,text",
        '007,"a"b"c, "x",',
        '+7,""," say ""hi"", ok "',
        "8",
    ],
    "data/odd/ids.csv": [
        "Rating,ITEM_ID,user_id",
        "x,007,9223372036854775808",
        "4,+8,01",
        "5,9,",
    ],
    "data/odd/two levels.csv": [
        "Price,Close,,Volume",
        "Ticker,QZ,QZ",
        ",1,2,",
        "2021-01-01,,,4",
    ],
    "data/odd/seven dates.csv": _make_dated_csv_lines("date,value", "{d},{n}", 7),
    "data/odd/stamped ratings.csv": _make_dated_csv_lines(
        "user_id,item_id,rating,TIMESTAMP", "{n},1,5,{d}", 8
    ),
    "data/odd/by content.csv": _make_dated_csv_lines(
        "note,n,when", "x,,{d} 02:30:00", 90
    )
    + ["7,,never"],
    "data/odd/long.csv": _make_dated_csv_lines(
        "Day,adjclose,Adj Close", "{d},1,{n}", 600
    ),
    "data/odd/first.csv": ["a,b", "2021-01-01,3", "x,4"],
    "data/_hidden/+%20 é*.csv": ["a", "1"],
    "data/.csv": ["one"],
    "data/odd/upper.CSV": ["a", "1"],
    "database/other.csv": ["a", "1"],
}

EDGE_CASE_ROWS = {
    "observations": _add_row_ids(
        [
            ("undated", None, 1.0, _LOADED),
            ("", _DST_GAP_TIMESTAMP, nan, _LOADED),
            ("", _DST_GAP_TIMESTAMP, 2.0, _LATE),
            ("", _DST_GAP_TIMESTAMP + timedelta(days=40), inf, _LOADED),
            ("", _DST_GAP_TIMESTAMP - timedelta(days=3), None, _LATE),
            ("never known", datetime(2020, 1, 1), None, _LOADED),
            ("never known", datetime(2020, 3, 1), -inf, _LOADED),
            ("leap", datetime(2020, 2, 29, 23, 59, 59, 999999), -5.0, _LOADED),
            ("leap", datetime(2020, 3, 1), 7.0, _LOADED),
            ("leap", datetime(2021, 3, 1, 12), 0.0, _LATE),
            ("leap", datetime(2022, 3, 2), 3.0, _LOADED),
            ("LEAP", datetime(2010, 1, 1), 3.0, _LOADED),
            *[
                ("flood", _DST_GAP_TIMESTAMP, None if i % 3 else float(i), _LOADED)
                for i in range(300)
            ],
        ]
    ),
    "raw_readings": _add_row_ids(
        [
            *[("odd dates", text, "1") for text in DATE_TEXTS],
            *[("odd values", "2020-01-01", text) for text in VALUE_TEXTS],
            ("nothing valid", "soon", "1"),
        ]
    ),
    "price_bars": [
        make_bar(_FIRST_ID, "UNDATED", None, 1.0),
        *[make_bar(_FIRST_ID + 1, ' "A,\nB" ', day(1), 0.1 + 0.2)] * 2,
        make_bar(_FIRST_ID + 2, "", day(0), nan),
        make_bar(_FIRST_ID + 3, "", day(9), 1e-300),
        make_bar(_FIRST_ID + 4, "REVISED", day(0), 5.0),
        make_bar(_FIRST_ID + 5, "REVISED", day(40), 6.0),
        (*make_bar(_FIRST_ID + 6, "REVISED", day(0), inf)[:-1], _LATE),
        make_bar(_FIRST_ID + 7, "OLD", date(2014, 1, 3), 1.0),
        make_bar(_FIRST_ID + 8, "old", date(2014, 1, 3), 2.0, "local"),
        make_bar(_FIRST_ID + 9, "old.us", day(0), 3.0, "secondary"),
        make_bar(_FIRST_ID + 10, "z9.us", day(0), 4.0, "secondary"),
    ],
    "forecast_requests": _add_row_ids(
        [
            (None, day(0), day(9), 5, "boosted"),
            ("REVISED", day(9), day(0), None, "additive"),
            ("REVISED", day(0), day(40), 366, "additive"),
            ("REVISED", day(0), day(41), 3, None),
            ("REVISED", day(0), day(41), 3, "additive"),
            *[
                (ticker, day(0), day(99), 1, "boosted")
                for ticker in ("OLD", "Z9", "z9", "")
            ],
            (' "A,\nB" ', day(0), day(99), 1, "boosted"),
        ]
    ),
    "daily_series": [
        *_make_daily_rows("single", [1.0]),
        *_make_daily_rows("empty", [None] * 40),
        *_make_daily_rows("constant", [0.1] * 70),
        *_make_daily_rows("zeros", [0.0, 0.0, 2.0, -1e-9, 0.0, -3.0] * 9),
        *_make_daily_rows("sparse", weekly(80), stride=3),
        *_make_daily_rows(
            "holes",
            [nan if i in (0, 35, 1003) else y for i, y in enumerate(weekly(1125))],
        ),
    ],
    "stored_forecasts": [
        *[("zeros", "forest", day(1), day(i), 1.0 + i) for i in (0, 1, 2, 2, 3, 4)],
        *[("constant", "lonely", day(5), day(i), float(i)) for i in (6, 7, 8)],
        *[("sparse", "forest", day(4), day(i), 99.0) for i in (5, 6, 9)],
        ("holes", "boosted", day(0), day(1), nan),
        ("holes", "boosted", day(2000), day(2001), 100.0),
        ("holes", "additive", day(-5), day(35), 100.0),
        ("unknown", "additive", day(0), day(1), inf),
    ],
    "csv_lines": make_csv_line_rows(CSV_FILES),
    "yearly_lines": [
        (_FIRST_ID + upload_index, line_no, "odd uploads", text)
        for upload_index, lines in enumerate(
            [
                [
                    " ",
                    "2019,10",
                    "2020,20,",
                    "2021,x,-3",
                    "2022-01-01, 8kg ,2,9",
                    '"2023",1',
                    "24",
                ],
                [
                    "2019,.5",
                    "2020,,4",
                    "99999999999,1",
                    "2024,0,99999999999",
                    "2024,6,3",
                ],
            ]
        )
        for line_no, text in enumerate(lines, 1)
    ],
    "yearly_entries": _add_row_ids(
        [
            ("odd", 2019, -1000.0, None),
            ("odd", 2020, 234.5, 0),
            ("odd", 2020, nan, 1),
            ("odd", 2020, 9.0, -1),
            ("odd", None, 9.0, 1),
            ("odd", 2021, 234.499, 4),
            ("odd", 2022, 0.0, 1),
            ("odd", 2023, 20.0, 1),
            ("leap", 2023, 1.0, 1),
            ("far", 20210, 1.0, 1),
        ]
    ),
    "year_edits": _add_row_ids(
        [
            ("odd", "save", 2019, None, 1.0, None, 5.0, nan),
            ("odd", "save", 2019, 2020, inf, 2, None, None),
            ("odd", "save", 2020, 2030, 3.0, 2, nan, None),
            ("odd", "delete", 2022, None, None, None, None, None),
            ("odd", "SAVE", 2021, None, 7.0, None, None, None),
            ("odd", "save", None, 2021, 7.0, None, None, None),
            ("far", "clear", None, None, None, None, None, None),
            ("new", None, 2020, None, None, None, None, None),
        ]
    ),
    "ratings": _add_row_ids(
        [
            (None, -1, 5.0),
            (-1, None, 5.0),
            (-2, -1, nan),
            (-3, -1, -2.0),
            (-3, -2, 2.0),
            (-4, -1, 1.0),
            (-4, -2, 4.0),
            (-4, -2, 1.0),
            (-4, -3, None),
            *[(-user_id, -1, 5.0) for user_id in range(10, 40)],
        ]
    ),
    "item_texts": _add_row_ids(
        [
            (None, "no id", "alpha beta"),
            (-1, "old", "alpha"),
            (-1, None, "Alpha_BETA x 42 café"),
            (-2, "blank", None),
            (-3, "one letter", "a b c"),
            *[(-item_id, "copy", "alpha cafe") for item_id in range(10, 22)],
        ]
    ),
    "events": _add_row_ids(
        [
            (_DST_GAP_TIMESTAMP - timedelta(hours=3), -1, "view", nan, None),
            (_DST_GAP_TIMESTAMP, -1, "view", 2.0, None),
            (_DST_GAP_TIMESTAMP + timedelta(hours=3), -1, "view", None, None),
            (None, -2, "view", 1.0, None),
            (_DST_GAP_TIMESTAMP, None, "view", 1.0, None),
        ]
    ),
    "orders": _add_row_ids(
        [
            (1, "O", 5.0, datetime(1980, 1, 1), "ancient"),
            (1, "O", nan, datetime(1996, 1, 1), "unpriced"),
            (1, "O", 5.0, datetime(1996, 1, 1), None),
        ]
    ),
    "documents": _add_row_ids(
        [(None,), ("",), ("only these words",), ("ONLY these words",)]
    ),
}


def write_tables_with_edge_cases(sample_dir: Path, output_dir: Path) -> None:
    """Copy the sample tables to ``output_dir`` with the edge-case rows appended."""
    for table_name in SCHEMAS:
        table = pq.read_table(sample_dir / f"{table_name}.parquet")
        records = [
            dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS[table_name]
        ]
        edge_cases = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{table_name}.parquet"
        )
