"""Generate small edge-case datasets. All data, including invalid records, is synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NAN, day

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
ARTS = ["007", "7", "7 ", "a", "A", "", "NULL", "[7]", 'q"1,2', "Арт/м", "～", "😀"]
CATEGORIES = [
    "Toys",
    "toys",
    "Toys ",
    "",
    "NULL",
    'Home, "big"',
    "Дом\n[сад]",
    "～",
    "😀",
]

_TEXT = pa.string()
_DAY = pa.date32()
_DOUBLE = pa.float64()
_LONG = pa.int64()
_ORDER_COLUMNS = {"art": _TEXT, "date": _DAY, "orders": _DOUBLE, "category": _TEXT}
_NOTES = [
    None,
    "",
    " ",
    "NULL",
    "[NULL]",
    "[]",
    "null",
    'it\'s "so"',
    "a\\b\r\nc",
    "я" * 40_000,
]

FILE_CONTENTS = [
    None,
    "",
    "﻿",
    "\r\n\n",
    "art,date,orders,category",
    "﻿\nart,date,orders,category\r\n007,2024-02-29,-1.50,\r\n\r\n007,2024-02-29,2,x\r\n",
    'category,"orders", unit  price,date,art,\n'
    + '"a,""b""\r\n\nc",1,,2024-01-01," 7 ",\n"","",,"","",',
    "art,date,orders,category\na,2024-01-01,1,x\na,2024-01-01,1,x\n"
    + ",2024-01-01,1,x\na,,1,lone\rreturn",
    "art,date,orders,category\na,2024-01-01,,"
    + '"'
    + 'long, ""text""\n' * 20_000
    + '"\n',
    "art,date,orders\na,2024-01-01,1\n",
    "art,date,orders,category,art\na,2024-01-01,1,x,b\n",
    "Art,date,orders,category\na,2024-01-01,1,x\n",
    "art,date,orders,category\na,2024-01-01,x,c\na,2023-02-29,1,c\na,2024-01-01,1\n",
    "art,date,orders,category\na,2024-01-01,1,c\n \n",
    "art,date,orders,category\na,2024-01-01,x,c\na,2023-02-29,1,c\n",
    "art,date,orders,category\na,2024-1-01,1,c\n",
    'art,date,orders,category\na,"2024-01-01\n",1,c\n',
    "art,date,orders,category\na,2024-01-01,1,c\na,2024-01-01,1e3,c\n",
    "art,date,orders,category\na,2024-01-01,NaN,c\n",
    "art,date,orders,category\na,2024-01-01, 1,c\n",
    "art,date,orders,category\na,2024-01-01,٣,c\n",
    "period,sales,category,date\n2024-01-01,5,Toys,not a day\n,,,\n",
]


def write(output_dir: Path, empty: bool = False) -> str:
    """Write every dataset to ``output_dir`` as Parquet. If ``empty``, write only the schemas."""
    rng = random.Random(1)
    datasets = {
        "order_lines": _generate_order_lines(rng),
        "order_feed": _generate_order_feed(rng),
        "category_history": _generate_category_history(rng),
        "sku_forecasts": _generate_forecasts(rng),
        "csv_files": _generate_csv_files(),
        "sku_plans": _generate_plans(rng),
        "plan_updates": _generate_plan_updates(rng),
        "plan_uploads": _generate_plan_uploads(rng),
        "category_catalog": _build_table(
            [("Toys", "Play"), ("", None)], category=_TEXT, division=_TEXT
        ),
        "holiday_dates": _build_table([(day(0),), (day(0),), (day(305),)], date=_DAY),
    }
    for name, table in datasets.items():
        row_indices = [] if empty else rng.sample(range(table.num_rows), table.num_rows)
        pq.write_table(
            table.take(pa.array(row_indices, _LONG)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _build_table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def _random_line(rng: random.Random, art: str | None, day_offset: int) -> tuple:
    orders = rng.choice(
        [None, NAN, -3.0, 0.0, 0.0, 40.0, 41.0, 300.0, *map(float, range(1, 12))]
    )
    date = None if rng.random() < 0.02 else day(day_offset)
    return art, date, orders, rng.choice([None, None, None, *CATEGORIES])


def _generate_order_lines(rng: random.Random) -> pa.Table:
    lines = [_random_line(rng, "hot", rng.randrange(300)) for _ in range(1500)]
    for art in [None, *ARTS]:
        start_offset = rng.randrange(200)
        lines += [
            _random_line(rng, art, rng.randrange(start_offset, 300)) for _ in range(200)
        ]
    lines += [("constant", day(offset), 2.0, None) for offset in range(300)]
    lines += [("pausing", day(n), float(not 20 < n < 140), "Toys") for n in range(260)]
    lines += [("never sold", day(offset), 0.0, "Toys") for offset in (3, 330)]
    lines += [("returned", day(5), 2.0, None), ("returned", day(5), -2.0, None)]
    lines += [
        ("one spike", day(299), 99.0, "new"),
        ("sells later", day(250), 0.0, "Toys"),
    ]
    lines.sort(
        key=lambda line: (line[1] or day(0))
        + datetime.timedelta(rng.choice([0, 0, 0, 9]))
    )
    names = [None, "", " 007 ", 'TV 32", "new"', "two\r\nlines\n", "Чай 😀", None]
    rows = [(3 * i - 50, *line, names[i % len(names)]) for i, line in enumerate(lines)]
    return _build_table(rows, line_id=_LONG, **_ORDER_COLUMNS, nazvanie=_TEXT)


def _generate_order_feed(rng: random.Random) -> pa.Table:
    arts = ["hot"] * 6 + [None, "only fed", *ARTS]
    lines = [
        _random_line(rng, rng.choice(arts), rng.randrange(280, 345)) for _ in range(500)
    ]
    lines += [("sells later", day(240), 1.0, None), ("one spike", day(300), 3.0, None)]
    rows = [(feed_id, *line) for feed_id, line in enumerate(lines)]
    return _build_table(rows + rng.choices(rows, k=60), feed_id=_LONG, **_ORDER_COLUMNS)


def _generate_category_history(rng: random.Random) -> pa.Table:
    rows = [(day(offset), 5.0, "flat") for offset in range(0, 400, 31)]
    rows += [(day(offset), 0.0, "all zero") for offset in range(10)]
    rows += [(day(offset), 4.0, "six days") for offset in range(6)]
    rows += [(None, 1.0, "undated"), (day(-70), 1.0, None)]
    for category in CATEGORIES:
        start_offset = rng.randrange(-40, 120)
        for offset in rng.choices(range(start_offset, start_offset + 260), k=400):
            base_sales = float(rng.randrange(20, 40) * (1 + offset % 7))
            rows.append(
                (
                    day(offset),
                    rng.choice([None, NAN, 0.0, -5.0, *[base_sales] * 40]),
                    category,
                )
            )
    return _build_table(rows, period=_DAY, sales=_DOUBLE, category=_TEXT)


def _generate_forecasts(rng: random.Random) -> pa.Table:
    rows = []
    for art, category in zip(ARTS, [*CATEGORIES, None, "unlisted", "six days"]):
        for offset in range(310, 310 + rng.choice([3, 70, 140, 480])):
            orders = (
                0.0 if rng.random() < 0.03 else rng.uniform(1, 2) * (1 + offset % 7)
            )
            rows.append(
                (day(offset), orders, art, None if rng.random() < 0.05 else category)
            )
    rows += [(day(offset), 0.0, "all zero", "Toys") for offset in range(310, 330)]
    rows += [(day(offset), 2.5, "hot", "Toys") for offset in range(310, 480)]
    return _build_table(rows, date=_DAY, orders=_DOUBLE, art=_TEXT, category=_TEXT)


def _generate_csv_files() -> pa.Table:
    kinds = ("orders", "history", "forecast", "other")
    files = [(kind, content) for kind in kinds for content in FILE_CONTENTS]
    rows = [(i - 3, *file) for i, file in enumerate(files + files[:8])]
    return _build_table(rows, file_id=_LONG, kind=_TEXT, content=_TEXT)


def _generate_plans(rng: random.Random) -> pa.Table:
    quantities = [None, 0, 3, 8]
    prices = [None, NAN, 9.5]
    rows = [
        (
            art,
            day(offset),
            *rng.choices(quantities, k=2),
            rng.choice(prices),
            rng.choice(_NOTES),
        )
        for art in ARTS
        for offset in range(5)
    ]
    return _build_table(
        rows, art=_TEXT, date=_DAY, orders=_LONG, stock=_LONG, price=_DOUBLE, note=_TEXT
    )


def _random_key(rng: random.Random) -> tuple:
    return rng.choice([None, "unknown", *ARTS]), rng.choice([None, *map(day, range(7))])


def _generate_plan_updates(rng: random.Random) -> pa.Table:
    valid_columns = [
        ["orders"],
        ["stock"],
        ["price", "orders"],
        ["stock", "price", "orders"],
    ]
    invalid_columns = [
        None,
        [],
        [None],
        ["note"],
        ["Orders"],
        ["orders", "orders"],
        ["stock", None],
    ]
    rows = []
    for update_id in range(400):
        values = rng.choice(
            [None, [], [update_id], [update_id, None], *[[update_id, -1, 0, None]] * 6]
        )
        rows.append(
            (
                update_id,
                *_random_key(rng),
                rng.choice(valid_columns * 5 + invalid_columns),
                values,
            )
        )
    array_columns = {"set_columns": pa.list_(_TEXT), "set_values": pa.list_(_LONG)}
    return _build_table(rows, update_id=_LONG, art=_TEXT, date=_DAY, **array_columns)


def _generate_plan_uploads(rng: random.Random) -> pa.Table:
    rows = []
    for upload_id in range(150):
        art, date = _random_key(rng)
        price = rng.choice([None, NAN, 2.5])
        orders = rng.choice([None, upload_id])
        rows.append((upload_id, date, rng.choice(_NOTES), art, price, orders))
    return _build_table(
        rows,
        upload_id=_LONG,
        date=_DAY,
        note=_TEXT,
        art=_TEXT,
        price=_DOUBLE,
        orders=_LONG,
    )
