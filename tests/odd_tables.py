"""Small synthetic test tables containing ties, duplicates, nulls and invalid rows."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import clumps

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
REAL = pa.float64()
TIME = pa.timestamp("us")
VECTOR = pa.list_(pa.float64())

PRODUCTS = [*map(str, range(1, 70)), "", "09", "9 ", "9a", "9A", "é", "é", "￿", "😀"]
COUNTRIES = (
    ["Korvenia"] * 4
    + ["Upper_Veldria"] * 4
    + ["korvenia", "Korvenia ", "all", "", None]
)
# The second timestamp falls in New York's daylight saving time (DST) gap.
TIMES = [
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 1),
]

# Synthetic lines, deliberately malformed for testing.
EDGE_CASE_TRANSACTION_LINES = [
    "",
    "   ",
    "\t",
    ",,,,,,,",
    "Invoice,Product,Description,Quantity,Date,Price,Customer,Country",
    "1;9;MUG;1;2024-01-01 10:00:00;1.5;7;Korvenia",
    '1,9,"MUG, BLUE",1,2024-01-01 10:00:00,1.5,7,Korvenia',
    '1,9,MUG 9" \\ ,+001,2024-03-10 02:30:00,.5e1,-7,Korvenia',
    "1,9,MUG,2147483647,2023-02-30 10:00:00,NaN,9223372036854775807,Korvenia",
    "1,9,MUG,2147483648,2024-01-01 10:00:00,1.5,7,Korvenia",
    "1,9,MUG,1,2024-01-01 10:00:00,1.5,9223372036854775808,Korvenia",
    "1,9,MUG, 1,2024-01-01 10:00:00,1.5,x,Korvenia",
    "1,9,MUG,١,2024-01-01 10:00:00,1.5,7,Korvenia",
    "1,9,MUG,1 ,2024-01-01 10:00:00,1.5,7,Korvenia",
    "1,9,MUG,1,2024-1-1 10:00:00, 1.5,7,",
    "1,9,MUG,1,2024-01-01 24:00:00,1e999,7,Korvenia",
    "1,9,MUG,1,2024-01-01 23:59:60,1d,7,Korvenia",
    "1,9,MUG,1,2024-01-01T10:00:00,5.,7,Korvenia,",
]
EDGE_CASE_POINT_LINES = [
    *(
        "",
        "  ",
        ",,",
        " ,",
        "lat,lon",
        "1",
        "1,2,3",
        "1,,2",
        ",2",
        "1;2",
        "1°,2°",
        "1,2, ",
    ),
    *(
        "NaN,1",
        "Infinity,1",
        "1e999,1",
        "1,-1e999",
        "1d,2f",
        "0x1p1,2",
        "1,\t2",
        ".,1",
        "1e,2",
    ),
    *("1, 2,", ".5,+5.E1", "  14 , -41 ,,,", "-0,1e-999"),
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(11)
    tables = {
        "invoice_rows": _make_invoice_rows(rng),
        "invoice_text": _lines(
            rng, _make_transaction_lines(rng) + EDGE_CASE_TRANSACTION_LINES * 2
        ),
        "pickup_text": _lines(rng, _make_point_lines() + EDGE_CASE_POINT_LINES * 2),
        "pickup_points": _points(
            rng, clumps(1, 2600, spread=9, extent=300) / 256, timed=True
        ),
        "demand_points": _points(rng, clumps(2, 500, spread=9) * 5, weighted=True),
        "site_points": _points(rng, clumps(2, 700, spread=20) * 25, weighted=True),
        "signal_points": _points(rng, clumps(4, 600, 12, spread=0.5) / 4),
        "grouped_points": _make_grouped_points(rng),
        "center_layouts": _make_layouts(),
        **_make_request_tables(),
        **_make_warehouse_tables(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _table(records, **column_types) -> pa.Table:
    columns = zip(column_types.items(), zip(*records), strict=True)
    return pa.table(
        {name: pa.array(values, dtype) for (name, dtype), values in columns}
    )


def _random_timestamp(rng):
    return rng.choice(
        [None, *TIMES, *[TIMES[0] - timedelta(hours=rng.randrange(3000))] * 4]
    )


def _make_invoice_rows(rng) -> pa.Table:
    sales = [
        (
            rng.choice([None, *map(str, range(30))]),
            rng.choice([None, *PRODUCTS, *["9"] * 40]),
            rng.choice([None, "MUG", "mug", "", 'MUG, 9"']),
            rng.choice([None, 0, -1, -2, 1, 1, 2, 2**31 - 1]),
            _random_timestamp(rng),
            rng.choice([None, 0.0, math.nan]),
            rng.choice([None, *range(-20, 60), *[2**40] * 40]),
            rng.choice(COUNTRIES),
        )
        for _ in range(1500)
    ]
    load_delays = [timedelta(days) for days in (-30, 0, 1, 1, 7, 8, 100)]
    return _table(
        [
            (
                *sale,
                (sale[4].date() if sale[4] else date(2024, 1, 1))
                + rng.choice(load_delays),
            )
            for sale in sales + sales[:300]
        ],
        transaction_id=TEXT,
        product_id=TEXT,
        description=TEXT,
        quantity=INT,
        invoice_ts=TIME,
        unit_price=REAL,
        customer_id=LONG,
        country=TEXT,
        loaded_on=pa.date32(),
    )


def _make_transaction_lines(rng) -> list[str]:
    return [
        f"{n},{rng.choice(PRODUCTS)},MUG,{rng.choice([1, 2, 0, -1, ''])},2024-01-01 10:00:00,1.5,"
        f"{rng.choice(['', *range(9)])},{rng.choice(COUNTRIES) or ''}"
        for n in range(500)
    ]


def _make_point_lines() -> list[str]:
    return [f"{x},{y}" for x, y in clumps(1, 900, spread=9, extent=300) / 256]


def _lines(rng, texts: list[str]) -> pa.Table:
    rng.shuffle(texts)
    files = ["a.txt"] * 20 + ["B.txt", "a10.txt", "a9.txt", "ä.txt"]
    lines = [(rng.choice(files), 3 * n, text) for n, text in enumerate(texts)]
    lines += [("bad.txt", 0, "?"), ("same.txt", 0, "1,1"), ("same.txt", 1, "1,1.0")]
    rng.shuffle(lines)
    return _table(lines, file_name=TEXT, line_no=LONG, line=TEXT)


def _points(rng, vectors, timed=False, weighted=False) -> pa.Table:
    padding = [0.0] * (vectors.shape[1] - 1)
    edge_cases = [
        [first, *padding] for first in (None, math.nan, math.inf, -math.inf, 0.0, -0.0)
    ]
    features = [
        *vectors.tolist(),
        *edge_cases,
        None,
        [],
        padding,
        [1.0] * 40,
        [math.inf, *padding[1:], None],
    ]
    ids = [
        2**33 * rng.choice([-1, 1]) + n for n in rng.sample(range(9000), len(features))
    ]
    columns = {"point_id": pa.array(ids, LONG), "features": pa.array(features, VECTOR)}
    if timed:
        columns["logged_at"] = pa.array([_random_timestamp(rng) for _ in ids], TIME)
    if weighted:
        weights = [rng.choice([None, -1, 0, 1, 1, 1, 2, 40]) for _ in ids]
        columns["weight"] = pa.array(weights, LONG)
    return pa.table(columns)


def _make_grouped_points(rng) -> pa.Table:
    points = _points(rng, clumps(5, 500, 3, spread=1, extent=9), weighted=True)
    set_ids = [rng.choice([None, *range(60), *[0] * 30]) for _ in range(len(points))]
    return points.append_column("set_id", pa.array(set_ids, LONG))


def _make_layouts() -> pa.Table:
    vectors = (clumps(1, 90, spread=9, extent=300) / 256).tolist()
    layouts = {
        "current": [None, *vectors[:12], [900.0, 900.0]],
        "proposed": vectors[8:20],
        "dense": vectors,
        "single": vectors[:1],
        "Single": [[1.0], vectors[3]],
        "unusable": [[math.nan, 0.0]],
    }
    centers = [
        (name, 2 * n, vector)
        for name, layout in layouts.items()
        for n, vector in enumerate(layout)
    ]
    return _table(centers[::-1], layout_name=TEXT, center_rank=INT, features=VECTOR)


def _make_request_tables() -> dict[str, pa.Table]:
    popularity_params = [
        (h, country)
        for h in (None, -1, 0, 3, 3, 2**31 - 1)
        for country in COUNTRIES[7:] + ["ALL"]
    ]
    clustering_params = [
        (3, 5, 4),
        (3, 5, 4),
        (5, 3, 4),
        (1, 0, 1),
        (2, 9, 7),
        (0, 1, 1),
        (1, -1, 1),
    ]
    clustering_params += [(1, 1, 0), (1, None, 1)]
    return {
        "popularity_requests": _table(
            [(n, *params) for n, params in enumerate(popularity_params)],
            request_id=LONG,
            h=INT,
            country=TEXT,
        ),
        "clustering_requests": _table(
            [(n, *params) for n, params in enumerate(clustering_params)],
            request_id=LONG,
            k=INT,
            z=INT,
            num_shards=INT,
        ),
    }


def _make_warehouse_tables(rng) -> dict[str, pa.Table]:
    line_items = [
        (
            rng.randrange(70),
            rng.choice([None, *range(5, 25)]),
            rng.choice([None, math.nan, 0.5, 1.0, 7.0, math.inf]),
            rng.choice([None, "R", "r", "N"]),
        )
        for _ in range(900)
    ]
    orders = [(n, rng.choice([None, *range(25)])) for n in range(60)]
    customers = [(n, rng.choice([None, 0, 0, 1, 2, 9])) for n in range(20)]
    return {
        "lineitem": _table(
            line_items,
            l_orderkey=LONG,
            l_partkey=LONG,
            l_quantity=REAL,
            l_returnflag=TEXT,
        ),
        "orders": _table(orders, o_orderkey=LONG, o_custkey=LONG),
        "customer": _table(customers, c_custkey=LONG, c_nationkey=INT),
        "nation": _table(
            enumerate(["NORTH", "SOUTH", "WEST"]), n_nationkey=INT, n_name=TEXT
        ),
    }
