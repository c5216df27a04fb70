"""Small input tables of edge-case rows. All names, amounts and corrupt values are synthetic."""

import math
import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.schema import (
    BRONZE_TYPES,
    CORRECTION_TYPES,
    MODEL_TYPES,
    ORDER_COLUMNS,
    ORDER_TYPES,
    SILVER_TYPES,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
TABLE_TYPES = {
    "order_lines": SILVER_TYPES,
    "bronze_lines": BRONZE_TYPES,
    "line_corrections": CORRECTION_TYPES,
    "stored_models": dict(
        list(MODEL_TYPES.items())[: list(MODEL_TYPES).index("start_level")]
    ),
    "csv_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "documents": {"doc_id": "bigint", "text": "string"},
    "issued_forecasts": {
        "series": "string",
        "family": "string",
        "issued_at": "timestamp",
        "ds": "date",
        "step": "int",
        "yhat": "double",
    },
}

EDGE_CASE_NAMES = [
    *(None, "", " ", "KITES", "Kites ", "Games, Dice/Cards", "Kits 1:24", "Poupées 🪁"),
    *("007", "100% a=b", 'O\'Neil \\ "x"', "__HIVE_DEFAULT_PARTITION__", "__", "null"),
    "Très long / " * 25,
]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    1.005,
    -2.675,
    0.0049,
    1234.56789,
]
CORRUPT_TEXT = {
    "int": [
        "",
        " ",
        " 7 ",
        "\t-3",
        "+12",
        "007",
        "3.0",
        "1,200",
        "１２",
        "1e2",
        "2147483648",
        "5L",
    ],
    "bigint": ["n/a", "9223372036854775807", "9223372036854775808", "+-3", "\x011"],
    "double": [
        "",
        ".5",
        "5.",
        "1E3",
        " 2.5e-1 ",
        "1e999",
        "NaN",
        "Infinity",
        "$4",
        "1d",
        "0x1p3",
    ],
    "date": [
        *(
            "",
            "02/04/2024 03:05",
            "2/30/2024 0:00",
            "2/29/2023 0:00",
            "3/10/2024 2:30",
            "45023",
        ),
        *(
            "2/4/2024 24:00",
            "2/4/2024 1:60",
            "2/4/24 0:00",
            " 2/4/2024 0:00",
            "2024-02-04",
        ),
    ],
}


def create_arrow_table(rows: list[dict], column_types: dict[str, str]) -> pa.Table:
    """Create an Arrow table, filling each row's missing columns with null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet files. Tables not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, column_types in TABLE_TYPES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), column_types),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic edge-case rows for each input table."""
    rng = random.Random(7)
    lines = [_generate_order_line(rng) for _ in range(700)]
    lines += [*lines[:20], *(line | {"status": "Resent"} for line in lines[20:40])]
    bronze_lines = [
        _generate_bronze_line(rng, _generate_order_line(rng)) for _ in range(300)
    ]
    texts = [None, "", " ", "a b  A a", "tab\tand\nbreak ", "é é"]
    return {
        "order_lines": lines,
        "bronze_lines": [*bronze_lines, *bronze_lines[:10]],
        "csv_lines": _to_csv_lines(bronze_lines),
        "line_corrections": _generate_corrections(rng, lines),
        "stored_models": [_generate_model(rng, model_id) for model_id in range(120)],
        "issued_forecasts": [_generate_forecast(rng) for _ in range(400)],
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    }


def _generate_product_code(rng: random.Random) -> str | None:
    return rng.choices(
        ["P1", "p1", "", "P4", f"R{rng.randrange(9)}", None], [9, 6, 5, 2, 1, 1]
    )[0]


def _generate_order_line(rng: random.Random) -> dict:
    quantity = rng.randint(-3, 40)
    price = rng.randrange(100, 9000) / 100
    order_date = date(
        rng.randint(2022, 2024), rng.randint(1, 12), rng.choice([1, 14, 15, 28])
    )
    is_edge_case = rng.random() < 0.15
    line = {
        "ordernumber": rng.choice([7, 7, *range(2**33, 2**33 + 60)]),
        "orderlinenumber": rng.randint(1, 9),
        "quantityordered": quantity,
        "priceeach": rng.choice([price] * 60 + EDGE_CASE_AMOUNTS),
        "sales": round(
            quantity * price + rng.choice([0, 0, 0.01, -0.01, 0.011, 0.005]), 3
        ),
        "orderdate": date(2024, 2, 29) if is_edge_case else order_date,
        "qtr_id": (order_date.month + 2) // 3,
        "month_id": order_date.month,
        "year_id": order_date.year,
        "productline": rng.choice(EDGE_CASE_NAMES) if is_edge_case else "Kites",
        "msrp": rng.choice([0, 30, 60]),
        "productcode": _generate_product_code(rng),
        "customername": rng.choice(EDGE_CASE_NAMES),
    }
    line["sales"] = rng.choice([line["sales"]] * 80 + EDGE_CASE_AMOUNTS + [90_000.0])
    for name in ("status", "dealsize", "territory", "country", "city"):
        line[name] = rng.choice([None, "", "NA", "na", "NA "])
    line = {name: value for name, value in line.items() if rng.random() > 0.02}
    ingestion_time = datetime(
        rng.randint(2023, 2024), rng.choice([1, 3, 6, 7, 9]), 1, tzinfo=UTC
    )
    return line | {
        "ingestion_time": ingestion_time,
        "source_file": f"load-{rng.randrange(3)}.csv",
    }


def _generate_bronze_line(rng: random.Random, line: dict) -> dict:
    raw = dict(line)
    for name, dtype in ORDER_TYPES.items():
        if dtype == "string" or line.get(name) is None:
            continue
        text = f"{line[name]:%m/%d/%Y} 0:00" if dtype == "date" else str(line[name])
        raw[name] = rng.choice(CORRUPT_TEXT[dtype]) if rng.random() < 0.12 else text
    return raw


def _to_csv_lines(bronze_lines: list[dict]) -> list[dict]:
    def format_field(text: str | None) -> str:
        needs_quotes = text is not None and (text == "" or "," in text or '"' in text)
        return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text or ""

    header = ",".join(ORDER_COLUMNS).upper()
    rows = [
        ",".join(format_field(raw.get(name)) for name in ORDER_COLUMNS)
        for raw in bronze_lines
    ]
    lines_by_file = {
        "plain.csv": [
            header,
            *rows[:100],
            header,
            "END OF EXPORT",
            "",
            rows[0] + ",",
            "#1,2",
        ],
        "_late start, 100%.csv": [
            "",
            "  ",
            header.lower(),
            *rows[100:200],
            "   ",
            ",,,",
        ],
        "depot/é.csv": ['"' + header.replace(",", '","') + '"', *rows[200:], *rows[:3]],
        "wrong header.csv": ["a,b", rows[5], "a,b", rows[6] + ',"x,y",z'],
        "tabs.csv": [header, "\t", rows[7], " \t", "\t", "\x1a"],
        "tab as header.csv": ["", "\t", header, "\t"],
        "only header.csv": [header + ","],
        "only blanks.csv": ["", " "],
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ][::-1]


def _generate_corrections(rng: random.Random, lines: list[dict]) -> list[dict]:
    changes = []
    for change_id in range(150):
        target = rng.choice(
            [*lines[:90], {"ordernumber": change_id, "orderlinenumber": 1}]
        )
        change = {
            "change_id": change_id,
            "changed_at": datetime(2025, 1, rng.randint(1, 3), tzinfo=UTC),
            "is_delete": rng.random() < 0.3,
            "ordernumber": target.get("ordernumber"),
            "orderlinenumber": target.get("orderlinenumber"),
        }
        changes.append(_generate_order_line(rng) | change)
    return [*changes, *changes[:10]]


def _generate_model(rng: random.Random, model_id: int) -> dict:
    def maybe_corrupt(value: float) -> float | None:
        return rng.choice([value] * 25 + [None, math.nan, math.inf])

    season = [
        maybe_corrupt(rng.uniform(-50, 50))
        for _ in range(rng.choice([12, 12, 12, 0, 5, 14]))
    ]
    last_months = [
        date(2023, 5, 1),
        date(2024, 1, 31),
        date(2024, 12, 15),
        date(2025, 6, 1),
        None,
    ]
    return {
        "model_id": model_id,
        "family": rng.choice(
            ["smoothing"] * 4 + ["trend_seasonality", "Smoothing", "", "a/b"]
        ),
        "series": rng.choice(
            ["P1", "p1", "", "P4", *(f"R{n}" for n in range(12)), "../x"]
        ),
        "trained_at": datetime(2024, rng.choice([9, 10, 11]), 1, tzinfo=UTC),
        "method": rng.choice(["seasonal", "trend", "too_short", None]),
        "last_ds": rng.choice(last_months),
        "season": rng.choice([season, season, None]),
        **{
            name: maybe_corrupt(rng.random() / 2) for name in ("alpha", "beta", "gamma")
        },
        **{
            name: maybe_corrupt(rng.uniform(-99, 999))
            for name in ("level", "trend", "sse")
        },
    }


def _generate_forecast(rng: random.Random) -> dict:
    return {
        "series": _generate_product_code(rng) or rng.choice(["", "never sold"]),
        "family": rng.choice(["smoothing", "trend_seasonality", "Smoothing"]),
        "issued_at": datetime(2024, rng.choice([1, 4]), 1, tzinfo=UTC),
        "ds": date(
            rng.choice([2024, 2024, 2025]),
            rng.choice([1, 2, 7, 12]),
            rng.choice([1, 20]),
        ),
        "step": rng.randint(1, 6),
        "yhat": rng.choice(
            [round(rng.uniform(-200, 9000), 2)] * 20 + EDGE_CASE_AMOUNTS
        ),
    }
