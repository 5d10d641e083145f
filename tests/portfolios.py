"""Builders for small test portfolios. All names and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from afterdeal.domain import DEAL_ATTRIBUTES, MEASURES

MONTHS = [date(year, month, 1) for year in range(2012, 2022) for month in range(1, 13)][
    10:-5
]

_TEXT = pa.string()
_INT = pa.int32()
_ID = pa.int64()
_NUMBER = pa.float64()
_DATE = pa.date32()
_LINE_COLUMNS = {"practice": _TEXT, "workbook": _TEXT}
_COLUMNS = {
    "deals": {
        "deal_id": _ID,
        "register_book": _TEXT,
        "row_pos": _INT,
        "deal_name": _TEXT,
    }
    | {"deal_date": _DATE}
    | dict.fromkeys(DEAL_ATTRIBUTES, _NUMBER),
    "name_map": {"practice": _TEXT, "deal_id": _ID},
    "revenue_wide": _LINE_COLUMNS | {"reported_date": _DATE},
    "gross_profit_wide": _LINE_COLUMNS,
    "ebitda_wide": _LINE_COLUMNS,
    "sheets": {
        "workbook": _TEXT,
        "sheet_pos": _INT,
        "sheet": _TEXT,
        "sheet_state": _TEXT,
    },
    "cells": {"workbook": _TEXT, "sheet": _TEXT, "row_idx": _INT, "col_idx": _INT}
    | {"num_value": _NUMBER, "text_value": _TEXT, "date_value": _DATE},
    "sheet_map": {"workbook": _TEXT, "sheet": _TEXT, "deal_id": _ID},
    "ledger_feed": {
        "posting_id": _ID,
        "posted_at": pa.timestamp("us"),
        "practice": _TEXT,
    }
    | {"period_date": _DATE, "measure": _TEXT, "amount": _NUMBER},
    "source_files": {"file_path": _TEXT, "file_bytes": pa.binary()},
}

# Names that exercise edge cases in CSV handling, sorting and matching.
EDGE_CASE_NAMES = [
    "",
    " ",
    " Elm, Ash & Co ",
    'The "Best" Smile',
    "two\nlines",
    "two\r\nlines\r",
    "back\\slash\\",
    "#1 Dental",
    "NULL",
    "\N{LATIN CAPITAL LETTER O WITH DIAERESIS}lberg\N{NO-BREAK SPACE}Praxis",
    "\N{TOOTH} Care",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A} Care",
]
_TEXT_FIGURES = [
    "n/a",
    "1,234",
    "(560)",
    " 12.5 ",
    "-.5e3",
    "7.",
    "1e999",
    "NaN",
    "",
    "5d",
    "3\n",
]


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write rows (dicts, or tuples in column order) as one Parquet file of an input table."""
    columns = _COLUMNS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    month_columns = sorted(
        {name for record in records for name in record if name.startswith("m_")}
    )
    schema = pa.schema(columns | dict.fromkeys(month_columns, _NUMBER))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_portfolio(data_dir: Path, **tables) -> str:
    """Write every input table, empty unless its rows are given, and return the directory path."""
    for table_name in _COLUMNS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def make_deal(deal_id, deal_date, price=1000.0, row_pos=None, **attributes) -> dict:
    return {
        "deal_id": deal_id,
        "register_book": "register",
        "row_pos": deal_id if row_pos is None else row_pos,
        "deal_date": deal_date,
        "total_consideration": price,
        **attributes,
    }


def make_ledger_line(
    practice, first_month: date, amounts, workbook="book", **extra_columns
) -> dict:
    months = MONTHS[MONTHS.index(first_month) :]
    monthly_amounts = {
        f"m_{month:%Y_%m}": amount for month, amount in zip(months, amounts)
    }
    return {
        "practice": practice,
        "workbook": workbook,
        **monthly_amounts,
        **extra_columns,
    }


def make_workbook_tables(workbook: str, years_by_sheet: dict) -> dict:
    """Build sheets and cells for 12 overview sheets plus yearly (revenue, actual, expected) rows."""
    sheet_names = [f"Overview {i}" for i in range(12)] + list(years_by_sheet)
    return {
        "sheets": [
            (workbook, position, name, "visible")
            for position, name in enumerate(sheet_names)
        ],
        "cells": [
            (workbook, sheet, 8 + year, 2 + column, amount)
            for sheet, years in years_by_sheet.items()
            for year, amounts in enumerate(years)
            for column, amount in enumerate(amounts)
        ],
    }


def make_edge_case_tables(seed: int, n_deals: int = 70) -> dict[str, list]:
    """Build a portfolio with nulls, duplicates, ties, zeros, boundary dates and edge-case names."""
    rng = random.Random(seed)
    deal_ids = [0, -7, 2**62, *range(1, n_deals - 2)]
    deal_dates = [
        date(2016, 2, 29),
        date(2017, 2, 28),
        date(2017, 3, 1),
        date(2015, 1, 31),
    ]
    deal_dates += [
        date(2013, 1, 1) + timedelta(rng.randrange(2200))
        for _ in deal_ids[len(deal_dates) :]
    ]
    practices = EDGE_CASE_NAMES + [f"Practice {i}" for i in range(n_deals)]
    deal_id_by_practice = dict(
        zip(practices, deal_ids + rng.choices(deal_ids[:20], k=len(EDGE_CASE_NAMES)))
    )

    name_map = [
        (_maybe_null(rng, name, 0.03), _maybe_null(rng, i, 0.03))
        for name, i in deal_id_by_practice.items()
    ]
    name_map += rng.sample(name_map, 6) + [
        (rng.choice(practices), i) for i in [*deal_ids[-8:], 999]
    ]
    unmatched_names = [
        "practice  7 ",
        "Practice 1x",
        "Pracctice 12",
        "Practice",
        "Nowhere",
        None,
    ]
    return {
        "deals": _make_edge_case_deals(rng, deal_ids, deal_dates),
        "name_map": name_map,
        **{
            f"{name}_wide": _make_edge_case_lines(
                rng, practices + unmatched_names, name
            )
            for name in MEASURES
        },
        **_make_edge_case_workbooks(rng, deal_id_by_practice),
        "ledger_feed": _make_edge_case_feed(rng, practices[:24] + ["Nowhere"]),
    }


def _maybe_null(rng: random.Random, value, null_probability: float):
    return None if rng.random() < null_probability else value


def _random_amount(rng: random.Random, base_amount: float) -> float:
    """Return an amount near ``base_amount``, occasionally zeroed, negated or multiplied by 10.

    Amounts are multiples of 0.25 so that floating-point sums are exact in any order.
    """
    factor = rng.choices([1, 0, -1, 10], [60, 1, 1, 1])[0]
    return round(base_amount * rng.uniform(0.8, 1.2) * factor * 4) / 4


def _make_edge_case_deals(
    rng: random.Random, deal_ids: list, deal_dates: list
) -> list[dict]:
    def make_random_deal(deal_id, deal_date) -> dict:
        attributes = {
            name: _maybe_null(rng, float(rng.randrange(9)), 0.03)
            for name in DEAL_ATTRIBUTES[1:]
        }
        price = rng.choices([rng.randrange(500, 9000), 0, -100, None], [30, 1, 1, 1])[0]
        return make_deal(
            deal_id, _maybe_null(rng, deal_date, 0.04), price, 0, **attributes
        )

    deals = [
        make_random_deal(deal_id, deal_date)
        for deal_id, deal_date in zip(deal_ids, deal_dates)
    ]
    deals += [
        make_random_deal(deal_id, rng.choice(deal_dates))
        for deal_id in [*rng.sample(deal_ids, 6), None, None]
    ]
    deals += rng.sample(deals, 4) + [{**deals[5], "deal_id": 500 + i} for i in range(9)]
    rng.shuffle(deals)
    return [
        {**row, "register_book": EDGE_CASE_NAMES[-1 - i % 3], "row_pos": i // 3}
        for i, row in enumerate(deals)
    ]


def _make_edge_case_lines(
    rng: random.Random, practices: list, measure: str
) -> list[dict]:
    lines = []
    for practice in rng.sample(practices, len(practices) - 4):
        start, base_amount = rng.randrange(40), rng.uniform(300, 900) / (
            1 + 2 * MEASURES.index(measure)
        )
        n_months = rng.choices([len(MONTHS) - start, 50, 7, 0], [12, 2, 1, 1])[0]
        amounts = [
            _maybe_null(rng, _random_amount(rng, base_amount), 0.01)
            for _ in range(n_months)
        ]
        extra_columns = {
            "reported_date": _maybe_null(rng, rng.choice(MONTHS[:70]), 0.1)
        }
        full_line = make_ledger_line(
            practice,
            MONTHS[start],
            amounts,
            rng.choice(["big", "big", "small"]),
            **extra_columns,
        )
        overlapping_lines = [
            make_ledger_line(
                practice, MONTHS[start], amounts[:20], "big", **extra_columns
            ),
            make_ledger_line(
                practice, MONTHS[start + 18], amounts[18:], "other", **extra_columns
            ),
        ]
        lines += rng.choices(
            [[full_line], [full_line, full_line], overlapping_lines], [12, 1, 1]
        )[0]
    return lines


def _make_edge_case_workbooks(
    rng: random.Random, deal_id_by_practice: dict
) -> dict[str, list]:
    overview_counts = {
        EDGE_CASE_NAMES[-1]: 12,
        EDGE_CASE_NAMES[-2]: 13,
        "eleven, sadly.xlsx": 11,
    }
    sheets = [
        (
            workbook,
            position // 2,
            f"Overview {position}",
            "hidden" if position == 3 else "visible",
        )
        for workbook, n_overviews in overview_counts.items()
        for position in range(n_overviews + 1)
    ]
    cells, sheet_map, grid = (
        [(workbook, "Overview 0", 8, 2, 1.0) for workbook in overview_counts],
        [],
        {},
    )
    for position, (sheet, deal_id) in enumerate(deal_id_by_practice.items()):
        workbook = rng.choice(list(overview_counts))
        state = rng.choices(
            ["visible", "hidden", "veryHidden", "Visible"], [50, 1, 1, 1]
        )[0]
        sheets.append((workbook, 20 + position // 2 * 3, sheet, state))
        if rng.random() > 0.12:
            grid = _make_edge_case_grid(rng)
        cells += [
            (workbook, sheet, *coordinates, *values)
            for coordinates, values in grid.items()
        ]
        mapping_variants = [
            [deal_id],
            [deal_id] * 2,
            [deal_id, 3],
            [None],
            [None, deal_id],
            [],
        ]
        sheet_map += [
            (workbook, sheet, i)
            for i in rng.choices(mapping_variants, [50, 3, 1, 1, 1, 2])[0]
        ]
    sheet_map += [
        (workbook, name, 1)
        for workbook in overview_counts
        for name in ("Overview 0", "Gone", None)
    ]
    return {"sheets": sheets, "cells": cells, "sheet_map": sheet_map}


def _make_edge_case_grid(rng: random.Random) -> dict:
    first_row = rng.choices([8, 10, 5], [20, 1, 1])[0]
    grid = {
        (4, 5): rng.choice([(_random_amount(rng, 5000),)] * 5 + [(None, "tbc"), (0.0,)])
    }
    for column in range(1, 5):
        grid[first_row - 1, column] = rng.choice(
            [(None, "EBITDA"), (None, "Unnamed: 2"), (None, ""), (1.0,)]
        )
    for year in range(rng.choices([5, 2, 0], [30, 1, 1])[0]):
        grid[first_row + year, 1] = grid[first_row + year + 20, 1] = (
            None,
            f"Year {year + 1}",
        )
        for column, base_amount in enumerate([7000, 1400, 1500], start=2):
            edge_case_cells = [
                (),
                (None, rng.choice(_TEXT_FIGURES)),
                (None, None, date(2015, 5, 5)),
            ]
            grid[first_row + year, column] = rng.choices(
                [(_random_amount(rng, base_amount),), *edge_case_cells], [90, 1, 3, 1]
            )[0]
    return grid


def _make_edge_case_feed(rng: random.Random, practices: list) -> list[tuple]:
    ledger_keys = [
        (name, month, measure)
        for name in practices
        for month in MONTHS[50:76]
        for measure in MEASURES
    ]
    ledger_keys += rng.sample(ledger_keys, 300) + [ledger_keys[0]] * 1000
    feed = []
    for posting_id, (practice, month, measure) in enumerate(
        rng.sample(ledger_keys, len(ledger_keys)), -5
    ):
        posted_at = datetime(month.year, month.month, 20) + timedelta(
            hours=12 * rng.randrange(150)
        )
        feed.append(
            (
                posting_id,
                posted_at,
                _maybe_null(rng, practice, 0.003),
                _maybe_null(rng, month + timedelta(rng.randrange(28)), 0.003),
                rng.choices([measure, None, "Revenue", "ebitda "], [600, 1, 1, 1])[0],
                _maybe_null(rng, float(rng.choice([100, 100, 120])), 0.02),
            )
        )
    return feed + rng.sample(feed, 100) + [feed[7]] * 300
