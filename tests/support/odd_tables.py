"""A small dataset with edge-case rows in every table.

All data is synthetic, including the corrupt files and malformed text.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from indicator_mart.model import ACTIVE_LINES, COMPLAINTS, REOPENED_SHARE
from indicator_mart.model import RESOLUTION_RATE as RATE
from indicator_mart.sources.tables import SCHEMAS
from tests.support.compare import make_arrow_table
from tests.support.plain import BASE_URL
from tests.support.workbooks import (
    COVERED_CELL,
    ID_HEADERS,
    SMALL_SHEET,
    build_archive,
    build_published_workbook,
    row,
    build_workbook,
)

SERVICES = {"MOVEL": 2**40, "FIXO": -7, "movel ": 3, "UNUSED": 70_000}
GROUPS = {
    "OLVUNA": 9,
    "ALVURA": 2**50,
    "Olvuna": 4,
    "OLVUNA ": -1,
    " ÓLVUNA": 5,
    "OLVUNNA": 6,
    'A, "B" `c`.d\'s ${x}\\': 7,
    "📡" * 100: 8,
    "period": 10,
    "NO FACTS": 11,
}
MONTHS = [date(year, month, 1) for year in (2017, 2018, 2019) for month in range(1, 13)]
PERIODS = {
    day: 500 - 7 * n
    for n, day in enumerate([*MONTHS, date(2018, 3, 15), date(2016, 12, 1)])
}
LARGEST = Decimal("99999999999999999.999")

EDGE_CASE_STRINGS = ["", " ", "a,b", '"', '""x""', "back\\", '\\"']
EDGE_CASE_STRINGS += ["two\nlines", "cr\rlf\r\n", "\n", "#x", "\ufeffx", "null"]
NUMERIC_STRINGS = [
    "1.0005",
    "-0.0005",
    "1e2",
    " 12.5 ",
    "+7",
    "007",
    ".5",
    "5.",
    "2.5E-3",
    str(LARGEST),
]
NON_NUMERIC_STRINGS = ["-", "85,5", " -1.234,5 ", "12.34,5", "Infinity", "0x1F", "１２"]
NON_NUMERIC_STRINGS += ["12d", "1\n", "\t1", "1e17", f"{LARGEST}5"]
LABELS = ["2018-03-15", "2020-02-29 23:59:59"]
LABELS += ["2018", "2018-13", "2018-02-30", "2018-01.1", "jan/18", "2018-1", " 2018-01"]
LABELS += ["MARÇO-2018", "dez 99", "jan/18.1", "janu/18", "fev/0000"]


def write_edge_case_tables(data_dir: Path) -> str:
    facts = _facts()
    return write_tables(
        data_dir,
        dim_service=[(service_id, name) for name, service_id in SERVICES.items()],
        dim_group=[(group_id, name) for name, group_id in GROUPS.items()],
        dim_period=[
            (period_id, day.year, day.month, day) for day, period_id in PERIODS.items()
        ],
        fact_indicator=facts,
        staged_facts=_staged_facts(facts),
        staged_groups=[
            (9, "OLVUNA"),
            (None, "X"),
            (None, None),
            (77, "olvuna"),
            (77, "olvuna"),
            (78, "ALVURA "),
        ],
        long_rows=_long_rows(),
        sheet_rows=_sheet_rows(),
        **_file_tables(),
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def _facts() -> list[tuple]:
    rng, rows = random.Random(1), []

    def add_fact(
        service: str,
        group: str,
        indicator: str,
        day: date,
        value,
        year: int | None = None,
    ) -> None:
        decimal_value = Decimal(f"{value:.3f}")
        rows.append(
            (
                SERVICES[service],
                GROUPS[group],
                PERIODS[day],
                indicator,
                decimal_value,
                year or day.year,
            )
        )

    for service in ("MOVEL", "FIXO"):
        for group in list(GROUPS)[:-1]:
            years = (
                (2017, 2018, 2019)
                if group == "OLVUNA"
                else rng.sample((2017, 2018, 2019), 2)
            )
            for day in (
                day for day in MONTHS if day.year in years and rng.random() < 0.93
            ):
                add_fact(
                    service,
                    group,
                    RATE,
                    day,
                    rng.choices([rng.uniform(60, 90), 75, 0, 810], [20, 4, 1, 1])[0],
                )
                add_fact(service, group, COMPLAINTS, day, rng.randint(-2, 40))
                add_fact(
                    service, group, ACTIVE_LINES, day, rng.choice([0, 900, 1000, 1500])
                )
                add_fact(
                    service,
                    group,
                    REOPENED_SHARE,
                    day,
                    0.1 if day.year == 2019 else rng.random(),
                )
    for n, day in enumerate(MONTHS[:12] + MONTHS[24:]):
        add_fact("movel ", "OLVUNA", RATE, day, 70 if 8 <= n < 16 else 80.1)
        add_fact("movel ", "ALVURA", RATE, day, 66.6)
        add_fact("movel ", "Olvuna", RATE.upper(), day, rng.uniform(-50, 50))
        add_fact("movel ", "Olvuna", RATE.replace("ú", "u\u0301"), day, 0)
        add_fact(
            "movel ",
            "OLVUNNA" if n < 12 else "period",
            "Huge",
            day,
            LARGEST - rng.randint(0, 9),
        )
    for _ in range(700):
        add_fact(
            "MOVEL",
            "OLVUNA",
            RATE,
            date(2018, 3, 15),
            rng.choice([71, 72]),
            rng.choice([2018, 2019]),
        )
    return [
        (fact_id, *fact)
        for fact_id, fact in zip(
            rng.sample(range(-50, 10**6), len(rows)), rows, strict=True
        )
    ]


def _staged_facts(facts: list[tuple]) -> list[tuple]:
    def make_fact(
        year,
        day=date(2018, 5, 1),
        fact_id=None,
        service=3,
        group=9,
        indicator=RATE,
        value=Decimal(50),
    ):
        return fact_id, service, group, PERIODS.get(day, 12345), indicator, value, year

    invalid_overrides = [
        {"group": None},
        {"group": 999},
        {"day": None},
        {"indicator": ""},
        {"indicator": "x" * 201},
    ]
    invalid_overrides += [{"indicator": None}, {"value": None}]
    return [
        *[
            make_fact(2018, fact_id=facts[0][0]),
            make_fact(2018),
            make_fact(2018),
            make_fact(2018, indicator="📡" * 200),
        ],
        *[
            make_fact(2016, date(2016, 12, 1), fact_id=5),
            make_fact(2016, group=11, fact_id=5, value=Decimal(0)),
        ],
        *[
            make_fact(None),
            make_fact(2018, service=None),
            make_fact(2018, service=404, fact_id=6),
        ],
        *[
            fact
            for year, override in enumerate(invalid_overrides, 2000)
            for fact in (make_fact(year), make_fact(year, **override))
        ],
    ]


def _long_rows() -> list[tuple]:
    on_time = datetime(2019, 3, 31, 23, 59, 59)
    late = datetime(2019, 4, 1)
    very_late = datetime(2021, 1, 1)

    def make_row(
        service,
        year=2018,
        group="OLVUNA",
        indicator=RATE,
        label="2018-01",
        text="80",
        delivered_at=on_time,
    ):
        return service, year, group, indicator, label, text, delivered_at

    declining_rates = [
        ("01", "100", on_time),
        ("02", "80", on_time),
        ("03", "10", on_time),
    ]
    declining_rates += [("03", "79", late), ("06", "0", late)]
    return [
        *[
            make_row("MOVEL", label=f"2018-{month}", text=text, delivered_at=timestamp)
            for month, text, timestamp in declining_rates
        ],
        *[
            make_row("MOVEL", label="2018-07", text=text, delivered_at=very_late)
            for text in ("7", "7.0", "9", None)
        ],
        *[make_row("MOVEL", group="ALVURA")] * 60,
        *[
            make_row("MOVEL", label="Notes", text="-"),
            make_row(
                "MOVEL", 2019, label="2018-02", text="80.000", delivered_at=very_late
            ),
        ],
        *[
            make_row("movel ", 2017, "ALVURA", label="2017-01", text="66.6"),
            make_row("movel ", 2017, "📡" * 100, " "),
        ],
        *[
            make_row("a/b=%c é", indicator=f"Number {n}", text=text)
            for n, text in enumerate(NUMERIC_STRINGS)
        ],
        *[make_row("007", group="NEW GROUP", label=label) for label in LABELS],
        *[
            make_row("FIXO", group="NEVER LOADED", text=text)
            for text in ["1", *NON_NUMERIC_STRINGS]
        ],
        *[make_row("FIXO", 2017, text, text, text=text) for text in EDGE_CASE_STRINGS],
        *[make_row("FIXO", 2019, text="85,5"), make_row("FIXO", 2019, text="1")],
        *[
            make_row("NAMES", group=None, indicator=None),
            make_row("NAMES", group="g" * 101, indicator="i" * 201),
        ],
        *[make_row(""), make_row("s" * 50), make_row("s" * 51), make_row("s" * 400)],
        *[make_row("UNDATED", label="jan/18"), make_row("BLANK", text=None)],
    ]


def _sheet_rows() -> list[tuple]:
    group, indicator = ID_HEADERS
    padded_headers = [
        "2018-01",
        f" {indicator}\t",
        None,
        f" {group}",
        "2018-01",
        "",
        "2018-01",
        f"{group} ",
        "Unnamed: 2",
        " ",
    ]
    return [
        (
            "A",
            2018,
            9,
            padded_headers,
            ["1", RATE, "x", " G ", "2", "NA", "0", "other", "y", "z", None, "beyond"],
        ),
        ("A", 2018, 10, padded_headers, ["n/a", "null", "", "NaN"]),
        ("A", 2018, 11, padded_headers, []),
        (
            "A",
            2018,
            12,
            [*ID_HEADERS, "2018-02 ", "2018-02 ", group],
            ["G", RATE, " ", "5", "again"],
        ),
        ("B", 2018, 9, [group, "Variável", "2018-01"], ["G", RATE, "1"]),
        ("C", 2018, 9, [], ["G", RATE, "1"]),
    ]


def _file_tables() -> dict[str, list[tuple]]:
    def make_sheet(year: int, *rows, preamble: int = 8) -> bytes:
        headers = [*ID_HEADERS, f"{year}-01", f"{year}-02-15", f"{year}-01", None, year]
        return build_published_workbook(headers, *rows, preamble=preamble)

    landed_files = {
        "MOVEL2015.ods": SMALL_SHEET,
        "MOVEL2016.ods": b"",
        "MOVEL2017.ods": SMALL_SHEET[:200],
        "MOVEL2018.ods": make_sheet(2018, ["OLVUNA", RATE, 1], preamble=7),
        "MOVEL2019.ods.tmp": SMALL_SHEET,
        "FIXO2015.ods": make_sheet(
            2015,
            row(["OLVUNA", RATE, 45, 30, 1, 'a, "b"\\', 75], 2),
            [" é ", "X", " 1e2 "],
        ),
        "FIXO2016.ods": make_sheet(2016, ["MERGED", RATE, 1], [COVERED_CELL, "X", 2]),
        "FIXO2017.ods": make_sheet(2017, ["NA", "N/A"]),
        "FIXO2018.ods": build_archive("<cut><off"),
        "TV é, 5%2015.ods": build_published_workbook(
            ["2015-03", *reversed(ID_HEADERS)], [20, RATE.upper(), "OLVUNA"]
        ),
        "TV é, 5%2016.ods": build_published_workbook(
            ["GRUPO", "VARIÁVEL", "2016-01"], ["OLVUNA", RATE, 1]
        ),
        "UNWANTED2015.ods": SMALL_SHEET,
        "UNWANTED2016.ods": make_sheet(
            2016,
            *[[f"G{n}", RATE, n] for n in range(250)],
            ["WIDEST", "X", *[None] * 9, "x"],
        ),
        "notes.ods": build_workbook([row(ID_HEADERS + ["x"], 12)], [["second sheet"]]),
    }
    portal_responses = {
        "MOVEL2015.ods": (200, SMALL_SHEET),
        "MOVEL2016.ods": (200, make_sheet(2016, ["OLVUNA", RATE, 1])),
        "MOVEL2019.ods": (
            304,
            make_sheet(2019, ["OLVUNA", RATE, 60, 66], ["REGIONAL", RATE, 10, 5]),
        ),
        "FIXO2015.ods": (
            200,
            make_sheet(
                2015, [" é ", "X", " 1e2 "], ["OLVUNA", RATE, 45, 31], [None, None, 3]
            ),
        ),
        "FIXO2016.ods": (200, None),
        "FIXO2017.ods": (500, SMALL_SHEET),
        "FIXO2019.ods": (200, None),
        "TV é, 5%2017.ods": (404, b"<html>not found</html>"),
        "TV é, 5%2018.ods": (None, None),
    }
    return {
        "wanted_services": [("MOVEL",), ("FIXO",), ("MOVEL",), ("TV é, 5%",)],
        "landed_files": [
            (name, datetime(2020, 1, 1), content)
            for name, content in landed_files.items()
        ],
        "portal_files": [
            (BASE_URL + name, *response) for name, response in portal_responses.items()
        ],
    }
