"""Generate small test tables full of edge-case values.

All data here is synthetic, including the deliberately corrupted text. Values are sampled from
short lists to produce ties, duplicates and key skew.
"""

import random
from collections.abc import Callable, Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.plans.sales.records import SALE_FIELDS

NAN, INF = float("nan"), float("inf")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

NAMES = [
    *("Ash", "ash", "Ash ", " Ash", "Birch", "NA", "null", "#1", "", " ", None),
    *(
        "Elm, Old",
        'The "Yard"',
        '"',
        "back\\slash",
        'end\\"',
        "tab\t",
        "Étoile",
        "ﬀ",
        "😀",
    ),
    *("two\nlines", "three\r\nlines\r"),
]
PRICES = [
    *(
        "0",
        "-1",
        "+7",
        "007",
        " 12 ",
        "\t12",
        "12\n",
        "12.0",
        "12.5",
        "1e3",
        "1,000",
        "POA",
        "١٢",
    ),
    *(str(INT_MIN), str(INT_MAX), str(INT_MAX + 1), "9" * 19, "-", " ", "", None),
]
SALE_DATES = [
    *(
        "2020-02-29",
        "2021-02-29 00:00",
        "2020-1-5",
        "2020-01-05T10:00",
        "2020-01-05 24:30",
    ),
    *(
        "2020-01-05 23:59",
        "2020-01-05 10:00:00",
        " 2020-01-05",
        "2020-01-05\n",
        "05/01/2020 00:00",
    ),
    *(
        "0999-12-31 00:00",
        "0000-01-01",
        "1582-10-10",
        "2021-03-28 01:30",
        "2020",
        "",
        None,
    ),
]
TYPES = [*"DDFFSSTTO", "t", "s", "o", "Z", "Flat", "O ", "FTOSD", "A", "", None]
MATCH_DATES = [
    "31/02/2020",
    "1/2/2020",
    "01/02/20",
    "01/02/2020 ",
    "2020-02-01",
    "TBC",
    "",
    None,
]
STATED_TOTALS = [
    *(
        "1.23457e+06",
        "1E3",
        "1.5e1",
        "1.25e1",
        "100e-2",
        "1e-30",
        "0e99",
        "1e19",
        "12.",
        ".5e1",
    ),
    *(" 40 ", "-3", "+4.0", "4.5", "1d", "0x10", "NaN", "Infinity", "n/a", "", None),
]
ESTIMATES = [
    *(
        "81 (79-83)",
        " 81.97",
        "100.31",
        "79·42",
        "7.5.1",
        "80.",
        ".125",
        "9999",
        "81  x",
        "-1.5",
    ),
    *("1e2", "70.0", "90.0", ".", "n/a", "", None),
]
TEXTS = [
    "It's the cat's whiskers, isn't it? 'Quoted' rock'n'roll a''b",
    "THE The the ÉTÉ été Straße x² ٣٤ snake_case co-op 3.14 don’t",
    "again again again\nagain",
    "日本語のテキスト 😀 é",
    "",
    None,
]

Rows = Iterator[dict]


def write_tables(
    template_dir: str, output_dir: Path, *, empty: bool = False, seed: int = 7
) -> str:
    """Write every test table to ``output_dir``, using its schema from ``template_dir``."""
    for name, generate_rows in _ROW_GENERATORS.items():
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        rows = [] if empty else list(generate_rows(random.Random(seed), schema.names))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _choose_value_or_edge_case(rng: random.Random, value, edge_cases: list):
    return value if rng.random() < 0.7 else rng.choice(edge_cases)


def _generate_sale(rng: random.Random, sale_id: int) -> dict:
    day = date(2018, 1, 1) + timedelta(rng.randrange(1500))
    return {
        **{name: rng.choice(NAMES) for name in SALE_FIELDS},
        "transaction_id": f"{{{sale_id}}}",
        "price": _choose_value_or_edge_case(
            rng, str(rng.randrange(1, 40) * 5000), PRICES
        ),
        "transaction_date": _choose_value_or_edge_case(rng, f"{day} 00:00", SALE_DATES),
        "property_type": rng.choice(TYPES),
        "is_new_build": _choose_value_or_edge_case(
            rng, rng.choice("NY"), ["y", "", None]
        ),
        "town": rng.choice(["Ash", rng.choice(NAMES)]),
        "record_status": _choose_value_or_edge_case(
            rng, rng.choice("AACD"), ["A", "a", "X", "", None]
        ),
    }


def _generate_sales(rng: random.Random, names: list[str]) -> Rows:
    for sale_id in range(700):
        yield from [_generate_sale(rng, sale_id)] * (
            300 if sale_id == 5 else rng.choice([1, 1, 1, 2])
        )


def _generate_sale_lines(rng: random.Random, names: list[str]) -> Rows:
    def format_csv_field(text: str | None) -> str:
        needs_quotes = (
            any(char in (text or "") for char in '",\r\n') or rng.random() < 0.8
        )
        return (
            '"' + (text or "").replace('"', '""') + '"' if needs_quotes else text or ""
        )

    line = None
    for line_id in range(900):
        sale = _generate_sale(
            rng, rng.choice([5, rng.randrange(600, 800), rng.randrange(900)])
        )
        sale["transaction_id"] = _choose_value_or_edge_case(
            rng, sale["transaction_id"], ["", "{1}", " {1}"]
        )
        valid_line = ",".join(format_csv_field(sale[name]) for name in SALE_FIELDS)
        malformed_lines = [
            None,
            "",
            valid_line + ",",
            valid_line[:-2],
            valid_line + "\n",
            '"a"b' + valid_line,
            'a"b,' + valid_line,
        ]
        line = _choose_value_or_edge_case(
            rng,
            valid_line,
            [*malformed_lines, line, line, "," * 15, ",".join(SALE_FIELDS), " "],
        )
        yield {
            "line_id": line_id,
            "file_month": date(2023, 12 if line == "" else rng.choice([4, 5, 8]), 1),
            "received_at": datetime(2024, 1, 1),
            "raw_line": line,
        }


def _matches(rng: random.Random, names: list[str]) -> Rows:
    for _ in range(400):
        match = {
            **{
                name: _choose_value_or_edge_case(
                    rng, rng.randrange(4), [None, 0, 1, -1, INT_MAX]
                )
                for name in names
            },
            **{
                name: rng.choice(NAMES)
                for name in ("home_team", "away_team", "referee")
            },
            **{
                f"{period}_time_result": rng.choice([*"HDAh", None])
                for period in ("full", "half")
            },
            "league_id": rng.choice([1, 1, 2]),
            "season": _choose_value_or_edge_case(rng, "2020/21", ["2020/21 ", ""]),
            "match_date": _choose_value_or_edge_case(
                rng, f"{rng.randrange(10, 20)}/02/2020", MATCH_DATES
            ),
            "kick_off": rng.choice(["12:45", None]),
            "home_red_cards": None,
        }
        yield from [match] * rng.choice([1, 1, 2])


def _generate_case_reports(rng: random.Random, names: list[str]) -> Rows:
    anchor_dates = [
        date(2020, 3, 1),
        date(2020, 3, 20),
        date(2021, 1, 2),
        date(2021, 2, 1),
    ]
    days = {
        day + timedelta(n)
        for day in [*anchor_dates, date(2021, 3, 2)]
        for n in range(-8, 9)
    }
    edge_case_counts = [
        None,
        0,
        -5,
        -90_000,
        10_000,
        40_000,
        60_000,
        60_001,
        70_000,
        2**40,
    ]
    for area in ["H1", "h1", "H2", "H3 ", ""]:
        for day in rng.sample(sorted(days), 65):
            report = {
                "area_code": area,
                "country": _choose_value_or_edge_case(
                    rng, rng.choice(["Aldmark", "Dunwyn"]), NAMES
                ),
                "report_date": day,
                "new_cases": _choose_value_or_edge_case(
                    rng, rng.randrange(50_000), edge_case_counts
                ),
                "new_tests": rng.choice([None, 0, 10]),
                "cum_tests": rng.choice(
                    [str(day.toordinal() * 10), rng.choice(STATED_TOTALS)]
                ),
                "ventilated_beds": rng.choice([None, 3, INT_MAX]),
                "published_at": datetime(day.year, day.month, day.day, 23, 59, 59, 500)
                + timedelta(rng.choice([1, 7, 8])),
            }
            yield from [report] * rng.choice([1, 1, 3])


def _generate_survey_sheets(rng: random.Random, names: list[str]) -> Rows:
    edge_case_rates = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        0.02,
        0.04,
        0.01005,
        -0.00125,
        -1e-9,
        1.5,
        123456.0,
    ]
    for study_id in (1, 2):
        for week in (2, 0, 1):
            for day in rng.sample(range(10), 7):
                row = {
                    **{
                        name: _choose_value_or_edge_case(
                            rng, rng.randrange(5000) / 1e5, edge_case_rates
                        )
                        for name in names
                    },
                    "study_id": study_id,
                    "released_on": date(2021, 1, 8) + timedelta(weeks=week),
                    "survey_date": date(2020, 12, 27) + timedelta(day),
                    "capital__central": 0.01 if week else None,
                }
                yield from [row] * rng.choice([1, 2])


def _generate_districts(rng: random.Random, names: list[str]) -> Rows:
    for district_id in range(200):
        yield {
            **{
                name: _choose_value_or_edge_case(
                    rng, f"80.{rng.randrange(4)}7 (1-2)", ESTIMATES
                )
                for name in names
            },
            "district_id": district_id,
            "world_region": rng.choice(NAMES),
            "country": rng.choice(
                [*NAMES, f"Isle {district_id}", f"Isle {district_id}"]
            ),
        }


def _generate_district_indexes(rng: random.Random, names: list[str]) -> Rows:
    for district_id in range(50, 250):
        yield {
            **{
                name: _choose_value_or_edge_case(
                    rng, rng.randrange(3) / 10, [None, NAN, INF]
                )
                for name in names
            },
            "district_id": district_id,
            "country_code": rng.choice(["XAA", "xaa", "XBB", "XCC", "NA", "", None]),
            "y1990": None,
        }


def _generate_continents(rng: random.Random, names: list[str]) -> Rows:
    for _ in range(20):
        yield {
            "continent_name": rng.choice(["Boreth", "Cindra", "NA"]),
            "continent_code": "NA",
            "country_name": "Elm, Old",
            "two_letter_code": rng.choice(["1", "1.5", "1e5"]),
            "country_code": rng.choice(["XAA", "XBB", "XZZ", "NA", None]),
        }


def _generate_area_code(rng: random.Random) -> str:
    return _choose_value_or_edge_case(
        rng, f"H{rng.randrange(330)}", ["H1", "h1", "UNKNOWN", ""]
    )


def _generate_areas(rng: random.Random, names: list[str]) -> Rows:
    area_keys = [
        (year, n)
        for year in (2018, 2019, 2020)
        for n in range(300)
        if rng.random() < 0.85
    ]
    for object_id, (year, area_id) in enumerate([*area_keys, *area_keys[::40]]):
        centre = rng.choice([0, 0, 500_000])
        yield {
            "object_id": object_id,
            "edition_year": year,
            "area_code": f"H{area_id}",
            "area_name": _choose_value_or_edge_case(rng, "Ash", NAMES),
            "parent_code": _choose_value_or_edge_case(
                rng, f"H{area_id - 1}", [None, f"H{area_id}", f"H{area_id + 3}", "H1"]
            ),
            "easting": _choose_value_or_edge_case(
                rng, centre + rng.randrange(-12, 12), [None, INT_MIN, INT_MAX, 0, 7]
            ),
            "northing": _choose_value_or_edge_case(
                rng, centre + rng.randrange(-12, 12), [None, INT_MIN, 0, 1, 2]
            ),
            "longitude": _choose_value_or_edge_case(
                rng, rng.uniform(-4, 1), [None, NAN, INF, -3.0, 0.5, 1e-5]
            ),
            "latitude": _choose_value_or_edge_case(
                rng, rng.uniform(50, 55), [None, NAN, -INF, 51.0, 54.0]
            ),
            "shape_area": rng.choice([None, 1e21, 0.1 + 0.2]),
            "shape_length": rng.choice([None, NAN, 5.0]),
        }


def _generate_returns(rng: random.Random, names: list[str]) -> Rows:
    years = ["2018/19", "1954", "1955", "1963 (p)", "1969", "n/a", " 1960", "196", ""]
    topics = [
        "prescriptions",
        "admissions",
        "measles",
        "polio",
        "rubella",
        "smallpox",
        "Polio",
    ]
    for _ in range(900):
        row = {
            "org_code": _generate_area_code(rng),
            "year_text": rng.choice(years),
            "topic": rng.choice(["prescriptions", rng.choice(topics)]),
            "item_count": _choose_value_or_edge_case(
                rng, rng.randrange(100), [None, 0, -4, 2**48]
            ),
            "population": _choose_value_or_edge_case(
                rng, rng.randrange(1, 9000), [None, 0, -1]
            ),
        }
        yield from [row] * rng.choice([1, 1, 1, 2])


def _generate_points(rng: random.Random, names: list[str]) -> Rows:
    def generate_noisy_points(count: int, sample_x: Callable[[], float]) -> list[tuple]:
        return [(sample_x(), rng.gauss(5, 2)) for _ in range(count)]

    datasets = {
        "cloud": generate_noisy_points(1100, lambda: round(rng.gauss(50, 10), 1)),
        "piled": generate_noisy_points(
            300, lambda: rng.choice([1.0, 1.0, 1.0, 1.0, rng.uniform(0, 9)])
        ),
        "remote": [*generate_noisy_points(40, rng.random), (25.0, 1.0)],
        "shifted": generate_noisy_points(30, lambda: 1e5 + rng.randrange(100)),
        None: [
            *generate_noisy_points(12, rng.random),
            (NAN, 1.0),
            (1.0, INF),
            (None, 1.0),
            (-INF, None),
        ],
        "parabola": [(float(x), float(x * x)) for x in range(1, 21)],
        "line": [(x / 10, 3e6 * x + 0.1) for x in range(9)],
        "level": [(x / 10, 0.1) for x in range(7)],
        "upright": [(0.1, float(y)) for y in range(7)],
        "": [(1.0, 2.0)],
        "pair": [(1.0, 2.0), (2.0, 2.5)],
        "three": [(1.0, 2.0), (2.0, 6.0), (3.0, 4.0)],
        "unusable": [(NAN, NAN)],
    }
    points = [(name, x, y) for name, pairs in datasets.items() for x, y in pairs]
    rng.shuffle(points)
    for point_id, point in enumerate(points):
        yield dict(zip(names, (point_id, *point, rng.choice(NAMES))))


def _generate_biopsies(rng: random.Random, names: list[str]) -> Rows:
    for biopsy_id in range(900):
        is_malignant = rng.random() < 0.35
        features = {
            name: rng.gauss(is_malignant, 1.5) * 10 ** (len(name) % 5) for name in names
        }
        yield {
            **{
                name: _choose_value_or_edge_case(rng, value, [None, NAN, INF, value])
                for name, value in features.items()
            },
            "biopsy_id": biopsy_id,
            "cohort": _choose_value_or_edge_case(
                rng, "main", ["holdout", "holdout", "main", "Main"]
            ),
            "diagnosis": rng.choice(["BM"[is_malignant]] * 30 + ["m", "?", None]),
            "area_se": None,
            "area_mean": 0.1,
        }


def _generate_documents(rng: random.Random, names: list[str]) -> Rows:
    for doc_id in range(40):
        yield {
            "doc_id": doc_id,
            "text": rng.choice(TEXTS),
            "lang": rng.choice(["en", "EN", None]),
        }


def _generate_customers(rng: random.Random, names: list[str]) -> Rows:
    for key in range(-20, 60):
        yield {
            "c_custkey": key,
            "c_acctbal": _choose_value_or_edge_case(
                rng, rng.randint(-3, 9), [None, NAN, INF]
            ),
        }


def _generate_orders(rng: random.Random, names: list[str]) -> Rows:
    order_dates = [
        datetime(1999, 3, 31, 23, 30),
        datetime(1999, 4, 1),
        datetime(2009, 12, 1),
        None,
    ]
    for key in range(120):
        customer_key = rng.choice(
            [7, 999, None, rng.randrange(-20, 60), rng.randrange(-20, 60)]
        )
        yield {
            "o_orderkey": key,
            "o_custkey": customer_key,
            "o_orderdate": rng.choice(order_dates),
        }


_ROW_GENERATORS = {
    "price_paid": _generate_sales,
    "price_paid_lines": _generate_sale_lines,
    "match_results": _matches,
    "daily_cases": _generate_case_reports,
    "infection_survey": _generate_survey_sheets,
    "lifespan_estimates": _generate_districts,
    "development_index": _generate_district_indexes,
    "continent_map": _generate_continents,
    "health_areas": _generate_areas,
    "area_returns": _generate_returns,
    "paired_points": _generate_points,
    "biopsies": _generate_biopsies,
    "documents": _generate_documents,
    "customer": _generate_customers,
    "orders": _generate_orders,
}
