"""Edge-case input tables: nulls, NaN, boundary values, ties, duplicates and one hot key.

All data is synthetic, including the deliberately corrupted dates, codes and CSV lines.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

CARRIERS = ["WN", "WN", "NK", "F9", "G4"]
EDGE_CASE_CARRIERS = [None, "", "wn", " WN", "ZZ", "ALL"]
AIRPORTS = ["AAA", "AAA", "BBB", "CCC", "ÄÖÜ"]
EDGE_CASE_AIRPORTS = [
    None,
    "",
    "aaa",
    " AAA",
    "NOC",
    "INF",
    "XXX",
    "A-B",
    "\U0001f6eb12",
    "￮12",
    "POL",
]
EDGE_CASE_DATES = [
    None,
    "",
    "unknown",
    "2021-02-30",
    "20221301",
    "2021-1-5",
    " 2021-01-05",
    "2021-01-05\n",
    "2021-0105",
]
EDGE_CASE_DELAYS = [
    None,
    nan,
    inf,
    -inf,
    -361.0,
    -360.0,
    1440.0,
    1441.0,
    179.0,
    179.5,
    180.0,
    -0.0,
    0.0,
    600.0,
    -27.0,
]
EDGE_CASE_MILES = [None, nan, -1.0, 0.0, 932.0, 932.1, 2174.0, 2175.0]
EDGE_CASE_TIMES = [None, 0, 559, 600, 2359, 2400, 2575, -1]
EDGE_CASE_SCORES = [
    None,
    nan,
    inf,
    -0.1,
    1.1,
    0.0,
    -0.0,
    1.0,
    0.5,
    0.125,
    0.1,
    0.3,
    0.7,
    1e-12,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "\\N",
    " padded ",
    'He said "hi", twice',
    "two\nlines",
    "back\\slash\\",
    "#1 Évo",
    '"',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    flights = _flights(rng)
    return {
        "flights": flights,
        "flight_updates": _generate_updates(rng, flights),
        "flight_lines": _lines(rng),
        "airports": _generate_airports(rng),
        "carriers": [
            {"airline_code": code, "dot_code": 1, "airline_name": f"Air {code}"}
            for code in ("WN", "ZZ")
        ],
        "flight_scores": _generate_scores(rng),
        "fare_quotes": _generate_quotes(rng),
        "trip_scenarios": _generate_scenarios(rng),
    }


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, edge_case_rate: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def _assign_random_ids(rng: Random, rows: list[dict], id_column: str) -> list[dict]:
    """Assign unique ids that are sparse, unordered and sometimes negative."""
    ids = rng.sample(range(-len(rows), 5 * len(rows)), len(rows))
    return [{**row, id_column: row_id} for row, row_id in zip(rows, ids, strict=True)]


def _generate_date_string(rng: Random, start_year: int, n_days: int) -> str | None:
    day = date(start_year, 1, 1) + timedelta(rng.randrange(n_days))
    return _maybe_edge_case(
        rng, day.strftime(rng.choice(["%Y-%m-%d", "%Y%m%d"])), EDGE_CASE_DATES
    )


def _generate_outcome(rng: Random) -> dict:
    causes = ("carrier", "weather", "nas", "security", "late_aircraft")
    return {
        "arr_delay": _maybe_edge_case(
            rng, float(rng.randrange(-70, 240)), EDGE_CASE_DELAYS, 0.2
        ),
        "cancelled": _maybe_edge_case(rng, 0.0, [None, nan, 1.0, 2.0]),
        "distance": _maybe_edge_case(
            rng, float(rng.randrange(100, 3000, 50)), EDGE_CASE_MILES
        ),
        "taxi_out": _maybe_edge_case(rng, 1e6 + rng.randrange(30), [None, nan, inf]),
        "diverted": _maybe_edge_case(rng, 0.1, [None]),
        "origin_city": rng.choice(EDGE_CASE_TEXTS),
        **{
            f"delay_due_{cause}": rng.choice([None, nan, 0.0, -5.0, 30.0, 90.0])
            for cause in causes
        },
    }


def _generate_flight_record(rng: Random) -> dict:
    return {
        "fl_date": _generate_date_string(
            rng, rng.choice([2016, 2018, 2019, 2020, 2023]), 110
        ),
        "airline_code": _maybe_edge_case(rng, rng.choice(CARRIERS), EDGE_CASE_CARRIERS),
        "fl_number": _maybe_edge_case(rng, rng.randrange(3), [None]),
        "origin": _maybe_edge_case(rng, rng.choice(AIRPORTS), EDGE_CASE_AIRPORTS),
        "dest": _maybe_edge_case(rng, rng.choice(AIRPORTS), EDGE_CASE_AIRPORTS),
        "crs_dep_time": _maybe_edge_case(
            rng, rng.randrange(24) * 100 + 15, EDGE_CASE_TIMES
        ),
        "aircraft_type": _maybe_edge_case(
            rng, rng.choice(["Small", "Large"]), [None, "", "small", "Évo", "it's"]
        ),
        "aircraft_registration_date": _generate_date_string(
            rng, rng.choice([1999, 2010, 2028]), 700
        ),
        **_generate_outcome(rng),
    }


def _flights(rng: Random) -> list[dict]:
    records = [_generate_flight_record(rng) for _ in range(1500)]
    duplicates = [{**rng.choice(records), **_generate_outcome(rng)} for _ in range(300)]
    hot_key_flight = {
        **records[0],
        "airline_code": "WN",
        "origin": "AAA",
        "dest": "BBB",
        "fl_date": None,
    }
    return _assign_random_ids(
        rng,
        records
        + duplicates
        + [{**hot_key_flight, **_generate_outcome(rng)} for _ in range(900)],
        "record_id",
    )


def _generate_updates(rng: Random, flights: list[dict]) -> list[dict]:
    target_flights = rng.sample(flights, 150) + [
        _generate_flight_record(rng) for _ in range(50)
    ]
    updates = [
        {
            **rng.choice(target_flights),
            **_generate_outcome(rng),
            "received_at": datetime(2024, rng.randrange(1, 4), 1),
        }
        for _ in range(400)
    ]
    updates = _assign_random_ids(rng, updates, "update_id")
    updates_with_duplicates = updates + rng.choices(updates, k=50) + updates[:1] * 200
    return rng.sample(updates_with_duplicates, len(updates_with_duplicates))


def _lines(rng: Random) -> list[dict]:
    header = "FL_DATE,AIRLINE_CODE,ORIGIN,ORIGIN_CITY,DEST,ARR_DELAY,DISTANCE"
    numbers = [
        "12",
        " -1.5e2 ",
        "+.5",
        "7.",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1e",
        "",
        '"8"',
        '"1,000"',
        "\t3",
        "٣",
    ]
    cities = [
        '"Avel, ZQ"',
        '"The ""Big"" One"',
        '""',
        " spaced ",
        "Ünïcode",
        '"' + 'long, ""very"" ' * 2000 + '"',
    ]
    body = [
        f"2024-01-02,WN,AAA,{rng.choice(cities)},BBB,{number},{number}"
        for number in numbers
    ]
    body += [
        "",
        header,
        body[0],
        "2024-01-02,NK",
        ",F9,,,,,",
        '1,WN,AAA,"cut off',
        "1,WN,A,B,C,1,2,",
        "1,wn,A,B,C,1,2",
    ]
    files = {
        "plain.csv": [header, *body],
        "same size.CSV": [header, *body],
        "über/100% a+b=c.csv": [
            '"DISTANCE",DEST,"AIRLINE_CODE",ORIGIN,"ARR_DELAY","a,b"',
            "9,BBB,G4,AAA,200,x",
            "1",
        ],
        "_hidden.csv": [header, body[1]],
        "123": [header, body[1]],
        "notes.txt": [header, *body, *body],
        "header_only.csv": [header],
        "blank_header.csv": ["", header, body[0]],
        "misspelled.csv": [
            "airline_code,ORIGIN, DEST,ARR_DELAY,DISTANCE",
            "WN,AAA,BBB,1,2",
        ],
    }
    rows = [
        {"file_name": name, "line_text": text}
        for name, lines in files.items()
        for text in lines
    ]
    rows_with_ids = [
        {**row, "line_id": 1000 * position} for position, row in enumerate(rows)
    ]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _generate_airports(rng: Random) -> list[dict]:
    codes = [
        *AIRPORTS,
        "aaa",
        "\U0001f6eb12",
        None,
        "\\N",
        "",
        "AB",
        "ABCD",
        " A ",
        'A"B',
        "A,B",
    ] * 2
    locations = [(code, rng.uniform(-40, 40), rng.uniform(-30, 30)) for code in codes]
    locations += [
        ("NOC", None, 3.0),
        ("NAN", nan, nan),
        ("INF", inf, 0.0),
        ("POL", 90.0, 180.0),
    ]
    locations += [(f"T{number:02d}", 0.0, 0.0) for number in range(40)]
    airports = [
        {
            "iata": code,
            "latitude": latitude,
            "longitude": longitude,
            **{
                name: rng.choice(EDGE_CASE_TEXTS)
                for name in ("name", "city", "country", "source")
            },
        }
        for code, latitude, longitude in locations
    ]
    return _assign_random_ids(rng, airports, "airport_id")


def _generate_score(rng: Random, model: str, p_delay: float) -> dict:
    delay = 200.0 if rng.random() < p_delay / 2 else 20.0
    return {
        "flight_id": _maybe_edge_case(rng, rng.randrange(150), [0], 0.33),
        "model": model,
        "split": _maybe_edge_case(
            rng, rng.choice(["val", "test"]), ["train", "TEST"], 0.02
        ),
        "flight_date": _maybe_edge_case(
            rng, date(2024, 12, 20) + timedelta(rng.randrange(50)), [None]
        ),
        "airline_code": _maybe_edge_case(rng, rng.choice(CARRIERS), EDGE_CASE_CARRIERS),
        "route": _maybe_edge_case(
            rng,
            f"AAA-B{rng.randrange(13):02d}",
            [None, "", "aaa-b01", "HOT", "HOT", "HOT"],
            0.4,
        ),
        "dep_hour": _maybe_edge_case(rng, rng.randrange(24), [None, 24, -1]),
        "distance_km": _maybe_edge_case(
            rng, rng.uniform(200, 5000), [None, nan, inf, -1.0, 0.0, 1500.0, 3500.0]
        ),
        "delay_minutes": _maybe_edge_case(rng, delay, EDGE_CASE_DELAYS),
        "p_delay": _maybe_edge_case(rng, p_delay, EDGE_CASE_SCORES),
    }


def _generate_scores(rng: Random) -> list[dict]:
    rows = [_generate_score(rng, "smooth", rng.random()) for _ in range(1200)]
    rows += [
        _generate_score(rng, "Tied, é", round(rng.random(), 3)) for _ in range(1200)
    ]
    rows += [
        _generate_score(rng, "crowded", 0.8 + rng.random() * 1e-9) for _ in range(600)
    ]
    rows += [
        {**_generate_score(rng, "constant", 0.5), "p_delay": 0.25, "distance_km": 9.0}
        for _ in range(100)
    ]
    rows += [
        {**_generate_score(rng, "never late", rng.random()), "delay_minutes": 0.0}
        for _ in range(100)
    ]
    rows += [
        {**_generate_score(rng, "always late", rng.random()), "delay_minutes": 180.0}
        for _ in range(100)
    ]
    rows += [
        {**_generate_score(rng, "untuned", rng.random()), "split": "test"}
        for _ in range(100)
    ]
    rows += [{**_generate_score(rng, "broken", 0.5), "p_delay": nan} for _ in range(10)]
    return _assign_random_ids(rng, rows, "score_id")


def _generate_quotes(rng: Random) -> list[dict]:
    quotes = [
        {
            "flight_id": _maybe_edge_case(rng, rng.randrange(170), [0], 0.33),
            "quoted_at": datetime(2024, 12, 18)
            + timedelta(rng.randrange(55), microseconds=rng.choice([0, -1])),
            "ticket_price_eur": _maybe_edge_case(
                rng, rng.choice([9.99, 40.0, 250.0]), [None, nan, inf, 0.0, -5.0, 1e9]
            ),
        }
        for _ in range(900)
    ]
    quotes = _assign_random_ids(rng, quotes, "quote_id")
    return quotes + rng.choices(quotes, k=100)


def _generate_scenarios(rng: Random) -> list[dict]:
    invalid_values = [None, nan, inf, -inf]
    trips = [
        {
            "p_delay": _maybe_edge_case(rng, round(rng.random(), 3), EDGE_CASE_SCORES),
            "distance_km": _maybe_edge_case(
                rng,
                rng.choice([0.0, 1499.9, 1500.0, 3499.9, 3500.0]),
                [*invalid_values, -1.0],
            ),
            "ticket_price_eur": _maybe_edge_case(
                rng, round(rng.uniform(5, 120), 2), [*invalid_values, -20.0]
            ),
            "transport_cost_eur": _maybe_edge_case(
                rng, 12.5, [*invalid_values, -3.0], 0.5
            ),
            "hourly_wage_eur": _maybe_edge_case(
                rng, 10.01, [*invalid_values, 0.0], 0.5
            ),
            "hours_invested": _maybe_edge_case(rng, 2.5, invalid_values, 0.5),
            "p_claim_denied": _maybe_edge_case(
                rng, 0.45, [*invalid_values, 0.0, 1.0, 1.5, -0.5], 0.5
            ),
        }
        for _ in range(500)
    ]
    return _assign_random_ids(rng, trips, "scenario_id")
