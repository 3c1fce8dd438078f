"""Edge-case test dataset: a sample plus a small, very dense flight network with many ties and anomalous values.

All added rows are synthetic, and the malformed strings are intentional. Timestamps lie on a coarse grid so that
many pairs of rows fall exactly on one of the jobs' time thresholds.
"""

from datetime import timedelta
from pathlib import Path
from random import Random

from airside.schema import CAUSE_COLUMNS, NUMERIC_COLUMNS
from tests.builders import NOON, make_message, make_record, make_report, write_dataset

# The last two codes sort differently by code point than by UTF-16 code unit.
AIRPORTS = ("AAA", "BBB", "CCC", "ÉÉÉ", "\uffeeA", "\U0001d49cA")
DAYS = (
    "2023-11-30",
    "2023-12-30",
    "2023-12-31",
    "2024-01-01",
    "2024-01-02",
    "2024-02-29",
)

EDGE_CASE_NUMBERS = (
    None,
    "",
    " 12 ",
    "\t7\n",
    "+3",
    "-0",
    ".5",
    "14.75",
    "1e2",
    "-20000",
    "1e400",
    "12,00",
    "NaN",
    "1d",
)
EDGE_CASE_TEXTS = {
    "flightdate": (
        None,
        "",
        "2023-02-30",
        "2024-1-1",
        "2024-01-01 ",
        "01/02/2024",
        "0000-01-01",
    ),
    "reporting_airline": (None, "", "z1", "Z1 "),
    "tail_number": (None, "", " "),
    "flight_number_reporting_airline": (None, "", "01"),
    "origin": (None, "", " ", "aaa"),
    "dest": (None, "", "LEAF"),
    "origincityname": (None, "", "Old Name", 'O\'Quote "Town" ', "ü" * 40_000),
    "crsdeptime": (
        None,
        "",
        "5",
        "605",
        "2400",
        "2401",
        "0875",
        "06:05",
        "+605",
        "\u0666\u0660\u0665",
    ),
    "cancellationcode": ("", "a", "A"),
}

EDGE_CASE_PAYLOADS = (
    None,
    "",
    " \n",
    "{}",
    "[]",
    "null",
    "17",
    "not json",
    '{"flight_id": "FL1", "air',
    "{} {}",
)
EDGE_CASE_FIELDS = {
    "flight_id": (None, "", 17),
    "airline": (None, "zed air", "Zed Air ", ["Zed"], "ü" * 40_000),
    "origin": (None, "", "aaa"),
    "destination": (None, ""),
    "status": (None, "delayed", "BOARDING", True),
    "delay_minutes": (None, "15", 1.5, -5, 2**31 - 1, 2**31, False),
    "event_time": (
        None,
        "soon",
        "2025-02-30T00:00:00",
        "1970-01-01 00:00:00.25",
        "2025-01-02T14:00:00+02:00",
    ),
}

_NUM_DUPLICATES = 3000


def write_edge_case_dataset(output_dir: Path, base: Path) -> str:
    """Write the tables from ``base`` with edge-case rows appended."""
    rng = Random(7)
    reports = [_generate_report(rng) for _ in range(1500)]
    duplicates = [
        make_report(arrdelayminutes=str(i % 40), source_file=f"copy{i % 3}.csv")
        for i in range(_NUM_DUPLICATES)
    ]
    return write_dataset(
        output_dir,
        base,
        flights_raw=reports + reports[:100] + duplicates,
        flight_revisions=[
            _generate_revision(rng, 10**12 + i, reports[:80]) for i in range(200)
        ],
        flight_events=_generate_records(rng),
        flight_csv_lines=_generate_csv_lines(),
        airports=[
            {"airport_code": code, "utc_offset_minutes": 90 * i - 180}
            for i, code in enumerate(AIRPORTS)
        ],
        airlines=[
            {"airline_code": "Z1", "airline_name": "Zed Air"},
            {"airline_code": "Z2", "airline_name": None},
        ],
    )


def _inject_edge_cases(rng: Random, values: dict, edge_cases: dict) -> dict:
    return values | {
        name: rng.choice(candidates)
        for name, candidates in edge_cases.items()
        if rng.random() < 0.03
    }


def _generate_report(rng: Random) -> dict:
    dep_delay = rng.choice((-5, 0, 15, 60))
    arr_delay = rng.choice((-9, 14, 15, 60, 180))
    scheduled_minutes = 45
    numeric_fields = {
        "depdelay": dep_delay,
        "depdelayminutes": max(dep_delay, 0),
        "arrdelay": arr_delay,
        "arrdelayminutes": max(arr_delay, 0),
        "crselapsedtime": scheduled_minutes,
        "actualelapsedtime": scheduled_minutes + arr_delay - dep_delay,
        "airtime": rng.choice((30, 30, 30, 31, 36, 37)),
        "distance": rng.choice((100, 200, 300)),
        "cancelled": int(rng.random() < 0.1),
        **{cause: rng.choice((0, 0, 15, 15, 45)) for cause in CAUSE_COLUMNS.values()},
    }
    base_report = make_report(
        rng.randrange(3),
        flightdate=rng.choice(DAYS),
        reporting_airline=rng.choice(("Z1", "Z1", "Z2")),
        tail_number=f"T{rng.randrange(25)}",
        origin=rng.choice(AIRPORTS[:2] * 4 + AIRPORTS),
        dest=rng.choice(AIRPORTS[:2] * 4 + AIRPORTS),
        origincityname=rng.choice(("Aton, QQ", "Beeville, QQ")),
        crsdeptime=f"{rng.randrange(24):02}{rng.randrange(0, 60, 15):02}",
        **{name: f"{value:.2f}" for name, value in numeric_fields.items()},
    )
    return _inject_edge_cases(
        rng,
        base_report,
        EDGE_CASE_TEXTS | dict.fromkeys(NUMERIC_COLUMNS, EDGE_CASE_NUMBERS),
    )


def _generate_revision(rng: Random, revision_id: int, reports: list[dict]) -> dict:
    base_report = rng.choice(
        (rng.choice(reports), rng.choice(reports), _generate_report(rng))
    )
    overrides = rng.choice(
        ({}, {"arrdelayminutes": None}, {"cancelled": "1"}, {"distance": "0"})
    )
    return (
        base_report
        | overrides
        | {
            "revision_id": revision_id,
            "delivered_at": NOON + timedelta(rng.randrange(3)),
        }
    )


def _generate_records(rng: Random) -> list[dict]:
    arrivals = [(0, payload) for payload in EDGE_CASE_PAYLOADS]
    for _ in range(1500):
        minutes = rng.randrange(0, 10 * 24 * 60, 30)
        base_fields = {
            "flight_id": f"FL{rng.randrange(3)}",
            "origin": rng.choice(AIRPORTS[-3:] + ("AAA",)),
            "status": rng.choice(("ON_TIME", "DELAYED", "CANCELLED")),
            "delay_minutes": rng.choice((0, 14, 15, 60)),
        }
        lag = rng.choice((0, 0, 5, 10, -10, 10.01, -10.01, 3000))
        arrivals.append(
            (
                minutes + lag,
                make_message(
                    minutes, **_inject_edge_cases(rng, base_fields, EDGE_CASE_FIELDS)
                ),
            )
        )
    hot_key_messages = [
        make_message(flight_id="FL9", status=rng.choice(("DELAYED", "CANCELLED")))
        for _ in range(_NUM_DUPLICATES)
    ]
    arrivals += [(1, payload) for payload in hot_key_messages]
    arrivals.sort(key=lambda arrival: arrival[0])
    return [
        make_record(
            2**40 + 50 * i + rng.randrange(50),
            payload,
            arrival_minutes,
            partition=100 + i % 2,
        )
        for i, (arrival_minutes, payload) in enumerate(arrivals)
    ]


def _generate_csv_lines() -> list[dict]:
    files = {
        "repeated name.csv": [
            '\ufeff"DEST",Origin,origin,,"a,b"',
            "B,A,X,,",
            "",
            "B",
            '"B ""1""",A,X,,,surplus',
        ],
        "header only.csv": ["FlightDate, Origin"],
    }
    return [
        {"file_name": name, "line_no": 10 + 2 * i, "line_text": line}
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
