"""Small raw tables of edge-case rows. All data is synthetic, including the malformed text.

Values have low cardinality, so ties, duplicates and gaps of exactly one, two and four hours are common. The data
is skewed: one VIN, one station and one export file each account for about a third of their table.
"""

import random
from datetime import datetime, timedelta

from tests.support import vin

HOT_VIN = "GAUGE000000000001"

# The last two sort one way by code point and the other way in UTF-16.
_EDGE_CASE_VINS = [
    None,
    "",
    "SHORT",
    vin(1).lower(),
    f"{vin(2)} ",
    "x" * 2000,
    "～" * 17,
    "\U0001f697" * 17,
]
_EDGE_CASE_CODES = [
    "null",
    "N/A",
    " D1 ",
    "",
    "ERR-9",
    "unknown",
    "pr-9",
    "türe",
    'a "quoted", long\nnote',
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "clock not set",
    "2024-02-30T08:00:00",
    "31/04/2024 08:00:00",
    "2024-02-28T24:00:00",
    "2024-02-28T23:59:60",
    "2024-02-28T08:00:00.123",
    "2024-02-28T14:00:00Z",
    " 29/02/2024 22:00:00.5Z ",
    "2024-02-28T08:00:00Z.5",
    "2024-02-28T08:00:00\n",
    "2024-02-27 05:59:59",
    "01.03.2024 06:00:00",
    "1/3/2024 06:00:00",
    "2024-02-28T08:00",
    "2001-01-01T00:00:07",
    "1969-12-31T23:59:59",
    "2024-03-10T02:30:00",
]
_EDGE_CASE_DURATIONS = [None, 0, -45, 3600, 90_000, 2**31 - 1, -(2**31)]
_START = datetime(2024, 2, 28)

STATIONS = [
    ("S1", "Body", "automated"),
    ("S2", "Body", "manual"),
    ("S3", "Paint, Trim & Türen", None),
    ("S4", None, "manual"),
    ("S5", "Gate", "manual"),
    ("S9", "Unused", "manual"),
]
DEFECTS = [
    ("NONE", "Nothing found", "NONE"),
    ("D1", "Loose bolt", "CRITICAL"),
    ("D2", 'Leak, "slow"', "CRITICAL"),
    ("D3", "Scratch", "MINOR"),
    ("D4", None, "ADVISORY"),
    ("D5", "Rattle", None),
    ("TÜRE", "Door", "MINOR"),
    ("pr-9", "Listed in lower case", "MINOR"),
]

_HEADER = "inspection_id,vin,station_id,defect_id,timestamp,inspection_duration_seconds"
_CSV_EXPORTS = [
    [
        _HEADER,
        *[
            f"{5_000_000_000 + n},{vin(n)},S1,,28/02/2024 06:00:00,{n}"
            for n in range(20)
        ],
    ],
    [
        _HEADER,
        '1,"a,b","say ""hi""","", x ,-0',
        "2,,,,,",
        '"3","","""",",",,"007"',
        None,
        "",
        _HEADER,
        "4,V,S,D,T",
        "5,V,S,D,T,1,extra",
        '6,"V,S,D,T,1',
        '7,V"x,S,D,T,1',
        '8,"V"x,S,D,T,1',
        '9, "V",S,D,T,1',
        "10,V,S,D,T,2147483648",
        "9223372036854775808,V,S,D,T,1",
        "-9223372036854775808,V,S,D,T,-2147483648",
        "+1,V,S,D,T,1",
        "11,V,S,D,T, 1",
        "12,V,S,D,T,1.0",
        "13,V,S,D,T,٣",
        '14,"' + 'long, ""text"" \U0001f697' * 3000 + '",S,D,T,1',
    ],
    [
        '"timestamp","vin","vin",note,',
        "2024-02-29T06:00:00,first,second,1.5,",
        "2024-02-28T06:00:00,1,,2,",
    ],
    [
        "timestamp,inspection_duration_seconds",
        "2023-02-29T06:00:00,99999999999999999999",
    ],
    [_HEADER],
    ['inspection_id,"vin', "1,V"],
    [None, "1"],
    ["vin", '""', "V"],
]


def _pick(
    rng: random.Random,
    common_values: list,
    edge_cases: list,
    edge_case_rate: float = 0.1,
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else common_values)


def _generate_vin(rng: random.Random, num_vehicles: int = 40) -> str | None:
    return (
        HOT_VIN
        if rng.random() < 1 / 3
        else _pick(rng, [vin(n) for n in range(num_vehicles)], _EDGE_CASE_VINS)
    )


def _generate_report(rng: random.Random, inspection_id: int | None) -> tuple:
    timestamp = _START + timedelta(
        hours=rng.randrange(72), seconds=rng.choice([0, 0, 0, 1, -1, 900, 1800])
    )
    return (
        inspection_id,
        _generate_vin(rng),
        _pick(rng, ["S1", "S1", "S2", "S3", "S4", "S5"], [None, "", "s1", "S77"]),
        _pick(
            rng,
            [
                None,
                None,
                "NONE",
                "NONE",
                "none",
                "D1",
                "d1",
                "D2",
                "D3",
                "D3",
                "D4",
                "D5",
            ],
            _EDGE_CASE_CODES,
        ),
        _pick(
            rng,
            [
                timestamp.isoformat(),
                timestamp.isoformat(),
                f"{timestamp:%d/%m/%Y %H:%M:%S}",
            ],
            _EDGE_CASE_TIMESTAMPS,
        ),
        _pick(rng, list(range(30, 60)), _EDGE_CASE_DURATIONS),
    )


def _generate_vehicle_attributes(rng: random.Random) -> tuple:
    return (
        _pick(rng, ["Aster", "Brio"], [None, "ASTER", "Élan"], 0.2),
        _pick(rng, ["Base"], [None, "Sport, kit"], 0.2),
        _pick(rng, ["Red", "Blue"], [None, "red ", ""], 0.2),
    )


def _generate_inspection_log(rng: random.Random) -> list[tuple]:
    log = [
        _generate_report(rng, _pick(rng, [n * 7], [None, 7, n // 2 * 7, -n]))
        for n in range(900)
    ]
    defect_free_rows = [
        (10_000 + n, vin(100 + n), "S5", None, "2024-02-29T09:00:00", 40 + n % 3)
        for n in range(700)
    ]
    hotspot_rows = [
        (20_000 + n, vin(5), "S6", "D3", f"2024-02-29T23:{n:02d}:00", 50)
        for n in range(35)
    ]
    boundary_rows = [
        _generate_report(rng, 2**63 - 1),
        _generate_report(rng, -(2**63)),
        (None,) * 6,
        (None,) * 6,
    ]
    log += (
        defect_free_rows
        + hotspot_rows
        + boundary_rows
        + rng.sample(log, 60)
        + [log[0]] * 40
    )
    rng.shuffle(log)
    return log


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    corrections = [
        (
            correction_id,
            _START + timedelta(days=rng.randrange(4)),
            *_generate_report(rng, rng.choice([None, *range(0, 700, 7), 3, 5])),
        )
        for correction_id in range(150)
    ]
    corrections.append(
        (150, _START, 10_000, vin(100), "S5", "none", "29/02/2024 09:00:00", -40)
    )
    revisions = [
        (
            revision_id,
            _START + timedelta(hours=rng.randrange(-24, 96, 4)),
            _generate_vin(rng, 50),
            *_generate_vehicle_attributes(rng),
        )
        for revision_id in range(120)
    ]
    lines = [
        (file_id, line)
        for file_id, export in enumerate(_CSV_EXPORTS)
        for line in export
    ]
    vehicle_vins = (
        [HOT_VIN] * 3
        + [None, "", *_EDGE_CASE_VINS[-2:]]
        + [vin(rng.randrange(45)) for _ in range(70)]
    )
    return {
        "inspection_logs": _generate_inspection_log(rng),
        "vehicles": [(key, *_generate_vehicle_attributes(rng)) for key in vehicle_vins]
        + [(vin(900), None, None, None)] * 2,
        "stations": STATIONS,
        "defects": DEFECTS,
        "inspection_corrections": corrections + rng.sample(corrections, 15),
        "vehicle_revisions": revisions
        + rng.sample(revisions, 10)
        + [(999, _START, vin(901), None, None, None)],
        "log_csv_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
    }


def replace_empty_strings_with_null(
    tables: dict[str, list[tuple]],
) -> dict[str, list[tuple]]:
    """Replace empty strings with null, matching the result of a CSV round trip."""
    return {
        name: [tuple(None if value == "" else value for value in row) for row in rows]
        for name, rows in tables.items()
    }
