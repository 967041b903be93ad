"""Small input tables of edge cases. All values, including the invalid ones, are synthetic.

They cover nulls in every nullable column, duplicate rows and keys, negative and 64-bit ids, orphan
foreign keys, text that sorts differently in UTF-8 and UTF-16, and hot keys with a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.schema import SCHEMAS

MAX_LENGTH_TEXT = "ñ" * 255
TOO_LONG_TEXT = "x" * 256

VALID_DATES = [
    "2023-01-05",
    "2023-1-5",
    "2023-01-06",
    "2023-1-07",
    "2023-01-09",
    "2023-03-31",
    "2023-04-01",
    "2024-02-29",
    "2024-1-5",
    "2024-09-30",
    "2024-12-31",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
]
INVALID_DATES = [
    None,
    "",
    "2023-02-29",
    "0000-01-01",
    "2024-07",
    "24-3-5",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05 10:00",
    "2024-01-5T",
    "+2024-01-05",
    "12024-01-05",
    "2024-00-10",
    "٢٠٢٤-01-05",
]
VALID_LOCALITIES = [
    "Alba, Norte",
    "Alba, Sur",
    "alba, Norte",
    "Álba, Norte",
    "A\u0301lba, Norte",
    " Alba , Norte ",
    "Alba,Norte",
    "Alba",
    "Brea",
    "Brea, ",
    ", Sur",
    ", ",
    "",
    None,
    "Brea,, Sur",
    "Brea,  Sur",
    "\uff5e, Sur",
    "\U0001f4fa, Sur",
    'Ri"o\r\nAlto, Sur\r',
    f"{MAX_LENGTH_TEXT}, {MAX_LENGTH_TEXT}",
]
INVALID_LOCALITIES = [
    "Alba, Norte, Este",
    "Alba, Norte, ",
    ", , ",
    f"{TOO_LONG_TEXT}, Sur",
    f"A, {TOO_LONG_TEXT}",
]
PLATFORMS = [
    "Uno",
    "uno",
    "Uno ",
    "Dos, Tres",
    'Say "hi"',
    "",
    None,
    "\uff5e",
    "\U0001f4fa",
    "a\\",
    "#b\nc",
    "NULL",
    MAX_LENGTH_TEXT,
]
DEVICES = ["TV-A", "TV-B", 'TV 55"', " TV-A", "#TV", "", None]
OPERATING_SYSTEMS = ["OS-1", "OS-2", "ÖS", "", None]
SUCCESS_FLAGS = [1] * 8 + [0] * 6 + [None, 2, -1]

HEADER = "Fecha,Localidad,Plataforma,Conexion Exitosa,Dispositivo,Sistema Operativo"
LINE = '2023-01-05,"Alba, Norte",Uno,1,TV-A,OS-1'
CSV_FILES = {
    -3: [HEADER, LINE, LINE.replace(",1,", ",0,")],
    1: [
        "\ufeff" + HEADER,
        LINE,
        "",
        "   ",
        LINE,
        '2024-1-5,"Nueva, Sur","Say ""hi""",1.0,TV 55",',
    ],
    2: [
        "",
        "  ",
        "\ufeff" + HEADER,
        '2023-4-1,"Alba, Sur", Uno ,1,TV-Z,"NA"',
        "2023-04-01",
    ],
    3: [HEADER],
    4: [HEADER.replace("Fecha", "fecha"), LINE],
    5: [HEADER, LINE, LINE + ","],
    6: [HEADER, LINE, '2023-01-05,"Alba, Norte,Uno,1,TV-A,OS-1'],
    7: [HEADER, '2023-01-05,Alba,Uno,1,TV-A,"OS""'],
    8: ["", " "],
    9: [HEADER, LINE, '2023-02-30,"Solo, Aqui",Uno,1,TV-A,OS-1'],
    10: [
        'Nota,"Sistema Operativo",Dispositivo,Conexion Exitosa,Plataforma,Localidad,Fecha,Fecha',
        *(
            f'"a, ""b""",n/a,TV-B,{flag},"","Alba, Norte",2023-01-06,never'
            for flag in [
                "1.5",
                "-1.0",
                "2147483647",
                "2147483648",
                "yes",
                " 1",
                '"0"',
                "#N/A N/A",
            ]
        ),
        ',OS-9,TV-A,1,Uno,"Alba, Norte",2024-2-2',
        ',"""",TV-Q,1,a\\,"\U0001f4fa, Sur",2024-12-31,',
    ],
    11: [LINE, HEADER, LINE],
    12: [HEADER, ",,,,,", "\t"],
    5_000_000_000: [HEADER, *[LINE] * 7, '2023-07-01,"\uff5e, Sur",Uno,0,TV-A,OS-2'],
}


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``folder``; any missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, in random order."""
    rng = random.Random(seed)
    tables = _generate_dimensions()
    tables["fact_usage"], tables["usage_batches"] = _generate_facts_and_batches(
        rng, tables
    )
    tables["connection_log"] = _generate_log(rng)
    tables["csv_lines"] = [
        (file_id, 3 * index + 1, line)
        for file_id, lines in CSV_FILES.items()
        for index, line in enumerate(lines)
    ]
    names = ["Alba", "Norte", "Sur", "Nueva", "Otra", "Lejos", "nueva", "", None]
    tables["location_feed"] = [
        (5 * n - 40, rng.choice(names), rng.choice(names)) for n in range(150)
    ]
    tables["device_feed"] = [
        (900, "TV-A", None),
        (901, "TV-N", "OS-1"),
        (901, "TV-N", "OS-1"),
    ] + [
        (
            rng.choice([None, *range(-5, 45)]),
            rng.choice(DEVICES),
            rng.choice(OPERATING_SYSTEMS),
        )
        for _ in range(50)
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_dimensions() -> dict[str, list[tuple]]:
    locations = [
        ("Alba", "Norte"),
        ("Alba", "Sur"),
        ("Alba", "Norte"),
        ("ALBA", "norte"),
        ("Álba", "Norte"),
        ("A\u0301lba ", " Norte"),
        ("Alba", None),
        ("Alba", None),
        ("alba", ""),
        (None, "Sur"),
        (None, None),
        ("Brea", "Sur"),
        ("Brea", ""),
        ("Brea", "Sur"),
        ("Albo", "Norte"),
        ("Alb", "Norte"),
        ("Al", "Norte"),
        ("Abla", "Norte"),
        ("", "Sur"),
        ("\U0001f4fa", "Sur"),
        ("\tAlba", "Norte"),
        ("Sola", "Este"),
    ]
    return {
        "dim_location": [
            (2**33 + 3 * n, *location) for n, location in enumerate(locations)
        ],
        "dim_platform": [
            (-20, "Uno", "1"),
            (-18, "Uno", "0"),
            (-15, None, None),
            (-12, "", "1"),
            (-11, "\uff5e", "1"),
            (-9, "\U0001f4fa", "0"),
            (-7, "Dos, Tres", None),
            (-6, "Z", "1"),
        ],
        "dim_device": [
            (9, "TV-A", "OS-2"),
            (4, "TV-A", "OS-1"),
            (12, "TV-B", None),
            (13, None, "OS-1"),
            (20, "", "\U0001f4fa"),
            (21, "TV-C", "\uff5e"),
        ],
        "dim_time": [
            (8, 5, 1, 2023, 1),
            (3, 9, 2, 2021, 1),
            (5, 1, 4, 2023, 2),
            (6, 1, 4, 2023, 2),
            (11, 2, 8, 2022, 3),
            (14, None, 11, 2022, 4),
            (15, 3, 3, 2022, None),
            (16, 1, 1, 1, 1),
        ],
    }


def _generate_facts_and_batches(
    rng: random.Random, tables: dict
) -> tuple[list[tuple], list[tuple]]:
    dimension_names = ("dim_time", "dim_location", "dim_platform", "dim_device")
    dimension_ids = [[row[0] for row in tables[name][:-1]] for name in dimension_names]
    hot_key = tuple(ids[0] for ids in dimension_ids)
    keys = [tuple(rng.choice(ids) for ids in dimension_ids) for _ in range(160)]

    def corrupt_key(key: tuple, value: int | None) -> tuple:
        index = rng.randrange(4)
        return (*key[:index], value, *key[index + 1 :])

    def generate_counts() -> tuple:
        return rng.choice([None, 0, 1, 3, 5, 6, 6, 40]), rng.choice(
            [None, 0, 0, 1, 4, 5, -1]
        )

    fact_keys = [hot_key] * 90 + [rng.choice(keys[:120]) for _ in range(160)]
    fact_keys += [
        corrupt_key(rng.choice(keys), rng.choice([None, 999])) for _ in range(20)
    ]
    fact_keys += [(3, 2**33, -20, 4)] * 2 + [(None,) * 4] * 2
    fact_rows = [
        (7 * n - 100, *key, *generate_counts()) for n, key in enumerate(fact_keys)
    ]

    batch_rows = []
    for batch_id in rng.sample(range(-2, 10), 12):
        batch_keys = [
            *dict.fromkeys([hot_key, *rng.sample(keys[100:], 12)]),
            *[corrupt_key(hot_key, None)] * 2,
        ]
        batch_keys += {3: [hot_key] * 80, 5: [corrupt_key(hot_key, 999)]}.get(
            batch_id, []
        )
        batch_rows += [(batch_id, *key, *generate_counts()) for key in batch_keys]
    batch_rows += [(7, *keys[0], 2**31, 0), (8, *keys[1], 2**31 - 1, -(2**31))]
    batch_rows = [(11 * n - 500, *row) for n, row in enumerate(batch_rows)]
    return fact_rows, batch_rows + rng.sample(batch_rows, 15) + [batch_rows[4]] * 30


def _generate_log(rng: random.Random) -> list[tuple]:
    # The timestamps span the start of daylight saving time in many time zones.
    clock, rows = datetime(2024, 3, 9, 20), []

    def add_attempt(file_id: int, *attempt) -> None:
        nonlocal clock
        clock += timedelta(
            seconds=rng.choice([0, 1, 200, 300, 599.999999, 600, 600.000001])
        )
        received_at = clock + timedelta(
            days=rng.choice([0] * 12 + [-420, -70, 130, 266, 275])
        )
        rows.append((file_id, received_at, *attempt))

    def generate_valid_attempt() -> list:
        choices = (
            VALID_DATES,
            VALID_LOCALITIES,
            PLATFORMS,
            SUCCESS_FLAGS,
            DEVICES,
            OPERATING_SYSTEMS,
        )
        return [rng.choice(values) for values in choices]

    for _ in range(900):
        file_id = rng.choice([40, 40, 40, -1, 7, 8, 2**40, 55])
        if rng.random() < 0.4:
            flag = rng.choice([0, 0, 0, 0, 0, 1, None])
            add_attempt(
                file_id,
                rng.choice(VALID_DATES[:5]),
                "Alba, Norte",
                "Uno",
                flag,
                "TV-A",
                "OS-2",
            )
        else:
            add_attempt(file_id, *generate_valid_attempt())
    invalid_fields = [(0, value) for value in INVALID_DATES] + [
        (1, value) for value in INVALID_LOCALITIES
    ]
    for file_id, (index, value) in enumerate(
        invalid_fields + [(n, TOO_LONG_TEXT) for n in (2, 4, 5)], 100
    ):
        attempt = generate_valid_attempt()
        attempt[index] = value
        add_attempt(file_id, *attempt)
        add_attempt(
            file_id, "2020-05-05", f"Only in {file_id}, Sur", "Uno", 1, "TV-A", "OS-1"
        )
    a, b = generate_valid_attempt(), generate_valid_attempt()
    resent_files = {
        203: [a, a, b],
        201: [b, a, a],
        202: [a, b, b],
        204: [a, b, a],
        205: [a, b],
    }
    for file_id, attempts in resent_files.items():
        for attempt in attempts:
            add_attempt(file_id, *attempt)
    return [(3 * n - 1000, *row) for n, row in enumerate(rows[:-1])] + [
        (2**62, *rows[-1])
    ]
