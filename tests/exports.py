"""Helpers for building small raw exports in tests. All names, addresses and corrupted lines are synthetic."""

import random
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger.schemas import (
    EXPECTED_COLUMNS,
    ENTITIES,
    LANDING_LINES_SCHEMA,
    raw_schema,
)
from nightledger.sources.raw import stream_deliveries

DEFAULT_LANDED_AT = datetime(2024, 1, 1, 8)

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "  padded\t",
        "NA",
        "Null",
        "null",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        "back\\slash",
    ),
    *(
        "ends\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\nend\r",
        "\n",
        "\r",
        "#hash",
        "it's",
        "nul\x00",
        "é",
        "～",
        "😀",
    ),
    *(
        "\N{NO-BREAK SPACE}",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{BYTE ORDER MARK}first",
        "\N{LINE SEPARATOR}",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "tbd",
        "31/12/2024",
        "2025-02-30",
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "2024-3-5",
        "2024",
    ),
    *(
        " 2024-03-05\t",
        "\v2024-03-06\f\r\n",
        "2024-03-05T15:00:00",
        "2024-03-05 24:00:00",
        "2024-03-05 10:00",
    ),
    *(
        "2024-03-05  10:00:00",
        "2024-03-05 10:00:60",
        "2024-03-05T10:00:00Z",
        "2024-03-05 10:00:00.5",
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "\N{NO-BREAK SPACE}2024-03-05",
        "２０２４-03-05",
    ),
]
EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        "n/a",
        "12,50",
        "€12.50",
        "0",
        "-0.004",
        "-0.005",
        "0.005",
        "10.125",
        "+7",
        "-20",
        " 15.5\n",
        "1e3",
    ),
    *(
        ".5",
        "5.",
        "007.10",
        "1000000000000",
        "1.23499999999999999999999999999999999999999999",
        "NaN",
        "٣",
    ),
]
EDGE_CASE_COUNTS = [
    None,
    "",
    "4.0",
    " 3 ",
    "2+1",
    "unrated",
    "2.5",
    "+2",
    "-1",
    "3.",
    "1234567890",
]
EDGE_CASE_CURRENCIES = [None, "", "eur", "EUR ", "CHF"]


def get_export_schema(name: str) -> StructType:
    """Return the schema of a raw table."""
    return LANDING_LINES_SCHEMA if name == "landing_lines" else raw_schema(name)


def make_raw_table(name: str, rows: Sequence[Mapping[str, object]]) -> pa.Table:
    """Build a raw Arrow table. By default ``row_no`` is sequential, ``landed_at`` is fixed and the rest are null."""
    schema = to_arrow_schema(get_export_schema(name))
    return pa.Table.from_pylist(
        [
            {"row_no": n, "landed_at": DEFAULT_LANDED_AT, **row}
            for n, row in enumerate(rows)
        ],
        schema,
    )


def make_raw_df(
    spark: SparkSession, name: str, *rows: Mapping[str, object]
) -> DataFrame:
    """Build a raw DataFrame using :func:`make_raw_table`."""
    return spark.createDataFrame(make_raw_table(name, rows), get_export_schema(name))


def make_booking(
    booking_id: str | None,
    checkin: str | None,
    checkout: str | None,
    **overrides: object,
) -> dict[str, object]:
    """Build a raw booking record, defaulting to a confirmed booking of room R."""
    defaults = {
        "customer_id": f"guest of {booking_id}",
        "hotel_id": "H",
        "room_id": "R",
        "status": "confirmed",
    }
    return {
        "booking_id": booking_id,
        "checkin_date": checkin,
        "checkout_date": checkout,
        **defaults,
        **overrides,
    }


def make_landing_lines(files: Mapping[str, Sequence[str]]) -> list[dict[str, object]]:
    """Build ``landing_lines`` rows from a mapping of file paths to lines."""
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_landing_files(landing_dir: Path, files: Mapping[str, str]) -> str:
    """Write files from a mapping of relative paths to contents, and return the landing directory."""
    for path, content in files.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content.encode())
    return str(landing_dir)


def write_exports(data_dir: Path, **tables: Sequence[Mapping[str, object]]) -> str:
    """Write all six tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in (*ENTITIES, "landing_lines"):
        pq.write_table(
            make_raw_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def stream_random_batches(
    spark: SparkSession, data_dir: str, stream_dir: Path, *entities: str
) -> Iterator[list[DataFrame]]:
    """Randomly split each table into two batches, yielding the tables' streams after each batch is written."""
    for batch_index in range(2):
        for entity in entities:
            table = pq.read_table(f"{data_dir}/{entity}.parquet")
            shuffled_indices = random.Random(entity).sample(
                range(len(table)), len(table)
            )
            (stream_dir / entity).mkdir(exist_ok=True)
            pq.write_table(
                table.take(shuffled_indices[batch_index::2]),
                stream_dir / entity / f"{batch_index}.parquet",
            )
        yield [
            stream_deliveries(spark, str(stream_dir / entity), raw_schema(entity))
            for entity in entities
        ]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict[str, object]]]:
    """Generate tables with frequent ID collisions and all known data quality issues for each column."""
    rng = random.Random(seed)

    def maybe_replace(
        value: object, edge_cases: Sequence[object], probability: float = 0.15
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else value

    def make_id(prefix: str, cardinality: int) -> object:
        return maybe_replace(
            f"{prefix}{rng.randrange(cardinality)}",
            [None, None, "", f"{prefix}1 ", prefix.lower(), "😀", "～"],
            0.1,
        )

    def make_landed_at() -> dict[str, datetime]:
        landed_at = datetime(2023, 11, 1) + timedelta(
            days=30 * rng.randrange(24), hours=rng.choice([0, 0, 6])
        )
        return {
            "landed_at": maybe_replace(
                landed_at, [datetime(2025, 1, 1), datetime(2024, 3, 10, 2, 30, 0, 250)]
            )
        }

    def make_random_booking() -> dict[str, object]:
        checkin = rng.choice(
            [datetime(2024, 2, 20), datetime(2024, 6, 10), datetime(2025, 9, 20)]
        )
        checkin += timedelta(days=rng.randrange(30), hours=maybe_replace(0, [10, 15]))
        duration = maybe_replace(
            timedelta(days=rng.randrange(-1, 6)),
            [timedelta(seconds=1), timedelta(hours=5)],
        )
        duration = maybe_replace(
            duration, [timedelta(days=40), timedelta(days=300)], 0.01
        )
        timestamps = [
            maybe_replace(str(ts).removesuffix(" 00:00:00"), EDGE_CASE_TIMESTAMPS, 0.08)
            for ts in (checkin, checkin + duration)
        ]
        return {
            "booking_id": make_id("B", 500),
            "customer_id": maybe_replace(make_id("C", 70), ["C0"], 0.3),
            "hotel_id": make_id("H", 7),
            "room_id": maybe_replace(make_id("R", 30), ["R0"], 0.1),
            "checkin_date": timestamps[0],
            "checkout_date": timestamps[1],
            "total_amount": maybe_replace(
                f"{rng.randrange(1, 9) * 50}.00", EDGE_CASE_AMOUNTS
            ),
            "currency": maybe_replace(
                rng.choice(["EUR", "USD", "GBP"]), EDGE_CASE_CURRENCIES
            ),
            "status": maybe_replace(
                "confirmed",
                ["cancelled", "cancelled", "pending", None, "Confirmed", "cancelled "],
                0.35,
            ),
            "source": maybe_replace(
                rng.choice(["website", "phone"]), [None, "", "Website"]
            ),
            "notes": maybe_replace(None, EDGE_CASE_STRINGS, 0.5),
        }

    row_factories = {
        "hotels": lambda: {
            "hotel_id": make_id("H", 6),
            "hotel_name": maybe_replace("Inn", EDGE_CASE_STRINGS, 0.5),
            "stars": maybe_replace(str(rng.randint(1, 5)), EDGE_CASE_COUNTS),
            "country": maybe_replace(
                rng.choice(["IT", "NA", "XX"]), [None, "", "xx", "XX ", "😀", "～"], 0.4
            ),
        },
        "rooms": lambda: {
            "room_id": make_id("R", 28),
            "hotel_id": make_id("H", 3),
            "room_type_code": maybe_replace(rng.choice(["S", "D"]), [None, "s"]),
            "room_type_desc": maybe_replace(
                rng.choice(["Solo", "Terrace, sea side"]), EDGE_CASE_STRINGS
            ),
            "max_occupancy": maybe_replace(str(rng.randint(1, 4)), EDGE_CASE_COUNTS),
        },
        "customers": lambda: {
            "customer_id": make_id("C", 65),
            "first_name": maybe_replace("Ada", EDGE_CASE_STRINGS, 0.4),
            "last_name": maybe_replace("One", EDGE_CASE_STRINGS, 0.4),
            "email": maybe_replace(
                f"{maybe_replace('u', ['U', ' u', 'É', 'é'], 0.3)}{rng.randrange(70)}@example.com",
                [
                    None,
                    "",
                    " \t",
                    "\N{NO-BREAK SPACE}",
                    "nobody",
                    *["none@example.com"] * 5,
                ],
                0.3,
            ),
        },
        "bookings": make_random_booking,
        "payments": lambda: {
            "booking_id": maybe_replace(make_id("B", 520), ["UNALLOCATED"], 0.05),
            "amount": maybe_replace(f"{rng.randrange(-1, 9) * 50}", EDGE_CASE_AMOUNTS),
            "currency": maybe_replace("EUR", EDGE_CASE_CURRENCIES),
        },
    }

    tables = {}
    for entity, count in {
        "hotels": 12,
        "rooms": 70,
        "customers": 130,
        "bookings": 700,
        "payments": 600,
    }.items():
        rows = [row_factories[entity]() | make_landed_at() for _ in range(count)]
        rows += [
            row | maybe_replace({}, [make_landed_at(), {"notes": "again"}], 0.5)
            for row in rng.sample(rows, count // 8)
        ]
        row_numbers = rng.sample(range(-50, 10 * count), len(rows))
        tables[entity] = [
            row | {"row_no": row_no} for row, row_no in zip(rows, row_numbers)
        ]

    def format_csv_line(values: Sequence[object]) -> str:
        fields = [
            (value or "").replace("\n", " ").replace("\r", " ") for value in values
        ]
        quote_flags = [
            rng.random() < 0.1 or "," in field or '"' in field for field in fields
        ]
        return ",".join(
            '"' + field.replace('"', '""') + '"' if quoted else field
            for field, quoted in zip(fields, quote_flags)
        )

    def make_csv_lines(entity: str, variant: int) -> list[str]:
        columns = list(EXPECTED_COLUMNS[entity])
        extra_columns = [
            ["Ref", "ref"],
            ["É", "é", "a.b c", "line_no", "ingestion_date", "fields", "x`y"],
            [None],
            columns[:1],
        ]
        header = [
            columns,
            columns,
            columns[::-1],
            columns[1:],
            *[columns + extra for extra in extra_columns],
        ][variant]
        lines = [
            format_csv_line(
                [row.get(name, maybe_replace(None, ["7"], 0.5)) for name in header]
            )
            for row in make_records(entity)
        ]
        lines = [
            maybe_replace(
                line,
                ["", " ", line + ",x", line + ",", line.rpartition(",")[0], '"' + line],
            )
            for line in lines
        ]
        return [""] * (variant % 2) + [format_csv_line(header)] + lines

    def make_records(entity: str) -> list[dict[str, object]]:
        return [
            row_factories[entity]() | {"booking_id": make_id("B", 40)}
            for _ in range(rng.choice([1, 2, 9, 20]))
        ]

    files = {
        f"in/{n}/{entity}.csv": make_csv_lines(entity, n)
        for entity in ENTITIES
        for n in range(8)
    }
    for entity in ("bookings", "payments"):
        header, *body = make_csv_lines(entity, 0)
        files |= {
            f"{entity}.csv": [header],
            f"in/blank/{entity}.csv": ["", ""],
            f"in/badly quoted/{entity}.csv": ['x"' + header, *body],
            f"in/0/old_{entity}.csv": [header, *body],
            f"in/0/{entity}.csv.tmp": [header, *body],
            f"in/0/{entity.upper()}.CSV": [header, *body],
        }
    return tables | {
        "landing_lines": make_landing_lines(
            files | {"in/.csv": ["a,b", "1,2024-01-01"]}
        )
    }
