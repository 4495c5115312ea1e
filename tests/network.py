"""Input tables for tests. All stations, names, responses and malformed lines are synthetic."""

import json
import math
import random
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokecast.sources.schemas import READING_COLUMNS, TABLE_SCHEMAS

CSV_HEADER = ",".join(READING_COLUMNS)
START = datetime(2023, 3, 1, tzinfo=UTC)
DAYS = 260
BUSY = 7
HUGE = 2**40
ONLY_NULLS = 21
NULLS_IN_TRAINING = 22
JUST_COVERED = 23
JUST_SHORT = 24

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_STATION_NAMES = {
    -3: "Œuvre (nord)",
    1: "ÉCLUSE",
    2: "Ecluse",
    3: " QUAI 10%",
    4: "MARCHÉ",
    5: "MARCHÉ",
    BUSY: "GARE - HALL",
    HUGE: "quai_2",
    ONLY_NULLS: None,
    NULLS_IN_TRAINING: "PARC",
    JUST_SHORT: "FOIRE",
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_reading(
    station,
    timestamp: datetime,
    bikes=5,
    docks=5,
    stands=10,
    filed: datetime | None = None,
) -> tuple:
    """Build a ``readings`` row. The daily file name uses the date of ``filed``, defaulting to ``timestamp``."""
    return (
        station,
        stands,
        docks,
        bikes,
        timestamp,
        f"{filed or timestamp:%d-%m-%Y}.csv",
    )


def make_poll_csv(*lines: str) -> str:
    return "\n".join([CSV_HEADER, *lines]) + "\n"


def make_feed_response(*records: dict, total_count: int | None = None) -> str:
    return json.dumps(
        {
            "total_count": len(records) if total_count is None else total_count,
            "results": records,
        }
    )


def add_rows(data_dir, table_name: str, rows) -> None:
    """Append tuples or an Arrow table to an input table as a new Parquet file."""
    if not isinstance(rows, pa.Table):
        fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(rows, table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def read_arrow_table(data_dir, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet"))


def write_edge_case_network(data_dir) -> None:
    """Write all input tables, each in random row order and split across several files."""
    chance = random.Random(5)
    generators = {
        "readings": _generate_readings,
        "station_snapshots": _generate_snapshots,
        "poll_files": _generate_poll_files,
        "poll_pages": _generate_poll_pages,
        "station_pages": _generate_station_pages,
        "forecast_requests": _generate_requests,
        "search_terms": _generate_searches,
        "weather_hours": _generate_weather,
        "school_breaks": _generate_school_breaks,
    }
    for table_name, generate_rows in generators.items():
        rows = list(generate_rows(chance))
        chance.shuffle(rows)
        for part in range(3):
            add_rows(data_dir, table_name, rows[part::3])


def _generate_readings(chance: random.Random):
    """Yield readings with daily seasonality across both DST transitions.

    The data is skewed: one station has over a third of the rows.
    """
    collection_days = [
        day for day in range(DAYS) if day not in (40, 41, 42, 43, 120, 121)
    ]
    for station in (
        -3,
        1,
        2,
        3,
        4,
        5,
        6,
        BUSY,
        HUGE,
        ONLY_NULLS,
        NULLS_IN_TRAINING,
        30,
        31,
        None,
    ):
        mean_fill, phase = (
            (0.35, 12)
            if station == BUSY
            else (chance.uniform(0.15, 0.85), chance.choice((0, 12)))
        )
        days = {
            30: chance.sample(collection_days, 20),
            31: collection_days[-5:],
            6: collection_days[:170],
        }.get(station, collection_days)
        for day in days:
            for _ in range(24 if station == BUSY else chance.randint(1, 5)):
                seconds = chance.choice(
                    (chance.randrange(24) * 3600, chance.uniform(0, 86400))
                )
                timestamp = START + timedelta(days=day, seconds=seconds)
                stands = 20 if day < 200 or station != 2 else 26
                fill_ratio = (
                    mean_fill
                    + 0.3 * math.cos((timestamp.hour - phase) * math.pi / 12)
                    + chance.gauss(0, 0.1)
                )
                bikes = min(max(round(stands * fill_ratio), 0), stands)
                counts = [
                    bikes,
                    max(stands - bikes - chance.choice((0, 0, 1)), 0),
                    stands,
                ]
                if station == ONLY_NULLS or (
                    station == NULLS_IN_TRAINING and day < DAYS - 10
                ):
                    counts[0] = None
                elif chance.random() < 0.02:
                    counts[chance.randrange(3)] = chance.choice((None, -2, 0, 35))
                delay_days = min(chance.choice([0] * 50 + [1, 20]), DAYS - day)
                yield make_reading(
                    station,
                    timestamp,
                    *counts,
                    filed=timestamp + timedelta(days=delay_days),
                )
                if chance.random() < 0.04:
                    counts[1] = chance.choice((counts[1], counts[1], 0, None))
                    yield make_reading(
                        station,
                        timestamp,
                        *counts,
                        filed=timestamp + timedelta(days=chance.choice((0, 1))),
                    )
    for station, days in ((JUST_COVERED, 150), (JUST_SHORT, 149)):
        yield from (
            make_reading(station, START + timedelta(days=day, hours=10), day % 4)
            for day in collection_days[-days:]
        )
    yield from [make_reading(BUSY, START + timedelta(days=DAYS - 2), 1, 19, 20)] * 200


def _generate_snapshots(chance: random.Random):
    positions = {
        station: f"({1.44 + index * 0.003:.3f}, 43.6)"
        for index, station in enumerate(_STATION_NAMES)
    }
    positions |= {5: positions[4], 3: "(None, None)", JUST_SHORT: "(1.5, 43.7)"}
    for file_name in (
        "31-03-2023.csv",
        "15-04-2023.csv",
        "30-06-2023.csv",
        "09-09-2023.csv",
        "01-11-2023.csv",
    ):
        is_latest = file_name.startswith("01-11")
        for station, name in (
            _STATION_NAMES
            | {None: "SANS NUMÉRO"}
            | ({} if is_latest else {6: "ANCIENNE"})
        ).items():
            if is_latest or chance.random() < 0.85:
                for _ in range(chance.choice((1, 1, 1, 2))):
                    address = chance.choice(['1, rue "Neuve"'] * 6 + [None])
                    capacity = chance.choice((20, 20, 20, 26, None))
                    status = chance.choice(["OPEN"] * 5 + ["CLOSED"])
                    yield station, name, address, positions.get(
                        station
                    ), capacity, status, file_name
    yield 1, None, None, "(0.0, 0.0)", None, None, "01-11-2023.csv"


def _generate_timestamp_text(chance: random.Random, base_time: datetime) -> str:
    timestamp = base_time - timedelta(hours=chance.choice((0, 1, 2, 72)))
    return f"{timestamp:%Y-%m-%dT%H}:00:00" + chance.choice(
        ("+00:00", "+00:00", "Z", "+01:00", "-09:30", "")
    )


def _generate_poll_files(chance: random.Random):
    capacity_values = ["20"] * 12 + [
        "20.0",
        "",
        "-1",
        "2.5",
        "many",
        " 3",
        "99999999999",
    ]
    malformed_lines = [CSV_HEADER, "", "1,2,3", "1,2,3,4,2023-02-30T10:00:00Z"]
    malformed_lines += ["1,2,3,4,2023-11-15T10:00:00Z,6", "7,20,19,1,2023-1"]
    for file_id in range(40):
        polled_at = START + timedelta(
            days=DAYS - 2 if file_id else 100, hours=2 * file_id
        )
        lines = [
            f"{chance.choice((1, 2, HUGE, ''))},{chance.choice(capacity_values)},9,{file_id % 3},"
            for _ in range(8)
        ]
        lines = [
            line + _generate_timestamp_text(chance, polled_at) for line in lines
        ] + chance.sample(malformed_lines, file_id % 3)
        lines.append(
            f"{BUSY},20,19,1,{START + timedelta(days=DAYS - 2):%Y-%m-%dT%H:%M:%S}Z"
        )
        text = chance.choice(
            [make_poll_csv(*lines)] * 5
            + ["\r\n".join([CSV_HEADER, *lines]), CSV_HEADER, "", None]
        )
        yield file_id, f"{polled_at:%d-%m-%Y_%H:%M}" + chance.choice(
            [".csv"] * 8 + [".CSV", ".csv.tmp"]
        ), text


def _generate_response_body(chance: random.Random, fetched_at: datetime) -> str | None:
    records = []
    for number in chance.choices((1, 2, 3, HUGE, None), k=chance.choice((0, 3, 3, 3))):
        record = {
            "number": number,
            "name": chance.choice(
                (
                    "00001 - ÉCLUSE",
                    "000002 - A - B ",
                    "31-ATELIER \N{BICYCLE} SUD",
                    "COURT",
                    None,
                )
            ),
            "address": chance.choice(("", '2, place "Haute"', None)),
            "position": chance.choice(
                ({"lon": 1.25, "lat": 43.5}, {"lon": -1.0}, None)
            ),
            "bike_stands": 20,
            "available_bike_stands": chance.choice((9, 9, None)),
            "available_bikes": 4,
            "status": chance.choice(("OPEN", "CLOSED")),
            "last_update": chance.choice(
                [_generate_timestamp_text(chance, fetched_at)] * 8 + ["soon", None]
            ),
            "unexpected": [1],
        }
        records.append(
            {field: value for field, value in record.items() if chance.random() < 0.95}
        )
    body = make_feed_response(*records, total_count=6)
    return chance.choice(
        [body] * 12
        + [body[:-9], None, "<html>busy</html>", '{"error": "quota"}', f"[{body}]"]
    )


def _generate_poll_pages(chance: random.Random):
    for page_id in range(150):
        fetched_at = START + timedelta(
            days=DAYS + 3, minutes=20 * page_id, microseconds=page_id
        )
        yield page_id, fetched_at, _generate_response_body(chance, fetched_at)


def _generate_station_pages(chance: random.Random):
    for page_id in range(60):
        fetched_at = START + timedelta(
            days=DAYS, hours=5 * (page_id // 4), seconds=chance.randrange(2)
        )
        yield page_id, page_id // 4, fetched_at, chance.choice(
            (0, 3)
        ), _generate_response_body(chance, fetched_at)


def _generate_requests(chance: random.Random):
    stations = (
        [BUSY] * 8
        + [None] * 8
        + [1, 2, 6, HUGE, ONLY_NULLS, NULLS_IN_TRAINING, JUST_SHORT, 404]
    )
    patterns = [
        "gare",
        "écluse",
        "ecluse",
        "march",
        "^ quai",
        r"\(nord\)",
        "parc|foire",
        "",
        "[",
        "nulle part",
    ]
    edge_case_dates = [
        "2023-02-30",
        "2023-1-5",
        " 2023-11-20",
        "20/11/2023",
        None,
        "2038-04-26",
        "1999-12-25",
        "2024-03-31",
    ]
    for request_id in range(400):
        station = chance.choice(stations)
        pattern = (
            chance.choice(patterns)
            if (station is None) == (chance.random() < 0.9)
            else None
        )
        target_date = (
            chance.choice(edge_case_dates)
            if chance.random() < 0.25
            else f"2023-11-{chance.randint(10, 20)}"
        )
        hour = chance.choice((None, None, -1, 24, *range(0, 24, 2), 23))
        row = (
            request_id,
            START + timedelta(days=DAYS, minutes=17 * request_id),
            station,
            pattern,
            target_date,
            hour,
        )
        yield from [row] * chance.choice((1, 1, 1, 3))


def _generate_searches(chance: random.Random):
    terms = [
        "",
        " ",
        None,
        "é",
        "ECLUSE",
        "march",
        "#7",
        "#-3",
        "%",
        "_",
        "(",
        ".",
        "\\",
    ]
    terms += ["œuvre (NORD) (#-3)", "x" * 300]
    return ((search_id, START, chance.choice(terms)) for search_id in range(120))


def _generate_weather(chance: random.Random):
    for hour in range(24 * (DAYS - 3)):
        if chance.random() < 0.97:
            temperature = chance.choice([round(chance.gauss(14, 6), 1)] * 20 + [None])
            yield START + timedelta(hours=hour), temperature, chance.choice(
                (0.0, 0.0, 0.0, 0.0, 0.1, 2.5, None)
            )


def _generate_school_breaks(_: random.Random):
    yield 1, "spring", date(2023, 4, 22), date(2023, 5, 8)
    yield 2, None, date(2023, 5, 1), date(2023, 5, 12)
    yield 3, "autumn", date(2023, 10, 21), date(2023, 11, 5)
    yield 4, "reversed", date(2023, 7, 9), date(2023, 7, 1)
