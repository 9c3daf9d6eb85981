"""Test data builders. All names, titles and deliberately malformed lines are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trackmart.functions.times import epoch_ms
from trackmart.schemas import CSV_FIELDS, LOG_FIELDS
from trackmart.sources.dataset import AUDIT_TABLES, TYPED_TABLES, table_path

FIRST_DAY = date(2024, 12, 2)
_LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "line": "string"}
_COLUMNS = {
    **{name: spec.columns for name, spec in (TYPED_TABLES | AUDIT_TABLES).items()},
    "log_lines": _LINE_COLUMNS,
    "csv_lines": _LINE_COLUMNS,
    "song_files": {"file_path": "string", "content": "string"},
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def _arrow_table(table_name: str, rows) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in _COLUMNS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write a data directory of Parquet tables. Omitted tables are empty and omitted columns are null."""
    for table_name in _COLUMNS:
        pq.write_table(
            _arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(folder), table_name),
        )
    return str(folder)


def make_table_df(spark, table_name: str, rows):
    """Build a DataFrame from dict rows using the schema of the named data directory table."""
    return spark.createDataFrame(_arrow_table(table_name, rows))


def make_events(*overrides: dict) -> list[dict]:
    """Build play events in arrival order, applying each dict of overrides to the default values."""
    defaults = {
        "log_date": FIRST_DAY,
        "page": "NextSong",
        "user_id": 1,
        "session_id": 1,
        "ts": epoch_ms(FIRST_DAY),
    }
    return [
        {"arrival_id": n, "item_in_session": n, **defaults, **override}
        for n, override in enumerate(overrides)
    ]


def make_activity_log(spark, *overrides: dict):
    """Build an activity log DataFrame from the events returned by `make_events`."""
    return make_table_df(spark, "activity_log", make_events(*overrides))


def write_files(folder: Path, files: dict[str, str]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content.encode())
    return str(folder)


def extract_archive(data_dir: str, archive: str, folder: Path) -> str:
    """Extract an archive table from a data directory into individual files."""
    rows = pq.read_table(table_path(data_dir, archive)).to_pylist()
    files: dict[str, str] = {}
    for row in sorted(rows, key=lambda row: row.get("line_no", 0)):
        files[row["file_path"]] = files.get(row["file_path"], "") + row.get(
            "content", f"{row.get('line')}\n"
        )
    return write_files(folder, files)


def generate_edge_case_tables(
    seed: int, num_events: int = 2500
) -> dict[str, list[dict]]:
    """Generate low-cardinality tables so that ties, duplicates, nulls and boundary values are frequent."""
    rng = random.Random(seed)
    catalog = _generate_catalog(rng)
    events = _generate_events(rng, catalog, num_events)
    return {
        "activity_log": events,
        "song_catalog": catalog,
        "log_lines": _log_lines(rng, events),
        "csv_lines": _generate_csv_lines(rng, events),
        "song_files": _generate_song_files(rng, catalog),
        **_stored(rng, catalog, events),
    }


def _inject_nulls(rng: random.Random, row: dict, null_rate: float = 0.04) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _random_spelling_variant(rng: random.Random, text: str | None) -> str | None:
    if text is None or rng.random() < 0.85:
        return text
    decomposed = unicodedata.normalize("NFD", text)
    return rng.choice(
        [
            text.upper(),
            f" {text}",
            text.replace(" ", "  "),
            decomposed,
            text[1:],
            f"{text}x",
        ]
    )


def _generate_catalog(rng: random.Random) -> list[dict]:
    names = [
        "Tavrith Ensemble",
        "Émile Ó",
        'The "Quoted", Band',
        "back\\slash",
        "",
        "null",
    ]
    names += [
        "𝄞 Clef",
        "～ Wave",
        "1:2",
        *(f"Act {letter}" for letter in "ABCDEFGHIJKL"),
    ]
    titles = ["Lanterns Over Velmora", "Café Noir", "a", "b", "ab", "", "null", "aab"]
    titles += ["𝄞", "～", "é" * 129, "Two  Spaces"]
    durations = [
        187.3171,
        218.93175,
        218.9318,
        218.93179,
        200.5,
        200.002,
        0.0,
        0.4,
        1800.0,
        999999.99995,
        2.5e8,
    ]
    coordinates = [-90.045, -90.6, 35.145, 0.0, -0.004, 1e9]
    records: list[dict] = []
    for record_id in rng.sample(range(1, 1000), 150):
        artist_index = rng.randrange(len(names))
        new_record = {
            "num_songs": 1,
            "artist_id": f"AR{artist_index + rng.choice([0, 0, 0, 0, 0, 0, 0, 0, 1, 100])}",
            "artist_latitude": rng.choice(coordinates),
            "artist_longitude": rng.choice(coordinates),
            "artist_location": rng.choice(["", "Velmora, XV"]),
            "artist_name": _random_spelling_variant(rng, names[artist_index]),
            "song_id": f"SO{rng.randrange(110)}",
            "title": rng.choice(titles),
            "duration": rng.choice(durations),
            "year": rng.choice([0, -5, 7, 1999, 2000]),
        }
        is_duplicate = records and rng.random() < 0.15
        records.append(
            {
                **(
                    rng.choice(records)
                    if is_duplicate
                    else _inject_nulls(rng, new_record)
                ),
                "record_id": record_id,
            }
        )
    return records


def _generate_events(
    rng: random.Random, catalog: list[dict], num_events: int
) -> list[dict]:
    user_ids = [10] * 14 + [-5, 0, 2**53 + 1, *range(20, 45)]
    pages = ["NextSong"] * 12 + [
        "Upgrade",
        "Upgrade",
        "Submit Upgrade",
        "Home",
        "Error",
        "nextsong",
    ]
    events: list[dict] = []
    for arrival_id in rng.sample(range(-1000, 10**11), num_events):
        record = rng.choice(catalog)
        day_offset = rng.choice([0, 1, 2, 6, 7, 13, 14, 27, 28, 28, 29, 29, 30, 35, 41])
        new_event = {
            "artist": _random_spelling_variant(rng, record["artist_name"]),
            "auth": "Logged In",
            "first_name": rng.choice(["Ann", "Anna", "", " Bo "]),
            "gender": rng.choice(["F", "M", "unknown"]),
            "item_in_session": rng.choice(
                [*range(12), -1, 65535, 65536, 200000, 2**31 - 1]
            ),
            "last_name": "Lee",
            "length": round(
                (record["duration"] or 0)
                + rng.choice([0, 0, 0, 0, 0, 0.25, 2, -1.99999]),
                5,
            ),
            "level": rng.choice(["free", "free", "paid", "unknown", ""]),
            "location": rng.choice(["Velmora, XV", "Quesh, ZG", ""]),
            "method": "PUT",
            "page": rng.choice(pages),
            "registration": 1704188289484.0,
            "session_id": rng.choice(
                [182, 338, 2**40, -3, *range(day_offset, day_offset + 4)]
            ),
            "song": _random_spelling_variant(rng, record["title"]),
            "status": 200,
            "ts": epoch_ms(FIRST_DAY + timedelta(day_offset))
            + rng.choice([-1, 0, 1, 2, 3, 12, 24, 36, 47]) * 1_800_000
            + rng.choice([0, 0, -1, 1, 100_001, 200_000]),
            "user_agent": rng.choice(['"Skiffel/6.0"', "Skiffel/7.0"]),
            "user_id": rng.choice(user_ids),
        }
        event = (
            rng.choice(events)
            if events and rng.random() < 0.1
            else _inject_nulls(rng, new_event)
        )
        log_date = FIRST_DAY + timedelta(day_offset + rng.choice([0, 0, 0, 1, 15]))
        events.append({**event, "arrival_id": arrival_id, "log_date": log_date})
    return events


def _to_line_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_json_line(
    rng: random.Random, record: dict, numeric_keys: list[str]
) -> str:
    if rng.random() < 0.1:
        edge_case_values = ["", "12", "8.0", "1.7E+3", 2.5, "n/a", True, [1], "9" * 20]
        record = {**record, rng.choice(numeric_keys): rng.choice(edge_case_values)}
    if rng.random() < 0.03:
        record = {
            key.upper() if rng.random() < 0.2 else key: value
            for key, value in record.items()
        }
    line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    malformed_lines = [
        "",
        " \t",
        "[]",
        "null",
        "17",
        line[:-9],
        line + line,
        f"{line} x",
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.06 else line


def _log_lines(rng: random.Random, events: list[dict]) -> list[dict]:
    clients = [
        None,
        "web",
        {"app": {"version": 4}, "flags": []},
        {"app": [], "flags": [None]},
        {"flags": ["hifi", 2]},
    ]
    files: dict[str, list[str]] = {}
    for event in events:
        record = {field.source: event[field.column] for field in LOG_FIELDS} | {
            "client": rng.choice(clients)
        }
        suffix = rng.choice(["000.json", "000.json", "001.json", "001.json.tmp"])
        path = f"log_data/{event['log_date']:%Y/%m/%Y-%m-%d}-events-{suffix}"
        files.setdefault(path, []).append(
            _generate_json_line(
                rng, record, ["userId", "ts", "itemInSession", "status"]
            )
        )
    return _to_line_rows(files)


def _generate_csv_lines(rng: random.Random, events: list[dict]) -> list[dict]:
    header = ",".join(field.source for field in CSV_FIELDS)
    files: dict[str, list[str]] = {}
    for event in events:
        values = [event[field.column] for field in CSV_FIELDS]
        if rng.random() < 0.1:
            values[rng.choice([4, 6, 14, 15, 16])] = rng.choice(
                ["", "4.0", "1.73312E+12", "2.5", "n/a"]
            )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(values)
        line = buffer.getvalue()
        if rng.random() < 0.05:
            line = rng.choice(
                ["", "  ", header, f"{line},extra", line[: len(line) // 2]]
            )
        files.setdefault(
            f"event_data/{event['log_date']}-events-000.csv", [header]
        ).append(line)
    return _to_line_rows(files)


def _generate_song_files(rng: random.Random, catalog: list[dict]) -> list[dict]:
    def generate_content() -> str:
        num_lines = rng.choice([0, 1, 1, 1, 1, 2])
        lines = [
            _generate_json_line(rng, rng.choice(catalog), ["year", "num_songs"])
            for _ in range(num_lines)
        ]
        return (
            rng.choice(["", "", "\n"])
            + "\n".join(lines)
            + rng.choice(["", "\n", "\n\n"])
        )

    extensions = [".json"] * 12 + [".txt", ".json.bak"]
    paths = (
        f"song_data/{rng.choice('AB')}/TR{n}{rng.choice(extensions)}"
        for n in range(220)
    )
    return [{"file_path": path, "content": generate_content()} for path in paths]


def _stored(
    rng: random.Random, catalog: list[dict], events: list[dict]
) -> dict[str, list[dict]]:
    def round_duration(seconds: float | None) -> Decimal | None:
        return (
            Decimal(repr(seconds)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if seconds and seconds < 1e5
            else None
        )

    def deduplicate_by_key(rows, key: str) -> list[dict]:
        return list({row[key]: row for row in rows if row[key] is not None}.values())

    def generate_foreign_keys() -> dict[str, str]:
        return {
            "song_id": f"SO{rng.randrange(120)}",
            "artist_id": f"AR{rng.randrange(40)}",
        }

    songs = (
        {**record, "duration": round_duration(record["duration"])}
        for record in catalog[:90]
    )
    artists = (
        {"artist_id": record["artist_id"], "name": record["artist_name"]}
        for record in catalog[:40]
    )
    plays = [
        {
            **_inject_nulls(rng, {**rng.choice(events), **generate_foreign_keys()}),
            "songplay_id": hashlib.md5(str(rng.randrange(400)).encode()).hexdigest(),
            "start_time": datetime(2024, 3, 10, 2, 30)
            + timedelta(days=rng.choice([0, 1, 7, 8, 29])),
            "user_id": rng.randrange(15, 50),
        }
        for _ in range(500)
    ]
    return {
        "stored_plays": plays + plays[:80],
        "stored_users": deduplicate_by_key(events[:25], "user_id"),
        "stored_songs": deduplicate_by_key(songs, "song_id"),
        "stored_artists": deduplicate_by_key(artists, "artist_id"),
    }
