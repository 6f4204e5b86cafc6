"""Small synthetic input tables with edge-case rows and malformed lines."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pairwell.sources.tables import SCHEMAS

GUEST, HIT = 7, 317
LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)

_YEAR_START = datetime(2024, 1, 1)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}
_USERS = [GUEST, 0, -3, LARGEST_ID, SMALLEST_ID, *range(100, 135)]
_FILMS = [HIT, 0, -1, LARGEST_ID, SMALLEST_ID, *range(10, 24)]
_EDGE_CASE_PREFS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, -0.0, 7.0]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_CODES = ["", "A", "a ", "é", "é", "x,y", "p:q", "～", "\U0001f34e"]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows of the input table ``name`` as one Parquet file."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables to ``output_dir``; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(output_dir)


def write_lines(path: Path, lines: list[str]) -> None:
    """Write ``lines`` to a UTF-8 text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, with nulls, duplicates, extreme IDs and hot keys covering a third of rows."""
    rng = random.Random(seed)
    return {
        "ratings": _ratings(rng),
        "test_ratings": _generate_test_ratings(rng),
        "rating_changes": _generate_changes(rng),
        "rating_lines": _number_lines(_generate_rating_lines(rng)),
        "transaction_lines": _number_lines(_generate_transaction_lines(rng)),
        "baskets": _baskets(rng),
        "watched_itemsets": list(enumerate(_generate_watched_itemsets())),
    }


def _skewed_choice(rng: random.Random, values: list, null_rate: float = 0.02):
    """Sample a value, picking the first about a third of the time and None with probability ``null_rate``."""
    if rng.random() < null_rate:
        return None
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_rating(rng: random.Random) -> tuple:
    pref = (
        rng.choice(_EDGE_CASE_PREFS) if rng.random() < 0.1 else rng.randint(1, 10) / 2
    )
    return _skewed_choice(rng, _USERS), _skewed_choice(rng, _FILMS), pref


def _random_timestamp(rng: random.Random) -> datetime:
    return _YEAR_START + timedelta(
        days=rng.randrange(0, 366, 7), hours=rng.choice([0, 23])
    )


def _ratings(rng: random.Random) -> list[tuple]:
    delays = [timedelta(0)] * 5 + [
        timedelta(hours=168, microseconds=offset) for offset in (0, 1)
    ]
    chain_ratings = [
        (900 + i, 500 + i + offset, 3.0) for i in range(9) for offset in (0, 1)
    ]
    isolated_ratings = [(950, 600, 2.5)]
    rows = []
    for rating in [
        *(_random_rating(rng) for _ in range(600)),
        *chain_ratings,
        *isolated_ratings,
    ]:
        event_time = _random_timestamp(rng)
        rated_at = (
            event_time
            if rng.random() < 0.95
            else rng.choice([None, datetime(1970, 1, 1)])
        )
        rows.append((*rating, rated_at, event_time + rng.choice(delays)))
    for user_id in range(200, 212):
        film_sequence = [
            (700 + i, _YEAR_START + timedelta(days=95 * i + user_id % 3))
            for i in range(3)
        ]
        rows += [
            (user_id, film_id, 4.5, event_time, event_time)
            for film_id, event_time in film_sequence
        ]
    return rng.sample(rows, len(rows)) + rows[:30]


def _generate_test_ratings(rng: random.Random) -> list[tuple]:
    cold_start = [(990, HIT, 4.0), (100, 999, 5.0), (991, 998, 4.5), (950, HIT, 4.0)]
    rows = [
        (*rating, _random_timestamp(rng))
        for rating in [*(_random_rating(rng) for _ in range(120)), *cold_start]
    ]
    return rows + rows[:10]


def _generate_changes(rng: random.Random) -> list[tuple]:
    operations = ["upsert"] * 6 + ["delete"] * 5 + ["UPSERT", "delete ", None]
    changes = [(rng.choice(operations), *_random_rating(rng)) for _ in range(150)]
    changes += [
        ("delete", 904, 504, None),
        ("delete", 950, 600, None),
        ("upsert", 992, 997, 1.0),
    ]
    rows = [
        (
            change_id,
            *change,
            _YEAR_START + timedelta(days=366, seconds=rng.randrange(4)),
        )
        for change_id, change in enumerate(changes)
    ]
    return rng.sample(rows, len(rows)) + rows[:15]


def _generate_rating_lines(rng: random.Random) -> list[str]:
    lines = [
        rng.choice(["\t", ",", "::"]).join(map(str, _random_rating(rng)))
        for _ in range(250)
    ]
    parseable = [
        "007::+10:: 4e0 ::note",
        "1,11\t-.5",
        "1::12::7.",
        "2,11,3," + "x" * 3000,
    ]
    malformed = [
        "",
        "   ",
        "user,item,pref",
        "1::10",
        "1::10::",
        " 1,2,3",
        "1,2,1e999",
        '"1",2,3',
    ]
    return [
        *lines,
        *parseable,
        *malformed,
        f"{2**63},1,1",
        "١,2,3",
        "1:::2::3",
        *lines[:20],
    ]


def _generate_transaction_lines(rng: random.Random) -> list[str]:
    lines = []
    for i in range(90):
        common = [f"c{index}" for index in range(9) if rng.random() < 0.988]
        infrequent = [code for code in _EDGE_CASE_CODES[:-2] if rng.random() < 0.3]
        borderline = [code for code in _EDGE_CASE_CODES[-2:] if rng.random() < 0.87]
        items = common + infrequent + borderline + ["twice"] * (2 * (i % 2))
        tid = _skewed_choice(rng, ["T0", f"T{i}"], 0)
        lines.append(" ".join([tid, *rng.sample(items, len(items))]))
    return [*lines, "", "T91", f" {lines[0]}  ", f"{lines[1]}\tc1", lines[2]]


def _baskets(rng: random.Random) -> list[tuple]:
    itemsets = [
        ["milk", "tea", "jam", "rye"],
        ["ham", "egg"],
        _EDGE_CASE_CODES[-3:],
        ["", "A"],
    ]
    rows = []
    for i in range(360):
        event_time = _random_timestamp(rng)
        codes = [
            code for code in _skewed_choice(rng, itemsets, 0) if rng.random() < 0.85
        ]
        codes += rng.choices(
            [None, "milk", *_EDGE_CASE_CODES, f"own-{i % 40}"], k=rng.randrange(3)
        )
        codes += ["fir", "wax"] * (event_time.month > 10)
        tid = _skewed_choice(rng, ["B0", *[f"B{i // 2}"] * 9])
        sold_at = event_time if rng.random() < 0.97 else None
        rows.append(
            (
                tid,
                codes,
                _skewed_choice(rng, [1, 2, 3, -4]),
                sold_at,
                event_time + timedelta(days=2),
            )
        )
    large_basket = [f"own-{i}" for i in range(45)] + itemsets[0]
    return (
        rows
        + rows[:12]
        + [
            ("L", codes, 9, _YEAR_START, _YEAR_START)
            for codes in (large_basket, None, [], [None])
        ]
    )


def _generate_watched_itemsets() -> list[list | None]:
    itemsets = [
        ["tea", "milk"],
        ["milk", None, "tea", "tea"],
        ["rye", "jam", "tea", "milk"],
        [""],
    ]
    return [
        *itemsets,
        None,
        [],
        [None],
        ["unknown"],
        ["milk", "unknown"],
        _EDGE_CASE_CODES[-3:],
        _EDGE_CASE_CODES,
    ]


def _number_lines(lines: list[str]) -> list[tuple]:
    return [
        (line_number, f"file-{line_number % 7 // 3}", line)
        for line_number, line in enumerate(lines, 1)
    ]
