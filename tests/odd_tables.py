"""Small tables of edge-case rows. All data, including the corrupt lines, is synthetic."""

import datetime as dt
import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq

from slumpcast.sources.catalog import SCHEMAS

ARROW_TYPES = {
    "double": pa.float64(),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

DESCRIPTIONS = [
    "Game ID",
    "Event Number",
    "batter",
    "Pitcher",
    "Pitch Sequence",
    "pitcher hand",
    "Batted-Ball Type",
    "Fielded-By",
    "Hit Location",
    "EVENT TYPE",
    "Hit Value",
    "Inning",
    "Batting Team",
    "Scorer Note",
]
LISTING = list(enumerate(DESCRIPTIONS, start=1))[::-1]

GLOSSARY = [
    (9, 2, "out"),
    (1, 2, "so"),
    (2, 3, "so"),
    (3, 4, "SO"),
    (4, 5, "so "),
    (5, None, "so"),
    (6, 6, "so"),
    (10, 6, None),
    (7, 7, "cs"),
    (8, 20, 'hit, "clean"'),
    (11, 21, "NA"),
    (12, 22, ""),
]

# The last two values sort differently in code point order and UTF-16 order.
BATTERS = ["ann", "Ann", " ann", "ann ", "", "NA", "bø", None, "Ａ", "\U0001f9e2"]
PLACEHOLDER = "unknown"

UNDATED_IDS = [
    None,
    "",
    "AAA",
    "AAA2010040",
    "AAA2010045 0",
    "AAA2010045T0",
    "AAA201013010",
    "AAA201102290",
    "AAA2O1004050",
    "AAA2010-4-50",
    "AAA+01004050",
    "AAA000001010",
    "AAA２０１００４０５0",
]

ONE_LINE_NOTES = [
    None,
    None,
    "",
    "nan",
    ' a, "b" ',
    "back\\slash\\",
    '"',
    "#1 ⚾",
    "a\0b",
]
NOTES = [*ONE_LINE_NOTES, "two\nlines", "two\r\nlines\r", "game_id"]
LONG_NOTE = 'a "long", note ' * 2_000


def _generate_play(rng, game_id, notes):
    return (
        game_id,
        rng.choice([None, *range(1, 9)]),
        PLACEHOLDER if rng.random() < 0.4 else rng.choice(BATTERS),
        rng.choice(["pat", "Pat", "", "ann", None]),
        rng.choice(["BBX", "", None]),
        rng.choice(["R", "l", "?", None]),
        rng.choice(["G", "", None]),
        rng.choice([0, 5, None]),
        rng.choice(["7", "8XD", "N/A", None]),
        rng.choice([2, 3, 3, 4, 5, 6, 7, 7, 20, 21, 22, 99, None]),
        rng.choice([0, 0, 0, 1, 1, 2, 3, 4, 5, -1, None]),
        rng.choice([1, 2, None]),
        rng.choice(["AAA", "aaa", None]),
        rng.choice(notes),
    )


def _generate_season(rng, year, notes):
    days = ["0101", "0228", "0405", "0406", "0704", "0705", "0930", "1231"]
    daily_games = [("ZZZ", 0), ("Añ⚾", 1), ("Añ⚾", 2)]
    game_ids = [
        f"{team}{year}{day}{number}" for day in days for team, number in daily_games
    ]
    return [
        _generate_play(rng, game_id, notes)
        for game_id in game_ids
        for _ in range(rng.randint(1, 20))
    ]


def csv_line(values):
    """Format the values as one CSV record of a play file."""

    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(map(format_field, values))


def _generate_lines(rng):
    lines = [
        (f"all{year}.csv", csv_line(play))
        for year in range(2010, 2017)
        for play in _generate_season(rng, year, ONE_LINE_NOTES)
    ]
    template = '"AAA201104050",{},"ann",NULL,"NaN",R,N/A,"3",nan,20,1,1, AAA ,'
    valid_ints = [
        "1",
        '"2"',
        "-0",
        "007",
        "2147483647",
        "-2147483648",
        "NA",
        '"NA"',
        '""',
    ]
    invalid_ints = ["x", "1.5", "1.", "+1", " 1", "1 ", "1e3", "2147483648", "-", "١"]
    edge_case_lines = [
        *(template.format(value) for value in valid_ints + invalid_ints),
        *(
            csv_line(_generate_play(rng, game_id, ONE_LINE_NOTES))
            for game_id in [*UNDATED_IDS, "OLD000101010"]
        ),
        *(
            template.format(1) + suffix
            for suffix in [",", ",", '"open', 'in"side', '"a"b']
        ),
        template.format(1) + csv_line([LONG_NOTE]),
        *["", "", " ", '"AAA201104050",1', csv_line(DESCRIPTIONS)],
    ]
    for file_name in ("all2012.csv", "all2017.csv", "all2012.csv.bak"):
        lines += [(file_name, line) for line in edge_case_lines]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_corrections(rng, plays):
    corrections = []
    for correction_id in range(150):
        game_id, event_number = rng.choice(plays[::7])[:2]
        issued_at = dt.datetime(2020, 1, rng.randint(1, 3), tzinfo=dt.UTC)
        operation = rng.choice(["put", "put", "delete", "DELETE"])
        values = (
            [None] * 12
            if operation == "delete"
            else _generate_play(rng, game_id, NOTES)[2:]
        )
        corrections.append(
            (
                correction_id,
                issued_at,
                operation,
                game_id,
                rng.choice([event_number, 77]),
                *values,
            )
        )
    corrections.append((150, issued_at, "delete", "ONE201406010", 1, *[None] * 12))
    return corrections + corrections[::10]


def _generate_order_lines(rng):
    def random_ship_date():
        year = rng.choice([1995, 1996, 1998, 1999, 2000])
        month = rng.choice([1, 6, 12])
        return dt.datetime(
            year, month, rng.choice([1, 2, 15, 30]), rng.choice([0, 23]), 59
        )

    return [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, -1, 2, 10, 10, 10]),
            rng.choice(["A", "A", "A", "R", "N", "a", None]),
            random_ship_date() if rng.random() < 0.95 else None,
        )
        for _ in range(2_000)
    ]


def _generate_user_events(rng):
    def random_event_time():
        year, month = rng.choice([(2023, 12), (2024, 1), (2024, 2)])
        return dt.datetime(year, month, rng.randint(1, 29), rng.choice([0, 23]), 59)

    values = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        0.1,
        0.2,
        0.3,
        0.004,
        -1.999,
    ]
    return [
        (
            rng.choice([None, -1, 2, 10, 10, 10, rng.randrange(100)]),
            random_event_time() if rng.random() < 0.95 else None,
            rng.choice(values),
        )
        for _ in range(600)
    ]


def build_tables(seed=7):
    """Generate rows for every table. Plays omit 2012, and over a third belong to one batter."""
    rng = random.Random(seed)
    plays = [
        play
        for year in (2010, 2011, 2013, 2014, 2015)
        for play in _generate_season(rng, year, NOTES)
    ]
    plays += [
        _generate_play(rng, game_id, NOTES)
        for game_id in [*UNDATED_IDS, "A0A201403310", "A0A20140331"] * 3
    ]
    plays += [
        _generate_play(rng, "A0A201403310", [LONG_NOTE]),
        *plays[::25],
        *plays[:1] * 30,
    ]
    plays.append(
        ("ONE201406010", 1, "one play only", *_generate_play(rng, None, NOTES)[3:])
    )
    plays.append(("OLD158210100", 1, "ann", *_generate_play(rng, None, NOTES)[3:]))
    rng.shuffle(plays)

    archive_plays = _generate_season(rng, 2008, NOTES) + [
        _generate_play(rng, game_id, NOTES) for game_id in UNDATED_IDS
    ]
    labels = ["so", "SO", "so ", "out", None]
    roster_entries = [
        (
            year,
            player,
            rng.choice(["AAA", "ZZZ"]),
            rng.choice(["R", None]),
            rng.choice([25, None]),
        )
        for year in (2010, 2012, 2014)
        for player in ["ann", "Ann", "", "never bats"]
        for _ in range(rng.randint(0, 3))
    ]
    return {
        "plays": plays,
        "play_lines": _generate_lines(rng),
        "column_listing": LISTING,
        "event_glossary": GLOSSARY,
        "archive_plays": [
            (
                p[0],
                p[12],
                p[11],
                p[1],
                p[3],
                p[2],
                rng.choice(labels),
                p[10],
                "scorebook",
            )
            for p in archive_plays
        ],
        "play_corrections": _generate_corrections(rng, plays),
        "rosters": [
            (entry_id, *entry) for entry_id, entry in enumerate(roster_entries)
        ][::-1],
        "lineitem": _generate_order_lines(rng),
        "events": _generate_user_events(rng),
    }


def add_stable_entities(tables):
    """Add batters and suppliers with stable yearly volumes to give models a learnable signal."""
    rng, plays, line_items = random.Random(11), [], []
    for year, entity_id in itertools.product(range(2010, 2017), range(60)):
        for day_offset in range(5 + entity_id // 2 + rng.randint(0, 3)):
            day = dt.datetime(year, 4, 1) + dt.timedelta(day_offset)
            for _ in range(1 + entity_id // 20):
                game_id, event_number, _, *rest = _generate_play(
                    rng, f"REG{day:%Y%m%d}0", ONE_LINE_NOTES
                )
                plays.append((game_id, event_number, f"regular {entity_id}", *rest))
                line_items.append((None, 100 + entity_id, rng.choice("AAR"), day))
    play_lines = [
        (-n, f"all{play[0][3:7]}.csv", csv_line(play))
        for n, play in enumerate(plays, 1)
    ]
    extra_rows = {"plays": plays, "play_lines": play_lines, "lineitem": line_items}
    return {name: rows + extra_rows.get(name, []) for name, rows in tables.items()}


def arrow_table(name, rows):
    """Convert the rows to an Arrow table using the catalog schema of table ``name``."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(folder, tables):
    """Write every catalog table to ``folder`` as Parquet; any missing from ``tables`` is empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
