"""Randomly generated input tables with edge-case values that tend to break jobs.

All data is synthetic, including the messages and the deliberately malformed lines.
"""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")

COUNTRIES = ["Veldora"] * 8 + [
    "Téravie",
    "Korr/Venn",
    "Unknown",
    "unknown",
    "",
    " ",
    "\t",
    None,
]
COUNTRIES += ["\u00a0", "\u2007", "\u3000\x1c", "\x85"]
DATES = [
    "1950",
    "1961-04",
    "1970-05-06",
    "1980-13",
    "19xx",
    "1980 ",
    "1980\n",
    "１９８０",
    "",
    " ",
]
DATES += [
    "0000",
    "0001",
    "1900-02-29",
    "2000-02-29",
    "1582-10-10",
    "1999-1-1",
    None,
    None,
]
STYLES = [
    "Deep Thrum",
    "Neo-Drift",
    "Deep Deep",
    "Drift",
    "drift",
    "Hush'n'Hum",
    "Others",
    "",
]
STYLES += [None, "Unknown", "\U0001d400", "Ａ", *(f"Style {i}" for i in range(12))]
WORDS = [
    "Night",
    "Night",
    "River",
    "Blue",
    "Live",
    "night",
    "Night's",
    "Nightfall",
    "NIGHT",
]
WORDS += ["Café", "Cafe\u0301", "½", "\U0001d400", "Ａ", "a_b"]
YEARS = [
    None,
    0,
    -5,
    1899,
    1900,
    1969,
    1970,
    1990,
    1990,
    1995,
    1999,
    2000,
    2009,
    2010,
    2**31 - 1,
]
TOKENS = [
    "love",
    "LOVE",
    "hate",
    ":)",
    ":-)",
    ":(",
    ":-(",
    "love!",
    "joy",
    "#",
    "#Ä",
    "#others",
]
TOKENS += ["love\u00a0hate", "rain", "sun", *(f"#tag{i}" for i in range(14))]
PERFORMER_COLUMNS = ["country", "gender", "type", "born", "died", "styles"]

NAMES = [
    "",
    "The",
    "...",
    "a, b",
    'say "hi"',
    "The Band",
    "Band, The",
    "the band",
    "\U0001d400",
]
NAMES += [
    "Ａ",
    *(f"The {a} {b} Band" for a, b in itertools.product("ABCDEFGH", "VWXYZ")),
]
STATIONS = ["fr1", "fr2", "us1", "lower", "blank", "nowhere", ""]


def build_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "performers": [_performer(rng, name) for name in NAMES],
        "albums": _albums(rng),
        "countries": [("Veldora",), ("Unknown",), (" ",)],
        "performer_writes": _writes(rng),
        "bulk_lines": _assign_line_ids(rng, _bulk_lines(rng)),
        "weather_station": _stations(rng),
        "raw_weather_data": _readings(rng),
        "sky_condition_lookup": [(0, "Clear"), (1, None), (9, "Hidden"), (2**40, "")],
        "weather_lines": _assign_line_ids(rng, _weather_lines(rng)),
        "unemployment_stats": _labour_years(),
        "unemployment_lines": _assign_line_ids(rng, _labour_lines(rng)),
        "messages": _messages(rng),
    }


def _performer(rng: random.Random, name: str | None) -> tuple:
    kind = rng.choice(["Person"] * 4 + ["Group", "Group", "person", "Orchestra", None])
    styles = rng.choice(
        [None, [], *(rng.choices(STYLES, k=size) for size in (1, 3, 5, 9, 14))]
    )
    gender = rng.choice(["Male", "Female", "", None])
    return (
        name,
        rng.choice(COUNTRIES),
        gender,
        kind,
        rng.choice(DATES),
        rng.choice(DATES),
        styles,
    )


def _albums(rng: random.Random) -> list[tuple]:
    performer_names = [
        *NAMES,
        None,
        "BAND the",
        "band",
        "A, V",
        "Nobody",
        "?!",
        *["The Band"] * 25,
    ]
    return [
        (
            " ".join([*rng.choices(WORDS, k=4), str(i // 2)]) + " " * (i % 2),
            rng.choice(performer_names),
            rng.choice(YEARS),
            rng.choice(COUNTRIES),
            rng.choice(["normal", None]),
            rng.choice(["Official", "Official", "official", "", None]),
        )
        for i in range(1500)
    ]


def _writes(rng: random.Random) -> list[tuple]:
    column_names = [*PERFORMER_COLUMNS, "name", "Country", "write_id", None]
    writes = [
        (
            write_id,
            *_performer(rng, rng.choice([*NAMES[:25], None, "New", "Newer", "Newest"])),
            rng.choice(
                [None, [], *(rng.choices(column_names, k=size) for size in (1, 2, 5))]
            ),
        )
        for write_id in [-(2**63), 2**63 - 1, *range(-40, 60)]
    ]
    return rng.sample(writes + writes[:20], len(writes) + 20)


def _bulk_lines(rng: random.Random) -> list[tuple[str, str]]:
    keys = [
        "",
        '""',
        " ",
        "NA",
        "007",
        '"a, b"',
        '"say ""hi"""',
        '""""',
        "#x",
        "back\\",
        '"a\nb"',
    ]
    keys += [f"key {i}" for i in range(40)] + ['"key 1"', '"' + 'x""' * 9000 + '"']
    texts = ["", '""', " x ", "null", '"x,y"', "é"]
    lists = [
        "",
        "[]",
        "['']",
        "['a']",
        "\"['a', 'b''c',  '','a']\"",
        "\"['x\"\"y', '''']\"",
    ]
    lists += [
        "[ ]",
        "['a',]",
        "\"['a' ,'b']\"",
        "[a]",
        "['a'b']",
        '"[' + "'s', " * 9000 + "'t']\"",
    ]
    numbers = ["", "0", "-0", "1990", '"12"', "-12.50", "999999", "1234567"]
    numbers += ["+1", "1e3", "1\n", "٣"]
    file_fields = {
        "performers.csv": [keys, *[texts] * 5, lists],
        "albums.csv": [texts, keys, numbers, *[texts] * 3],
        "stations.csv": [keys, *[texts] * 4, *[numbers] * 3],
        "countries.csv": [[*keys, "Veldora"]],
        "other.csv": [keys],
    }
    return [
        (name, _line(rng, fields))
        for name, fields in file_fields.items()
        for _ in range(150)
    ]


def _weather_lines(rng: random.Random) -> list[tuple[str, str]]:
    stations = [*STATIONS, '"fr1"', "new"]
    key_fields = [
        stations,
        ["2014", "0013"],
        ["02", "3", "03", "99"],
        ["1"],
        ["0", "24"],
    ]
    numbers = ["0", "9.9", "1.9", "-0.9", "290.0", "0.99999999", "999999.99"] * 9
    numbers += ["", "1234567", ".5", "5.", "NaN", "1\n"]
    return [
        (f"{i % 3}.csv", _line(rng, key_fields + [numbers] * 8)) for i in range(900)
    ]


def _labour_lines(rng: random.Random) -> list[tuple[str, str]]:
    integers = ["1", "-2", "999999999"] * 20 + ["1.0", "1234567890", ""]
    rates = ["8", "8.0", "8.25", "-0.0", "0"] * 8 + ["8.", "x"]
    fields = [
        ["1999", "01999", "-1", "2001", "Year"],
        integers,
        integers,
        rates,
        integers,
        rates,
    ]
    fields += [integers, integers, integers, rates, integers, ["", "a", '"a,b"', " "]]
    return [(f"{i % 7}.csv", _line(rng, fields)) for i in range(400)]


def _line(rng: random.Random, field_choices: list[list[str]]) -> str:
    line = ",".join(map(rng.choice, field_choices))
    malformed_lines = [
        "",
        line + ",",
        line + ",x",
        line.rpartition(",")[0],
        '"' + line,
        'x"' + line,
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.2 else line


def _assign_line_ids(rng: random.Random, lines: list[tuple[str, str]]) -> list[tuple]:
    ids = {
        rng.choice([-1, 1]) * rng.getrandbits(rng.choice([12, 24, 62]))
        for _ in lines * 2
    }
    return [
        (line_id, *line)
        for line_id, line in zip(rng.sample(sorted(ids), len(lines)), lines)
    ]


def _stations(rng: random.Random) -> list[tuple]:
    country_codes = dict(
        zip(STATIONS, ["FR", "FR", "US", "fr", "", None, "Unknown"], strict=True)
    )
    coords = [
        (None, None),
        (NAN, 0.0),
        (-99.999, -999.999),
        (90.0, 10.0),
        (90.0, -170.0),
    ]
    coords += [(0.0, 0.0)] * 7 + [
        (-0.0, 0.0),
        (10.0, 180.0),
        (10.0, -180.0),
        (-45.0, 100.0),
    ]
    for lat, lon, stddev in [
        (10, 179.8, 0.4),
        (10, -179.8, 0.4),
        (48, 2, 0.001),
        (48.2, 2, 0.5),
    ]:
        coords += [(rng.gauss(lat, stddev), rng.gauss(lon, stddev)) for _ in range(40)]
    coords += [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(15)]
    ids = [*STATIONS, *(f"s{i}" for i in range(len(coords)))]
    return [
        (key, None, country_codes.get(key), None, None, *coord)
        for key, coord in zip(ids, coords)
    ]


def _readings(rng: random.Random) -> list[tuple]:
    edge_case_times = [
        (2014, 4, 31, 0),
        (2014, 3, 1, 24),
        (2014, 13, 1, 0),
        (0, 3, 1, 0),
        (-1, 4, 1, 1),
    ]
    edge_case_times += [
        (10000, 3, 1, 0),
        (1, 1, 1, 0),
        (9999, 12, 31, 23),
        (2014, 3, 1, -1),
    ]
    edge_case_times += [(2**31 - 1, 5, 2**31 - 1, 0), (1582, 10, 10, 0)]
    rows = []
    for station in [*STATIONS, "unlisted"]:
        times = set(rng.sample(edge_case_times, 8))
        for time in (datetime(2014, 2, 25), datetime(1969, 12, 24)):
            for _ in range(150):
                time += timedelta(hours=rng.choice([1] * 10 + [2, 3, 5, 6, 7, 23, 24]))
                times.add((time.year, time.month, time.day, time.hour))
        rows += [(station, *time, *_measures(rng)) for time in sorted(times)]
    return rows


def _measures(rng: random.Random) -> tuple:
    def sample_measurement(typical_value: float, *edge_values: float) -> float | None:
        if rng.random() < 0.15:
            return rng.choice([None, NAN, INFINITY, -INFINITY, *edge_values])
        return round(typical_value, 1)

    return (
        sample_measurement(rng.gauss(1, 3), -999.9, -90.0, 60.0, 60.1, -0.0),
        sample_measurement(rng.gauss(-3, 3)),
        sample_measurement(rng.gauss(1013, 5), 0.0, 850.0, 1100.0),
        rng.choice([0, 180, 360, 361, -1, None]),
        sample_measurement(rng.uniform(0, 9), 120.0, -0.1),
        rng.choice([0, 1, 9, 12, 19, 2**40, None]),
        rng.choice(["Clear", "CLEAR", "", None]),
        sample_measurement(rng.choice([0.0, 0.0, 1.5]), -0.1),
        sample_measurement(0.0),
    )


def _labour_years() -> list[tuple]:
    rates = [8.0, 8.000001, None, 0.0, 9999999.0, 0.001, 12.345678901234567, -9.5]
    notes = itertools.cycle([None, "", "100%s"])
    return [
        (year, 1, None, 2.0, 3, 4.0, 5, 6, 7, rate, 8, next(notes))
        for year, rate in zip(
            [2**40, 10, -3, 9, 1999, 2000, 0, 100], rates, strict=True
        )
    ]


def _messages(rng: random.Random) -> list[tuple]:
    # The last two start times fall in the DST gap and DST overlap of the test session's time zone.
    start_times = [datetime(2014, 12, 31, 22, 50), datetime(2014, 12, 31, 23, 50)]
    start_times += [datetime(2015, 1, 1, 0, 50), datetime(1969, 12, 31, 23, 50)]
    start_times += [datetime(2014, 3, 9, 2, 10), datetime(2014, 11, 2, 1, 10)]
    rows = {}
    for _ in range(700):
        received_at = rng.choice(start_times) + timedelta(
            seconds=rng.choice([5, 60, 300]) * rng.randrange(6),
            microseconds=rng.choice([0, 0, 1, -1]),
        )
        delay = rng.choice([None, 0, 0, 1, 59, 60, 60.000001, -0.000001, 7200, -7200])
        posted_at = None if delay is None else received_at - timedelta(seconds=delay)
        sep = rng.choice([" ", "  ", "\t", "\n", "\x0b", "\x1c"])
        text = rng.choice(
            [None, "", *(sep + sep.join(rng.choices(TOKENS, k=8)) for _ in range(8))]
        )
        key = (rng.randrange(-50, 400), received_at)
        rows[key] = (
            key[0],
            rng.choice([None, *[0] * 10, *range(-5, 25)]),
            posted_at,
            received_at,
            text,
        )
    return [*rows.values(), *rng.sample(list(rows.values()), 50)]
