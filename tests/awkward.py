"""Small edge-case landed tables with key collisions, ties and deliberately corrupted values.

All data is synthetic. Keys have low cardinality so that most of them repeat, and each field is
occasionally replaced with one of the invalid or boundary values listed below.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from random import Random

LONG_NAME = "Lo" + "ng" * 700
NAMES = [
    *(
        "Anna",
        "Anne",
        "Ann",
        "Hanna",
        "Nana",
        "Bo",
        "B",
        "Ob",
        "Carl",
        "Karl",
        "Carol",
        "Robert",
    ),
    *(
        "Rupert",
        "Ashcraft",
        "Pfister",
        "Zoë",
        "Zoe\u0308",
        "Zoe",
        "Zo\U0001d4b6",
        "Zoｅ",
    ),
]
EDGE_CASE_NAMES = [
    *(
        "",
        " ",
        " ANNA ",
        "anna\t",
        "\tAnna",
        "Anna\u00a0",
        '"Anna"',
        'An"na',
        "An\\na",
        "Anna\\",
    ),
    *(
        '"',
        '""',
        "#Anna",
        "null",
        "NULL",
        "\\N",
        "ÉVA",
        "UNNAMED",
        LONG_NAME,
        LONG_NAME + "a",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "x",
        "0",
        "-0",
        "-5",
        "+70",
        "007",
        " 70 ",
        "70\t",
        "\t70",
        "70\x7f",
        "7 0",
        "70.0",
    ),
    *(
        "7e1",
        "70L",
        "+",
        "--7",
        "٧٠",
        "2147483647",
        "2147483648",
        "9223372036854775808",
    ),
]
EDGE_CASE_STATE_CODES = ["", "aa", " AA ", "ZZ", "A", "AA\t"]
EDGE_CASE_IDS = [
    None,
    "",
    "K",
    "KV",
    "KV0",
    "kv012001",
    " KV012001 ",
    "KV0120011",
    '#K,"V',
    "KV010000",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2001-02-29",
        "2000-02-29",
        "2001-13-01",
        "2001-8-1",
        "20010801",
        " 2001 -08-01",
    ),
    *(
        "-2001",
        "0999-12-31",
        "1582-10-10",
        "1000-01-01",
        "9999-12-31",
        "2001-04-01",
        "2001-08-01T",
    ),
]
EDGE_CASE_TIMES = [
    None,
    "",
    "2400",
    "2359",
    "0060",
    "600",
    " 0230 ",
    "06:00",
    "+600",
    "0001",
]
EDGE_CASE_LATITUDES = [
    None,
    "90N",
    "90.1N",
    "90.0S",
    "0.0S",
    "20.N",
    ".5N",
    "-20.0N",
    "20.0n",
    "1e1N",
]
EDGE_CASE_LONGITUDES = [
    None,
    "180E",
    "180.0W",
    "180.1W",
    "179.9E",
    " 0.5W ",
    "70.0 W",
    "70.0",
    "W",
]
EDGE_CASE_TYPES = [None, "", "hu", " HU ", "SS", "EX"]

STATES = [
    ("AA", "Upper Ash", "Ash."),
    ("BB", ' Birch, "Old" ', ""),
    ("CC", "Érable", "Ér."),
    ("DD", "", "D."),
    ("EE", "Upper Ash", "Ash."),
    ("FF", "Two\nLines\\", "T."),
]
STATE_CODES = ["AA", "AA", "BB", "CC", "DD"]
SEASONS = [1968, *range(1996, 2005)]
WINDS = [0, 20, 33, 34, 50, 63, 64, 82, 83, 95, 96, 112, 113, 136, 137, 160, -99]

# (state, ring number, vertices as latitude and longitude): overlapping, concave and island rings.
RINGS = [
    ("BB", 1, [(18.05, -72.05), (18.05, -69.05), (21.05, -69.05), (21.05, -72.05)]),
    (
        "AA",
        1,
        [
            (20.03, -70.51),
            (23.97, -70.02),
            (21.49, -68.53),
            (23.51, -66.04),
            (19.52, -66.53),
        ],
    ),
    ("AA", 2, [(17.13, -67.87), (17.91, -67.83), (17.57, -67.11)]),
    ("ZZ", 1, [(16.03, -73.97), (17.53, -73.91), (16.07, -71.03)]),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every landed table, guaranteeing only what its data contract requires."""
    rng = _RandomDataGenerator(seed)
    return {
        "state_list": STATES,
        "state_borders": RINGS,
        "name_lines": rng.redelivered(_generate_name_lines(rng)),
        "storm_tracks": rng.redelivered(_generate_storm_tracks(rng)),
        "track_archive_lines": rng.shuffled(_generate_archive_lines(rng)),
        "track_updates": rng.redelivered(_generate_track_updates(rng)),
        "name_revisions": rng.redelivered(_generate_name_revisions(rng)),
    }


class _RandomDataGenerator(Random):
    def mostly(self, default: object, edge_cases: Sequence) -> object:
        return self.choice(edge_cases) if self.random() < 0.07 else default

    def shuffled(self, rows: Iterator[tuple]) -> list[tuple]:
        all_rows = list(rows)
        return self.sample(all_rows, len(all_rows))

    def redelivered(self, rows: Iterator[tuple]) -> list[tuple]:
        return self.shuffled(row for row in rows for _ in range(self.mostly(1, [2, 3])))

    def observation(self) -> tuple[str, str, datetime]:
        """Return a random storm ID, name and observation time. Some storms span a year boundary."""
        storm_number = self.randint(1, 3)
        season = self.choice(SEASONS)
        storm_id = f"{self.choice(['KV', 'KV', 'SC'])}{storm_number:02}{season}"
        started_at = datetime(season, 12, 19) + timedelta(days=3 * storm_number)
        name = Random(storm_id).choice([*NAMES[::3], "UNNAMED", "Nobody"]).upper()
        return storm_id, name, started_at + timedelta(hours=6 * self.randint(0, 20))


def _generate_name_lines(rng: _RandomDataGenerator) -> Iterator[tuple]:
    edge_case_years = [
        *EDGE_CASE_NUMBERS,
        "999",
        "1000",
        "9999",
        "10000",
        "+2001",
        "02001",
        "1967",
    ]
    for _ in range(2500):
        state = rng.choice(STATE_CODES)
        fields = [
            rng.mostly(state, EDGE_CASE_STATE_CODES),
            rng.mostly(rng.choice("FM"), ["", "f", " M", "X", "FM"]),
            rng.mostly(str(rng.randint(1993, 2008)), edge_case_years),
            rng.mostly(rng.choice(NAMES), EDGE_CASE_NAMES),
            rng.mostly(str(rng.choice([5, 5, 5, 10, 25, 50])), EDGE_CASE_NUMBERS),
            "extra",
        ]
        yield rng.mostly(f"{state}.TXT", ["AA.TXT", "aa.txt", "_ a/b*"]), ",".join(
            fields[: rng.mostly(5, range(7))]
        )
    yield from [
        ("ZZ.TXT", line) for line in ("   ", "\t", ",,,,", "state,sex,year,name,count")
    ]
    yield "EE.TXT", "EE,F,2001,Solitary,5"


def _generate_storm_tracks(rng: _RandomDataGenerator) -> Iterator[tuple]:
    for _ in range(1500):
        storm_id, name, observed_at = rng.observation()
        wind_index_limit = Random(storm_id).randrange(4, len(WINDS))
        yield (
            rng.mostly(storm_id, EDGE_CASE_IDS),
            rng.mostly(name, [None, "A, B", " unnamed ", *EDGE_CASE_NAMES]),
            rng.mostly(str(rng.randint(16, 18)), [None, *EDGE_CASE_NUMBERS]),
            rng.mostly(f"{observed_at:%Y-%m-%d}", EDGE_CASE_DATES),
            rng.mostly(f"{observed_at:%H%M}", EDGE_CASE_TIMES),
            rng.mostly(None, ["L", " L", ""]),
            rng.mostly(rng.choice(["HU", "HU", "TS"]), EDGE_CASE_TYPES),
            rng.mostly(f"{rng.uniform(16, 24):.1f}N", EDGE_CASE_LATITUDES),
            rng.mostly(f"{rng.uniform(66, 74):.1f}W", EDGE_CASE_LONGITUDES),
            rng.mostly(
                str(WINDS[rng.randrange(-1, wind_index_limit)]),
                [None, *EDGE_CASE_NUMBERS],
            ),
            rng.mostly(rng.choice(["950", "990", "-999"]), [None, *EDGE_CASE_NUMBERS]),
            rng.mostly(
                rng.choice([None, None, None, "AA", "AA", "BB"]), EDGE_CASE_STATE_CODES
            ),
        )
    yield (None,) * 12
    yield ("",) * 12


def _generate_archive_lines(rng: _RandomDataGenerator) -> Iterator[tuple]:
    edge_case_lines = [
        "",
        "# note, with commas",
        "KV011901",
        "19010801",
        "1901080, 0600",
        'KV021901, "A\\" B,',
    ]
    for source_file in ("KV.txt", "SC.txt", " odd, name"):
        for line_no in rng.sample(range(1, 60_000), 80):
            header = (
                f"KV{rng.randint(1, 20):02}1901, {rng.choice(NAMES).upper():>10}, 3,"
            )
            observation = f" 190108{rng.randint(0, 40):02}, 0600,  , HU, 20.0N, 70.0W, 70, -999, x"
            yield source_file, line_no, rng.mostly(
                rng.mostly(observation, [header]), edge_case_lines
            )


def _generate_track_updates(rng: _RandomDataGenerator) -> Iterator[tuple]:
    for update_id in rng.sample(range(-100, 10_000), 900):
        storm_id, name, observed_at = rng.observation()
        next_microsecond = observed_at + timedelta(microseconds=1)
        yield (
            update_id,
            rng.mostly(observed_at, [next_microsecond])
            + timedelta(hours=rng.choice([1, 1, 48, 9000])),
            rng.mostly(
                rng.choice(["upsert"] * 4 + ["delete"]), ["", "UPSERT", "delete "]
            ),
            rng.mostly(rng.mostly(storm_id, ["NW012020"]), EDGE_CASE_IDS),
            rng.mostly(observed_at, [None, next_microsecond]),
            rng.mostly(name, [None, *EDGE_CASE_NAMES]),
            rng.mostly(rng.choice(["HU", "HU", "HU", "TS"]), EDGE_CASE_TYPES),
            rng.mostly(
                round(rng.uniform(16, 24), 1), [None, float("nan"), 90.0, -90.5]
            ),
            rng.mostly(
                round(rng.uniform(-74, -66), 1), [None, float("inf"), -180.0, 181.0]
            ),
            rng.mostly(rng.choice(WINDS), [None, 2**31 - 1]),
            rng.mostly(980, [None, 0, 1, -999]),
            rng.mostly(None, ['two\nlines, "quoted"']),
        )


def _generate_name_revisions(rng: _RandomDataGenerator) -> Iterator[tuple]:
    for revision_id in rng.sample(range(-100, 10_000), 700):
        yield (
            revision_id,
            datetime(2011, 1, 1) + timedelta(days=20 * rng.randint(0, 12)),
            rng.mostly(rng.choice(["upsert"] * 3 + ["delete"]), ["", "Delete"]),
            rng.mostly(rng.choice(STATE_CODES[:3]), [None, *EDGE_CASE_STATE_CODES]),
            rng.mostly("F", [None, " F ", "f", "M"]),
            rng.mostly(rng.randint(2006, 2009), [None, 999, 1000, 10_000]),
            rng.mostly(rng.choice(NAMES[:6]), [None, *EDGE_CASE_NAMES]),
            rng.mostly(rng.choice([5, 10, 25]), [None, 0, -1, 2**31 - 1, 2**31]),
        )
