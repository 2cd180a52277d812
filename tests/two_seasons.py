"""Synthetic test data for one player across two seasons, small enough to verify every metric by hand."""

from tests.support import make_entry, make_play

END_OF_DAY = "23:59:59.999"

# The season ends on 19 June. Elm's higher score is submitted one day after the cutoff, and Fir has no plays.
ENTRIES_2023 = [
    make_entry(
        1,
        make_play("2023-03-18", 700, 9000, 100),
        make_play("2023-03-19", 990, 9950, 150, END_OF_DAY),
        make_play("2023-06-19", 500, 8000, 80),
        title="Alder",
        meter=7,
        points=1000,
    ),
    make_entry(
        2, make_play("2023-03-18", 990, 9950, 140), title="Birch", meter=7, points=1000
    ),
    make_entry(
        3, make_play("2023-03-19", 900, 9500, 120), title="Cedar", meter=7, points=1200
    ),
    make_entry(
        4,
        make_play("2023-06-19", 900, 9500, 110, END_OF_DAY),
        title="Dogwood",
        meter=7,
        points=1200,
    ),
    make_entry(
        5,
        make_play("2023-03-19", 4000, 7000, 300),
        make_play("2023-06-20", 6000, 8500, 400, "00:00:00.000"),
        title="Elm",
        meter=14,
        points=8000,
    ),
    make_entry(6, title="Fir", meter=15, points=9000),
    make_entry(
        7,
        make_play("2023-03-18", 3500, 8000, 250),
        title="Ginkgo",
        meter=13,
        points=6000,
    ),
]

# Chart ID 1 is reused for a different song, and IDs 123 and 1234 share a prefix.
ENTRIES_2024 = [
    make_entry(
        1,
        make_play("2024-03-23", 1100, 10000, 200),
        title="Hazel",
        meter=7,
        points=1100,
    ),
    {"id": 8, "title": "Ivy", "meter": 9, "points": 2000},
    make_entry(
        123,
        make_play("2024-03-23", 3000, 6001, 400),
        make_play("2024-04-18", 3001, 6002, 410),
        title="Juniper",
        meter=15,
        points=9000,
    ),
    make_entry(
        1234,
        make_play("2024-04-18", 5000, 7000, 500),
        title="Kapok",
        meter=15,
        points=9500,
    ),
]
