"""Synthetic test data for a small competition, covering the edge cases that the source tables allow."""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import iso_timestamp, make_entry, make_play, make_upload

# Maps each season label to its calendar year. The last label is missing from the ``seasons`` table.
SEASONS = {"2022": 2022, "2023": 2023, "2024": 2024, "cup 7/8%+é": 2024}
CHART_IDS = [-5, 0, *range(1, 100), 123, 1234, 2**40]
PLAYERS = [-3, 0, 1, 2, 3, 4, 5, 10, 15, 2**45]

# Deliberately invalid play timestamps.
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-04-01T10:00:00Z",
    "2023-04-01T10:00:00.000+09:00",
    "2023-02-30T10:00:00.000Z",
    "2023-02-29T10:00:00.000Z",
    "2023-13-01T10:00:00.000Z",
    "2023-04-01T24:00:00.000Z",
    "2023-04-01T10:60:00.000Z",
    "2023-04-01T23:59:60.000Z",
    "2023-04-01T10:00:00.0000Z",
    "2023-4-1T10:00:00.000Z",
    "2023-04-01t10:00:00.000z",
    " 2023-04-01T10:00:00.000Z",
    "2023-04-01T10:00:00.000Z\n",
    "２０２３-04-01T10:00:00.000Z",
    "04/01/2023 10:00",
]

# Deliberately malformed export bodies.
UNREADABLE_BODIES = [
    None,
    "",
    " \n",
    "null",
    "<html>Try again later</html>",
    '{"error": "no such player"}',
    '{"charts": null}',
    '{"charts": {}}',
    '{"Charts": []}',
    '{"charts": [{"id": 1}',
    '{"charts": [{"id": 1}]',
    '{"charts": []} and more',
    '{"charts": []}]}',
    '{"charts": []}\n{"charts": []}',
    '{"charts": []}, {"charts": []}',
    '{"charts":[{"id":1}]}], "x": [1',
    '{"charts":[{"id":1}]}], "closed": true} <html>',
    '{"charts": []}, {"closed": true}]} <html>',
    '\ufeff\ufeff{"charts": []}',
    '[{"charts": []}]',
    "{'charts': []}",
    '{"charts": [7, "seven", {"id": 7}]}',
    '{"charts": [{"id": "1"}]}',
    '{"charts": [{"id": 1.5}]}',
    '{"charts": [{"id": 1, "meter": ""}]}',
    '{"charts": [{"id": 1, "title": 1999}]}',
    '{"charts": [{"id": 1, "artist": {"name": "x"}}]}',
    '{"charts": [{"id": 1, "pack": [\n1,\n2\n]}]}',
    '{"charts": [{"id": 1, "title": "Oak"}, null, {"id": 2, "subtitle": -1.5e3 }]}',
    '{"charts": [{"id": 1, "minBpm": "NaN"}]}',
    '{"charts": [{"id": 1, "isNoCmod": 0}]}',
    '{"charts": [{"id": 1, "topScore": []}]}',
    '{"charts": [{"id": 1, "topScore": {"dateAdded": true}}]}',
    '{"charts": [{"id": 1, "scores": {}}]}',
    '{"charts": [{"id": 1, "scores": [{"ex": 1}, {"dateAdded": 20240401}]}]}',
    '{"charts": [{"id": 1}, {"id": 2, "scores": [{"ex": 1}, {"clearType": "n/a"}]}]}',
]


def generate_edge_case_tables(seed=7):
    """Generate the six source tables as lists of dicts, keyed by table name."""
    generator = _TableGenerator(random.Random(seed))
    return {
        "seasons": [
            {"tournament_year": "2021", "end_date": date(2021, 6, 1)},
            {"tournament_year": "2022", "end_date": date(2022, 4, 20)},
            {"tournament_year": "2023", "end_date": date(2023, 4, 24)},
            {"tournament_year": "2024", "end_date": None},
        ],
        "chart_catalog": generator.catalog(),
        "submissions": generator.submissions(),
        "top_scores": generator.top_scores(),
        "exports": generator.exports(),
        "stated_figures": generator.stated_figures(),
    }


class _TableGenerator:
    def __init__(self, rng):
        self.dice = rng

    def one_of(self, *values):
        return self.dice.choice(values)

    def mostly(self, typical_value, *edge_cases):
        return (
            typical_value
            if self.dice.random() < 0.88
            else self.dice.choice(edge_cases or [None])
        )

    def title(self):
        return self.one_of(
            "Élan",
            " élan ",
            "ÉLAN",
            "Élan\t",
            'Say "hi"\n',
            "ロド",
            "",
            "1999",
            "[]",
            None,
        )

    def score(self, season):
        day = date(SEASONS[season], 4, 12) + timedelta(
            self.one_of(*range(9), 11, 12, 13, -33)
        )
        timestamp = iso_timestamp(
            day, self.one_of("00:00:00.000", "02:30:00.000", "23:59:59.999")
        )
        return {
            "date_added": self.mostly(timestamp, *INVALID_TIMESTAMPS),
            "clear_type": self.mostly(self.dice.randint(0, 5)),
            "fantastic_plus": self.mostly(self.dice.randint(0, 3)),
            "ex": self.mostly(
                self.one_of(7000, 8001, 8002, 9500, 10000), None, -1, -2, 10001
            ),
            "points": self.mostly(
                250 * self.dice.randint(0, 30) + self.one_of(0, 1), None, -7, -900
            ),
        }

    def catalog(self):
        charts = [
            {
                "chart_id": chart_id,
                "tournament_year": season,
                "points": self.mostly(500 * self.dice.randint(1, 16), None, 0, -10),
                "title": self.title(),
                "subtitle": self.one_of(None, "", " ", "(Mix)"),
                "tech_description": self.one_of(
                    None, "", "+-", "Twist+, twist-", "stall2étude", "K"
                ),
                "difficulty": self.one_of(None, "Hard", "hard "),
                "level": self.mostly(self.one_of(7, 8, 13, 14, 15)),
                "is_no_cmod": self.one_of(True, False, None),
            }
            for season in SEASONS
            for chart_id in self.dice.sample(CHART_IDS, 96)
        ]
        return charts + self.dice.sample(charts, 30)

    def labels(self):
        pairs = [(player, season) for player in PLAYERS for season in SEASONS]
        return [
            {"player_id": p, "tournament_year": s}
            for p, s in self.dice.sample(pairs, 32)
        ]

    def submissions(self):
        records = []
        for player_season in self.labels():
            for _ in range(self.one_of(1, 2, 5, 40, 400)):
                chart_id = self.mostly(self.dice.choice(CHART_IDS), None, 1, 1)
                received_at = datetime(2024, 4, 12) + timedelta(
                    hours=self.dice.randint(0, 300)
                )
                score = self.score(player_season["tournament_year"])
                records.append(
                    {
                        **player_season,
                        "chart_id": chart_id,
                        **score,
                        "received_at": received_at,
                    }
                )
        late_duplicates = [
            {**row, "received_at": datetime(2024, 6, 1)}
            for row in self.dice.sample(records, 50)
        ]
        other_player_copies = [
            {**row, "player_id": 20 + i}
            for i, row in enumerate(self.dice.sample(records, 40))
        ]
        blank_record = {
            "player_id": 99,
            "tournament_year": "2024",
            "received_at": datetime(2024, 4, 19),
        }
        return (
            records
            + self.dice.sample(records, 50)
            + late_duplicates
            + other_player_copies
            + [blank_record]
        )

    def top_scores(self):
        return [
            {
                **player_season,
                "chart_id": chart_id,
                **self.score(player_season["tournament_year"]),
            }
            for player_season in self.labels()
            for chart_id in self.dice.sample(CHART_IDS, self.one_of(1, 3, 20, 104))
        ]

    def export_entry(self, season, chart_id):
        def make_attempt():
            field_names = ("dateAdded", "clearType", "fantasticPlus", "ex", "points")
            return self.mostly(
                dict(zip(field_names, self.score(season).values())), None, {}
            )

        fields = {
            "id": self.mostly(chart_id, None, 1, 2),
            "points": self.mostly(1000, None, 2000),
            "title": self.mostly("Oak", self.title()),
            "meter": self.one_of(7, 8, 9, None),
            "minBpm": self.mostly(120, 120.0, 120.5),
            "topScore": make_attempt(),
            "scores": self.mostly(
                [make_attempt() for _ in range(self.one_of(0, 1, 2, 4))]
            ),
            "Title": self.one_of(1, 2.5, True, "x", [], {"title": 5}, None),
        }
        return {
            name: value for name, value in fields.items() if self.dice.random() < 0.97
        }

    def exports(self):
        uploads = []
        for player_season in self.labels():
            player, season = player_season.values()
            for _ in range(self.one_of(1, 1, 3)):
                chart_ids = self.dice.sample(
                    range(1, 1300), self.one_of(0, 2, 12, 12, 160)
                )
                entries = [
                    self.export_entry(season, chart_id) for chart_id in chart_ids
                ]
                document = {"title": 5, "charts": entries + self.mostly([], [None])}
                body = json.dumps(
                    document, indent=1, ensure_ascii=self.one_of(True, False)
                )
                uploads.append(
                    (body.replace("\n", self.one_of("\n", "\r\n")), player, season)
                )
        uploads += self.dice.sample(uploads, 5)
        uploads += [
            (body, self.dice.choice(PLAYERS), "2024") for body in UNREADABLE_BODIES
        ]
        uploads += [
            ("", 77, "2023"),
            ([make_entry(1, make_play("2023-04-01", points=0))], 78, "2023"),
        ]
        self.dice.shuffle(uploads)
        export_times = datetime(2024, 5, 31), datetime(2024, 6, 1)
        return [
            make_upload(
                20_000 * (i - 3), *upload, exported_at=self.dice.choice(export_times)
            )
            for i, upload in enumerate(uploads)
        ]

    def stated_figures(self):
        metrics = [
            "max_ex",
            "total_points",
            "song_points",
            "session_count",
            "MAX_EX",
            "max_ex ",
            None,
        ]
        return [
            {
                **player_season,
                "metric": metric,
                "expected": self.one_of(None, 0.0, 1.0, 100.0, 100.01),
            }
            for player_season in self.labels()
            for metric in self.dice.choices(metrics, k=8)
        ]
