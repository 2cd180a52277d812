"""Tests for diagnosing corrupt uploads and recovering their entries. All bodies are deliberately corrupted."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stepledger.plans.salvage import salvage_exports
from stepledger.sources.json_damage import diagnose_json
from stepledger.sources.store import open_table
from tests.support import (
    make_entry,
    make_exports_df,
    make_play,
    sorted_rows,
    make_upload,
)

BODIES_BY_REASON = {
    "empty": [None, "", "\ufeff \r\n\t"],
    "cut_short": [
        "{",
        '\ufeff{"a": tr',
        '{"a": -1.5e',
        '{"a": "\\u12',
        '{"charts": [7, {"id": 1',
    ],
    "not_json": [
        "[1, 2",
        '"text',
        "<html>",
        "{} {}",
        '{"a": 01',
        '{"a": 1,}',
        '{"a" 1',
        '{"a": [}',
        '{"a": "\n',
        "{t",
        "\xa0",
    ],
    "no_charts": [
        "null",
        "7",
        "[]",
        '{"charts": null}',
        '{"x": {"charts": []}}',
        '[{"charts": []}]',
    ],
    "wrong_type": ['{"charts": [7]}', '{"ch\\u0061rts": [[{}]], "more": [{}]}'],
}


@pytest.mark.parametrize("reason", BODIES_BY_REASON)
def test_diagnose_json_returns_failure_reason(reason):
    assert [diagnose_json(body) for body in BODIES_BY_REASON[reason]] == [
        (reason, [])
    ] * len(BODIES_BY_REASON[reason])


def test_recovers_complete_entries_at_any_truncation_point():
    entries = [
        json.dumps(entry)
        for entry in (
            make_entry(1, make_play(), title='}]" é\\'),
            {"x": [-1.5e-7, True, False, None]},
        )
    ]
    body = f'{{"before": [{{}}], "charts" : [{entries[0]} ,\n{entries[1]}], "after": [{{}}]}}'

    for length in range(1, len(body)):
        assert diagnose_json(body[:length]) == (
            "cut_short",
            [entry for entry in entries if entry in body[:length]],
        )


@given(
    st.lists(
        st.sampled_from([*'{}[]:,"\\ -01.e', '"a"', '"a":', "null"]),
        min_size=1,
        max_size=8,
    ).map("".join)
)
@settings(max_examples=2_000, deadline=None)
def test_syntax_validation_matches_json_loads(body):
    try:
        json.loads(body)
    except ValueError:
        assert diagnose_json(body)[0] in ("empty", "cut_short", "not_json")
    else:
        assert diagnose_json(body)[0] == "no_charts"


def test_stores_complete_entries_that_match_schema(spark, output):
    full_body = json.dumps(
        {
            "charts": [
                make_entry(1, make_play(), make_play()),
                make_entry("two", make_play()),
                {"id": 3},
                make_entry(4, make_play()),
            ]
        }
    )
    uploads = [
        make_upload(1, full_body[:-9]),
        make_upload(2, []),
        make_upload(3, full_body),
        make_upload(4, full_body + "!"),
        make_upload(0, None, player=2),
    ]

    report_df = salvage_exports(make_exports_df(spark, uploads), output)

    assert sorted_rows(report_df.drop("player_id", "tournament_year")) == [
        (0, "empty", 0, 0, True),
        (1, "cut_short", 2, 2, False),
        (3, "wrong_type", 3, 3, True),
        (4, "not_json", 0, 0, True),
    ]
    bodies = sorted_rows(
        open_table(spark, f"{output}/unreadable").read(), "export_id", "body"
    )
    assert bodies == [
        (0, None),
        (1, full_body[:-9]),
        (3, full_body),
        (4, full_body + "!"),
    ]
    attempts = sorted_rows(
        open_table(spark, f"{output}/recovered_scores").read(), "export_id", "chart_id"
    )
    assert attempts == [(1, 1), (1, 1), (3, 1), (3, 1), (3, 4)]
