import csv
import dataclasses
import glob
import json
import os
import tempfile

import pytest

from martkit.plans import matches as mt
from martkit.sources.readers import read_json_envelopes, read_json_first_envelope, read_json_records
from martkit.sources.schemas import MATCH_RESULTS_SCHEMA
from martkit.sources.versions import current_folder
from martkit.sources.writers import write_csv
from tests.oracle import assert_same

CASES = [
    (mt.match_summary_dim_job, mt.MATCH_SUMMARY_DIM_SQL),
    (mt.match_pair_lookup_job, mt.MATCH_PAIR_LOOKUP_SQL),
    (mt.batting_fact_job, mt.BATTING_FACT_SQL),
    (mt.bowling_fact_job, mt.BOWLING_FACT_SQL),
    (mt.players_dim_job, mt.PLAYERS_DIM_SQL),
    (mt.batting_unmatched_job, mt.BATTING_UNMATCHED_SQL),
    (mt.batting_leaderboard_job, mt.BATTING_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_expected_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


def _match(t1, t2, sc, margin="5 runs"):
    return {"team1": t1, "team2": t2, "winner": t1, "margin": margin, "ground": "X", "matchDate": "Feb 20, 2019", "scorecard": sc}


def test_rematch_takes_over_and_json_readers(spark):
    folder = tempfile.mkdtemp(prefix="match-json-")
    path = os.path.join(folder, "results.json")
    # Made-up match documents for the test.
    docs = [
        {"matchSummary": [_match("A", "B", "m1", ""), _match("C", "D", "m2")]},
        {"matchSummary": [_match("B", "A", "m3")]},
    ]
    with open(path, "w", encoding="utf-8") as f:
        json.dump(docs, f, indent=2)
    element = MATCH_RESULTS_SCHEMA.split(", ", 1)[1]
    all_rows = read_json_envelopes(spark, path, element, "matchSummary")
    assert all_rows.count() == 3
    first_only = read_json_first_envelope(spark, path, element, "matchSummary")
    assert first_only.count() == 2
    results = spark.createDataFrame(
        [(i, d["matchSummary"]) for i, d in enumerate(docs)], MATCH_RESULTS_SCHEMA
    )
    lookup = {r.match_key: r.match_id for r in mt.match_pair_lookup(results).collect()}
    assert lookup["A Vs B"] == "m3" and lookup["B Vs A"] == "m3" and lookup["D Vs C"] == "m2"
    assert "A vs B" not in lookup
    records = read_json_records(spark, path, "matchSummary array<struct<team1:string>>")
    assert records.count() == 2


def test_batting_flag_and_names(spark):
    # Made-up innings for the test; the names carry deliberately corrupted characters.
    batting = spark.createDataFrame(
        [
            (
                0,
                [
                    ("A Vs B", "A", "1", "Lee\u00e2\u20ac\u00a0", "10", "5", "1", "0", "200", ""),
                    ("A Vs B", "A", "2", "Kay\u2020", "x", " 3 ", "0", "0", "0", " "),
                    ("A vs B", "A", "3", None, None, None, None, None, None, None),
                ],
            )
        ],
        "seq bigint, battingSummary array<struct<match:string, teamInnings:string, battingPos:string, "
        "batsmanName:string, runs:string, balls:string, `4s`:string, `6s`:string, SR:string, dismissal:string>>",
    ).selectExpr("inline(battingSummary)")
    lookup = spark.createDataFrame([("A Vs B", "m1")], "match_key string, match_id string")
    rows = sorted(mt.batting_fact(batting, lookup).collect(), key=lambda row: row.battingPos)
    assert [r.batsmanName for r in rows] == ["Lee", "Kay\u2020", None]
    assert [r.out_not_out for r in rows] == ["not_out", "out", "not_out"]
    assert [r.match_id for r in rows] == ["m1", "m1", None]
    board = {r.batsmanName: r for r in mt.batting_leaderboard(mt.batting_fact(batting, lookup)).collect()}
    assert board["Kay\u2020"].runs == 0 and board["Kay\u2020"].balls == 3 and board["Kay\u2020"].strike_rate == 0.0
    assert board[None].strike_rate is None


def test_csv_keeps_empty_fields_and_quotes_commas(spark):
    # Made-up match fields for the test.
    out = os.path.join(tempfile.mkdtemp(prefix="csv-out-"), "dim")
    df = spark.createDataFrame([("Feb 20, 2019", "", " padded ")], "matchDate string, margin string, ground string")
    assert write_csv(df.coalesce(1), out) == 1
    part = glob.glob(os.path.join(out, "part-*.csv"))[0]
    text = open(part, encoding="utf-8").read()
    assert text.splitlines()[1] == '"Feb 20, 2019",, padded '
    assert list(csv.reader(open(part, encoding="utf-8")))[1] == ["Feb 20, 2019", "", " padded "]


def test_documents_to_csv_counts(spark, small):
    report = {r.output_name: r.rows for r in mt.documents_to_csv_job(spark, small).collect()}
    assert report["dim_players"] == mt.players_dim_job(spark, small).count()
    assert report["fact_batting_summary"] == mt.batting_fact_job(spark, small).count()
    assert len(report) == 4


def test_players_from_json_files_with_a_rematch(spark):
    # Made-up match documents for the test: teams A and B meet again in a later element.
    innings = lambda name, team, runs, out: {"match": "A Vs B", "teamInnings": team, "batsmanName": name, "runs": runs, "balls": "10", "dismissal": out}
    spell = lambda name, runs, wickets: {"match": "B Vs A", "bowlingTeam": "A", "bowlerName": name, "runs": runs, "wickets": wickets}
    documents = {
        "results": [{"matchSummary": [_match("A", "B", "m1")]}, {"matchSummary": None}, {"matchSummary": [_match("B", "A", "m2")]}],
        "batting": [
            {"battingSummary": [innings("Lee\u2020", "A", "30", "b Kay"), innings("Lee\u00a0", "A", "-", ""), innings("Lee", "B", "9", "b Ann")]},
            {"battingSummary": [innings("Lee", "A", "12", "run out"), innings(None, "A", "1", "")]},
        ],
        "bowling": [{"bowlingSummary": [spell("Lee", "24", "3"), spell("Lee\u2020", "6", "0"), spell("Kay", "7", "0")]}],
        "players": [{"name": "Lee\u2020", "team": "A"}, {"name": "Lee", "team": "A"}, {"name": "Kay", "team": "A"}, {"name": "Zed", "team": None}],
    }
    folder = tempfile.mkdtemp(prefix="players-json-")
    for name, content in documents.items():
        with open(f"{folder}/{name}.json", "w", encoding="utf-8") as f:
            json.dump(content, f, indent=1)
    src = mt.MatchSources.from_json(spark, *[f"{folder}/{name}.json" for name in documents])
    for _ in range(2):
        report = mt.documents_to_tables(src, "matches_test")
    assert {tuple(r) for r in report.collect()} == {
        ("Lee", "A", 3, 42, 30, 2, 140.0, 21.0, 2, 30, 3, 10.0),
        ("Kay", "A", 0, 0, 0, 0, None, None, 1, 7, 0, None),
        ("Zed", None, 0, 0, 0, 0, None, None, 0, 0, 0, None),
    }
    assert {r.match_id for r in spark.table("matches_test.fact_batting_summary").collect()} == {"m2"}


def test_csv_outputs_are_replaced(spark, small):
    src = mt.MatchSources.from_tables(spark, small)
    out = tempfile.mkdtemp(prefix="match-csv-")
    for players in (src.players, src.players.limit(3)):
        mt.documents_to_csv(dataclasses.replace(src, players=players), out)
    current = spark.read.option("header", True).csv(current_folder(spark, f"{out}/dim_players"))
    assert current.count() == 3
