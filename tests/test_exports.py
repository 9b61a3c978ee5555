import csv
import json
from pathlib import Path

from matchlake import Lake
from matchlake.plans.exports import export_tournament_catalog, team_scouting_reports
from tests.support import rows, tournament


def files(spark, data_dir, warehouse, table_name, partition_labels=None):
    folders = (
        Lake(spark, data_dir, warehouse)
        .table("exports", table_name)
        .folders(partition_labels)
    )
    return [
        path
        for folder in folders
        for path in Path(folder.removeprefix("file:")).glob("part-*")
    ]


def test_csv_round_trip_preserves_special_characters_and_nulls(
    spark, deliver, warehouse
):
    names = [
        'A "B", C',
        " padded ",
        "two\nlines",
        "cr\r\nlf\r",
        "back\\slash\\",
        "#1",
        '""',
        "战队",
        "null",
    ]
    keys = [
        (name, season, region)
        for name in names
        for season, region in (("S16", None), ("", ""), (None, "x"))
    ]
    export_tournament_catalog(
        spark,
        deliver(raw_tournaments=[tournament("Old", "S3")]),
        warehouse_dir=warehouse,
    )
    data_dir = deliver(raw_tournaments=[tournament(*key) for key in keys])
    exported_df = export_tournament_catalog(spark, data_dir, warehouse_dir=warehouse)
    assert sorted(
        map(repr, rows(exported_df, "tournament_name", "season", "region"))
    ) == sorted(map(repr, keys))

    csv_names = []
    for path in files(spark, data_dir, warehouse, "tournament_catalog", ["S16"]):
        with path.open(newline="", encoding="utf-8") as file:
            csv_names += [row["tournament_name"] for row in csv.DictReader(file)]
    assert sorted(csv_names) == sorted(names)


def test_scouting_reports_export_one_json_record_per_team(spark, league, warehouse):
    report_df = team_scouting_reports(spark, league, warehouse_dir=warehouse)
    paths = files(spark, league, warehouse, "team_scouting_reports")
    records = [
        json.loads(line)
        for path in paths
        for line in path.read_text("utf-8").splitlines()
    ]
    team_players = [
        (record["team"], player["player_name"])
        for record in records
        for player in record["players"]
    ]
    assert len(records) == len({record["team"] for record in records}) > 1
    assert sorted(team_players) == rows(report_df, "team", "player_name")
