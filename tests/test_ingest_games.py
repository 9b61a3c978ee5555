import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from matchlake import Lake, Settings
from matchlake.ingest.game_pages import game_page_player_ids
from matchlake.ingest.games import ingest_games, ingest_player_games, pending_game_urls
from tests.made_up_pages import game_page, player_cells, side_block, simple_game_page
from tests.support import (
    arrow_table,
    run_reference_sql,
    make_fetch,
    game_url,
    line,
    match,
    rows,
    team_row,
)


def test_pending_games_are_split_into_fixed_size_chunks(
    spark, deliver, warehouse, many_partitions
):
    matches = [match(*range(start, start + 5)) for start in range(0, 450, 5)]
    matches += [
        match(1, 1),
        match(900, game_urls=f"['{game_url(900)}', 'cut"),
        match(901, game_urls="['']"),
    ]
    data_dir = deliver(raw_matches=matches, raw_games=[team_row(0, None)])
    pending_df = pending_game_urls(spark, data_dir, warehouse_dir=warehouse)
    assert rows(pending_df, "game_url", "times_listed") == rows(
        run_reference_sql(data_dir, "pending_games")
    )
    assert Counter(rows(pending_df, "chunk_no")) == {(1,): 200, (2,): 200, (3,): 49}
    rejects = Lake(spark, data_dir, warehouse).table("rejects", "malformed_game_lists")
    assert rows(rejects.read(), "match_name") == [("Match 900",)]


def test_game_data_round_trips_through_html(spark, deliver):
    rng = random.Random(6)
    names = ["Ka'Zu", 'The "Best"', "A & B", "战队", "<Tag>", "Lo, Sun"]
    pages = []
    expected_teams = []
    expected_players = []
    for game_id in range(40):
        blocks, tables = [], []
        for side, team, result in zip(
            ("blue", "red"), rng.sample(names, 2), rng.sample(["WIN", "LOSS"], 2)
        ):
            counts = [*(str(rng.randrange(30)) for _ in range(4)), "61.5k"]
            first_objectives = rng.sample(
                ["First Blood", "First Tower"], rng.randrange(3)
            )
            list_fields = [rng.choices(names, k=rng.randrange(4)) for _ in range(3)]
            scores = zip(("Kills", "Towers", "Dragons", "Nashor", "Team Gold"), counts)
            blocks.append(
                side_block(side, team, result, scores, first_objectives, *list_fields)
            )
            flags = [
                str(name in first_objectives) for name in ("First Blood", "First Tower")
            ]
            expected_teams.append(
                (
                    team,
                    result,
                    *counts,
                    *flags,
                    *map(str, list_fields),
                    game_url(game_id),
                    "",
                )
            )
            players = [
                (*rng.sample(names, 2), *(str(rng.randrange(20)) for _ in range(4)))
                for _ in range(5)
            ]
            tables.append(
                [
                    player_cells(*player[:2], "/".join(player[2:5]), player[5])
                    for player in players
                ]
            )
            expected_players += [
                (game_url(game_id), "3", player[0], team, side, *player[1:], "")
                for player in players
            ]
        pages.append(make_fetch(game_url(game_id), game_page(blocks, tables, "Game 3")))
    data_dir = deliver(raw_matches=[match(*range(40))], game_pages=pages)
    assert rows(ingest_games(spark, data_dir)) == sorted(expected_teams)
    assert rows(ingest_player_games(spark, data_dir)) == sorted(expected_players)


def test_handles_malformed_side_blocks(spark, deliver, warehouse):
    scores = [("Kills", "1"), ("Kills", "total 2"), ("Towers", "n/a"), ("Dragons", "")]
    malformed_block = side_block("blue", "WINgs", "LOSS", scores, bans=["", "No ban"])
    without_stats = side_block("red", "Foxes").replace("min-height", "height")
    without_link = side_block("red", "Foxes").replace("<a ", "<b ")
    page = game_page(
        [
            without_stats,
            malformed_block,
            without_link,
            f"<!-- {side_block('red', 'Decoy')} -->",
        ]
    )
    truncated_page = simple_game_page().partition("Picks")[0]
    pages = [
        make_fetch(game_url(game_id), html)
        for game_id, html in enumerate([page, truncated_page, "<h1>Closed</h1>"])
    ]
    data_dir = deliver(raw_matches=[match(0, 1, 2)], game_pages=pages)

    games_df = ingest_games(spark, data_dir, warehouse_dir=warehouse)
    assert rows(
        games_df,
        "team",
        "result",
        "kills",
        "towers",
        "dragons",
        "gold",
        "bans",
        "picks",
    ) == [
        ("Owls", "WIN", "None", "None", "None", "None", "[]", "[]"),
        ("WINgs", "WIN", "2", "None", "None", "None", "['No ban']", "[]"),
    ]
    rejects = Lake(spark, data_dir, warehouse).table(
        "rejects", "pages_without_raw_games"
    )
    assert rows(rejects.read(), "game_url") == [(game_url(2),)]


def test_handles_malformed_player_tables(spark, deliver):
    blue_rows = [
        player_cells("Ana", kda="1/2", cs="233 (8.1)"),
        ["no links", "", "4/5/6", "-"],
        ["too", "few"],
    ]
    red_rows = [
        player_cells("Bo", player_id="x7"),
        player_cells("Ana"),
        player_cells("Ana II"),
    ]
    page = game_page(
        [side_block("blue", "Owls")],
        [blue_rows, red_rows, [player_cells("Third table")]],
        "Summary",
    )
    single_table_page = game_page([], [[player_cells("Alone")]])
    data_dir = deliver(
        raw_matches=[match(1, 2)],
        game_pages=[
            make_fetch(game_url(1), page),
            make_fetch(game_url(2), single_table_page),
        ],
    )
    assert [row[1:-1] for row in rows(ingest_player_games(spark, data_dir))] == [
        ("1", "Ana", "", "red", "Ka", "1", "2", "3", "200"),
        ("1", "Ana", "Owls", "blue", "Ka", "0", "0", "0", "233"),
        ("1", "Ana II", "", "red", "Ka", "1", "2", "3", "200"),
        ("1", "Bo", "", "red", "Ka", "1", "2", "3", "200"),
        ("1", "None", "Owls", "blue", "None", "4", "5", "6", "0"),
    ]
    assert rows(game_page_player_ids(spark, data_dir)) == [
        (7, "Ana", 1),
        (7, "Ana II", 1),
    ]


def test_already_loaded_games_are_skipped_per_target_table(spark, deliver):
    data_dir = deliver(
        raw_matches=[match(1, 2)],
        raw_games=[team_row(1, "Owls")],
        raw_player_games=[line(2, "Ana")],
        game_pages=[
            make_fetch(game_url(game_id), simple_game_page()) for game_id in (1, 2, 3)
        ],
    )
    assert set(rows(ingest_games(spark, data_dir), "game_url")) == {(game_url(2),)}
    assert set(rows(ingest_player_games(spark, data_dir), "game_url")) == {
        (game_url(1),)
    }


def test_interrupted_initial_ingest_resumes_and_is_idempotent(
    spark, tmp_path, warehouse, stopped_at
):
    pages = [make_fetch(game_url(game_id), simple_game_page()) for game_id in range(12)]
    for name, table_rows in (
        ("raw_matches", [match(*range(12))]),
        ("game_pages", pages),
    ):
        pq.write_table(arrow_table(name, table_rows), Path(tmp_path, f"{name}.parquet"))
    options = {"warehouse_dir": warehouse, "settings": Settings(games_per_chunk=4)}
    lake = Lake(spark, tmp_path, **options)

    with stopped_at("raw_games", commit=3):
        ingest_games(spark, tmp_path, **options)
    committed_count = lake.read("raw_games").count()
    assert 0 < committed_count < 24
    assert ingest_games(spark, tmp_path, **options).count() == 24 - committed_count
    assert ingest_games(spark, tmp_path, **options).count() == 0
    assert Counter(rows(lake.read("raw_games"), "game_url")) == {
        (game_url(game_id),): 2 for game_id in range(12)
    }


def test_chunk_size_determines_chunk_count(spark, deliver, warehouse):
    pages = [make_fetch(game_url(game_id), simple_game_page()) for game_id in range(55)]
    data_dir = deliver(raw_matches=[match(*range(55))], game_pages=pages)
    options = {"warehouse_dir": warehouse, "settings": Settings(games_per_chunk=10)}
    assert ingest_games(spark, data_dir, **options).count() == 110
    assert Lake(spark, data_dir, warehouse).table("raw", "raw_games").version() == 1 + 6


def test_ingest_does_not_write_raw_html(spark, deliver, monkeypatch):
    written_columns = set()
    original_init = DataFrameWriter.__init__

    def record_columns(writer, df):
        written_columns.update(df.columns)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_columns)
    data_dir = deliver(
        raw_matches=[match(1)], game_pages=[make_fetch(game_url(1), simple_game_page())]
    )
    assert ingest_games(spark, data_dir).count() == 2
    assert "page" in written_columns and "html" not in written_columns
