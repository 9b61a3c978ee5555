from itertools import groupby

from matchlake.models.staging import PLAYER_GAMES
from tests.support import arrow_table, line


def test_load_keeps_lineup_rows_contiguous(spark, many_partitions):
    player_rows = [
        line(game_id, player, team, kda=(kills, 1, 1))
        for kills in (2, 1)
        for player in ("Ana", "Bo", "Cy")
        for team in ("Owls", "Elks")
        for game_id in range(10)
    ]
    raw_df = spark.createDataFrame(arrow_table("raw_player_games", player_rows))
    loaded_rows = PLAYER_GAMES.load(raw_df).collect()
    lineups = groupby(loaded_rows, lambda row: (row.game_url, row.team))
    assert [[row.kills for row in lineup] for _, lineup in lineups] == [[1, 1, 1]] * 20
