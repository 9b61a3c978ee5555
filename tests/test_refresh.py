from matchlake import Settings
from matchlake.plans.loads import publish_staging_views
from tests.made_up_pages import match_cells, match_list, match_summary, simple_game_page
from tests.support import (
    game_url,
    line,
    match,
    role,
    rows,
    team_row,
    tournament,
)

TABLES = {
    "raw_tournaments": [tournament()],
    "raw_matches": [match(1, winner="Owls")],
    "raw_games": [
        team_row(1, "Owls", picks=["Ka"]),
        team_row(1, "Foxes", "LOSS", bans=["Ka"]),
    ],
    "raw_player_games": [line(1, "Ana")],
    "raw_champ_roles": [role("Ka", "MID")],
}


def test_republishing_replaces_views_across_sessions(spark, deliver, warehouse):
    options = {
        "warehouse_dir": warehouse,
        "settings": Settings(catalog_database="analysts"),
    }
    for player in ("Ana", "Bo"):
        publish_staging_views(
            spark, deliver(raw_player_games=[line(1, player)]), **options
        )
        for view_df in (
            spark.table("stg_player_games"),
            spark.newSession().table("analysts.stg_player_games"),
        ):
            assert rows(view_df, "player_name") == [(player,)]
            assert not {"team", "extras"} & set(view_df.columns)
