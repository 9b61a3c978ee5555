from matchlake.models.context import enrich_player_games
from matchlake.models.staging import PLAYER_GAMES
from tests.support import arrow_table, game_url, line, rows


def test_enrichment_reuses_deduplication_shuffle(spark, capsys):
    raw_df = spark.createDataFrame(
        arrow_table("raw_player_games", [line(1, "Ana"), line(2, "Bo")])
    )
    listings_df = spark.createDataFrame([(game_url(1), "S16")], ["game_url", "season"])
    enriched_df = enrich_player_games(PLAYER_GAMES.load(raw_df), listings_df)
    enriched_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert rows(enriched_df, "player_name", "season") == [("Ana", "S16"), ("Bo", None)]
