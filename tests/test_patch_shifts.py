from matchlake.analysis import champions
from tests.support import rows


def test_champion_presence_is_computed_without_count_distinct(
    spark, monkeypatch, capsys
):
    games_df = spark.createDataFrame(
        [
            ("1", "WIN", "['Ka', 'Ka']", "['Zu', 'No ban']"),
            ("1", "LOSS", "['Zu']", None),
            ("2", "WIN", None, "['Ka']"),
            ("3", "WIN", "[]", "['No ban']"),
        ],
        "game_url string, result string, picks string, bans string",
    )
    context_df = games_df.selectExpr("game_url", "'16.1' AS patch").distinct()
    monkeypatch.setattr(champions, "materialize", lambda df: df.explain() or df)
    shifts_df = champions.compute_patch_shifts(games_df, context_df)
    assert rows(shifts_df, "champion", "presence") == [("Ka", 1.0), ("Zu", 0.5)]
    assert "count(distinct" not in capsys.readouterr().out
