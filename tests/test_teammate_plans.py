from matchlake.analysis import networks
from matchlake.operators import components
from matchlake.sources.scratch import materialize
from tests.support import rows


def test_player_tables_are_not_broadcast(spark, many_partitions, monkeypatch, capsys):
    for module in (networks, components):
        monkeypatch.setattr(
            module, "materialize", lambda df: df.explain() or materialize(df)
        )
    teammate_chain = [
        (str(game), "Owls", f"P{game + offset:02d}")
        for game in range(12)
        for offset in (0, 1)
    ]
    components_df = networks.find_teammate_components(
        spark.createDataFrame(teammate_chain, ["game_url", "team", "player_name"])
    )
    assert rows(components_df, "group_name", "group_size") == [("P00", 13)] * 13
    components_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
