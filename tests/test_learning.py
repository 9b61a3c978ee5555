"""Tests for ML models on the synthetic league: holdout quality, leakage and reproducibility."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from matchlake import Lake
from matchlake.ml.objectives import objective_win_model
from matchlake.ml.positions import player_position_model, predict_positions
from matchlake.ml.styles import STYLE_MEASURES, player_style_clusters
from matchlake.ml.wins import draft_win_model
from matchlake.models.relations import Relations
from tests.league import CHAMPIONS, generate_league
from tests.support import assert_close, run_reference_sql, match, rows, team_row

HOLDOUT_START = date(2026, 1, 1)
ROLE_BY_CHAMPION = {
    champion: position
    for position, champions in CHAMPIONS.items()
    for champion in champions
}


def read_report(spark, data_dir, warehouse, name):
    return Lake(spark, data_dir, warehouse).table("reports", name).read().collect()


def test_draft_model_predicts_holdout_games_without_label_leakage(
    spark, league, deliver, warehouse
):
    predictions = rows(draft_win_model(spark, league, warehouse_dir=warehouse))
    facts = rows(
        run_reference_sql(league, "team_game_facts"),
        "game_url",
        "team",
        "win",
        "match_date",
    )
    assert [row[:3] for row in predictions] == [
        row[:3] for row in facts if row[3] and row[3] >= HOLDOUT_START
    ]
    probabilities = np.array([row[3] for row in predictions])
    assert probabilities.reshape(-1, 2).sum(axis=1) == pytest.approx(1)
    log_loss = -np.log(
        np.where([row[2] for row in predictions], probabilities, 1 - probabilities)
    ).mean()
    assert log_loss < 0.6
    assert read_report(spark, league, warehouse, "draft_win_model")[0][
        "log_loss"
    ] == pytest.approx(log_loss)

    tables = generate_league()
    holdout_urls = {row[0] for row in predictions}
    flipped_results = {"WIN": "LOSS", "LOSS": "WIN"}
    tables["raw_games"] = [
        (
            {**row, "result": flipped_results.get(row["result"], row["result"])}
            if row["game_url"] in holdout_urls
            else row
        )
        for row in reversed(tables["raw_games"])
    ]
    rerun_predictions = {
        row[:2]: row[3] for row in rows(draft_win_model(spark, deliver(**tables)))
    }
    assert len(rerun_predictions) > 0.95 * len(predictions)
    assert rerun_predictions == pytest.approx(
        {row[:2]: row[3] for row in predictions if row[:2] in rerun_predictions},
        abs=2e-6,
    )


def test_win_probability_is_half_without_training_data(spark, deliver):
    data_dir = deliver(
        raw_matches=[match(1)],
        raw_games=[team_row(1, "A", picks="['cut"), team_row(1, "B", "LOSS")],
    )
    assert rows(draft_win_model(spark, data_dir), "win_probability") == [(0.5,), (0.5,)]


def test_objective_odds_ratios_match_newtons_method(spark, league):
    sides_by_game = defaultdict(dict)
    for row in run_reference_sql(league, "team_game_facts").to_pylist():
        sides_by_game[row["game_url"]][row["side"]] = row
    features, labels = [], []
    for game in sides_by_game.values():
        if game.keys() == {"blue", "red"}:
            first_objectives = [
                game["blue"][name] for name in ("first_blood", "first_tower")
            ]
            counts = [
                game[side][name]
                for name in ("dragons", "barons")
                for side in ("blue", "red")
            ]
            if None not in first_objectives + counts:
                features.append(
                    [
                        1,
                        *(2 * flag - 1 for flag in first_objectives),
                        counts[0] - counts[1],
                        counts[2] - counts[3],
                    ]
                )
                labels.append(game["blue"]["win"])
    features = np.array(features)
    weights = np.zeros(5)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * probabilities * (1 - probabilities) @ features + np.eye(
            5
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + weights
        )

    actual = objective_win_model(spark, league).collect()
    assert [row["odds_ratio"] for row in actual] == pytest.approx(
        np.exp(weights), rel=1e-10
    )
    assert {row["examples"] for row in actual} == {len(labels)}


def test_positions_are_predicted_for_every_player(spark, league, warehouse):
    predictions = rows(player_position_model(spark, league, warehouse_dir=warehouse))
    names = {
        name
        for (name,) in rows(run_reference_sql(league, "load_players"), "player_name")
    }
    assert [row[0] for row in predictions] == sorted(names)
    assert ("Never Fielded", None, "MID") in predictions
    assert all(predicted in CHAMPIONS for *_, predicted in predictions)
    assert (
        np.mean([label == predicted for _, label, predicted in predictions if label])
        > 0.9
    )
    assert len(read_report(spark, league, warehouse, "player_position_model")) == len(
        CHAMPIONS
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([("Ana", "TOP")], [None]), ([("Ana", "TOP"), ("Bo", "MID")], ["MID", "TOP"])],
)
def test_position_prediction_excludes_players_own_label(
    spark, deliver, labels, expected
):
    data_dir = deliver(
        raw_players=[
            {"name": name, "gpm": str(index)} for index, (name, _) in enumerate(labels)
        ]
    )
    labels_df = spark.createDataFrame(labels, "player_name string, position string")
    predictions_df = predict_positions(
        Relations(Lake(spark, data_dir)).players, labels_df
    )
    assert [row[2] for row in rows(predictions_df)] == expected


def test_predictions_for_unlabelled_players_use_all_labels(spark, deliver):
    data_dir = deliver(raw_players=[{"name": f"Player {index}"} for index in range(31)])
    labels_df = spark.createDataFrame(
        [("Player 0", "TOP")], "player_name string, position string"
    )
    predictions_df = predict_positions(
        Relations(Lake(spark, data_dir)).players, labels_df
    )
    assert [row[2] for row in rows(predictions_df)] == [None] + ["TOP"] * 30


def test_style_clusters_are_compact_converged_and_reproducible(
    spark, league, deliver, warehouse
):
    key_columns = ("player_name", "player_id", "season", "split")
    summaries = rows(
        run_reference_sql(league, "load_players"),
        *key_columns,
        "games",
        *STYLE_MEASURES,
    )
    eligible = [row for row in summaries if None not in row[4:] and row[4] >= 10]
    actual = rows(player_style_clusters(spark, league, warehouse_dir=warehouse))
    assert [row[:4] for row in actual] == [row[:4] for row in eligible]

    features = np.array([row[5:] for row in eligible])
    cluster_ids = np.array([row[4] for row in actual])
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            standardized[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(1, 6)
        ]
    )
    distances = np.linalg.norm(standardized[:, None] - centroids, axis=2)
    assert [row[5] for row in actual] == pytest.approx(distances.min(axis=1))
    assert (distances.min(axis=1) ** 2).sum() < 0.1 * (standardized**2).sum()
    stored_centroids = rows(
        Lake(spark, league, warehouse).table("ml", "style_centres").read()
    )
    assert stored_centroids[0][2:] == pytest.approx(
        features[cluster_ids == 1].mean(axis=0)
    )

    reordered_dir = deliver(raw_players=generate_league()["raw_players"][::-1])
    assert_close(rows(player_style_clusters(spark, reordered_dir)), actual)


def test_identical_points_share_cluster_with_fewer_than_five_points(spark, deliver):
    base_stats = dict.fromkeys(STYLE_MEASURES, "0.1") | {"games": "10"}
    data_dir = deliver(
        raw_players=[
            {**base_stats, "name": name, "gpm": gpm} for name, gpm in zip("ABC", "112")
        ]
    )
    assert rows(player_style_clusters(spark, data_dir), "style_no", "distance") == [
        (1, 0.0),
        (1, 0.0),
        (2, 0.0),
    ]
