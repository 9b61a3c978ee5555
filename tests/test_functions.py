"""Tests for column functions on synthetic, deliberately malformed text."""

import json
import random
from datetime import date, datetime, timezone

import pyarrow as pa
import pytest

from matchlake.functions import cells, lists, partitions, text
from tests.support import SITE, evaluate, game_url

NULL_CASES = dict.fromkeys([None, "", "-", "None", "n/a", "٣"])


def score(team1_wins: int, team2_wins: int) -> dict:
    return {"team1_wins": team1_wins, "team2_wins": team2_wins}


CASES = {
    cells.strict_int: NULL_CASES
    | {"12": 12, "-3": -3, "007": 7, "12\n": 12, "2147483647": 2**31 - 1}
    | dict.fromkeys(["12\n\n", "12\r\n", "+1", " 1", "10.0", "1e3", "2147483648"]),
    cells.lenient_int: NULL_CASES
    | {" 1": 1, "+1": 1, "\t-4\r\n": -4}
    | dict.fromkeys(["10.0", "32:15", "1 1", " 1", "99999999999"]),
    cells.strict_decimal: NULL_CASES
    | {"2.5": 2.5, "5.": 5.0, "-0.25\n": -0.25}
    | dict.fromkeys([".5", "+1", "1e3", " 1", "NaN", "1,5", "1f", "9" * 50]),
    cells.percent: NULL_CASES
    | {"54.5%": 0.545, "50": 0.5, "%7.%": 0.07, "%": None, "45 %": None},
    cells.forgiving_number: NULL_CASES
    | {".5": 0.5, "5.": 5.0, "+1": 1.0, "1e3": 1000.0, " 2 ": 2.0, "32:15": 3215.0}
    | dict.fromkeys(["NaN", "inf", ":", "1:02:03", "45%", "1,5", "1d"]),
    cells.duration_seconds: NULL_CASES
    | {"31:05": 1865, "1900": 1900, "1:02:03": 62, " 1 : 2 ": 62}
    | dict.fromkeys([":", "31:", "2147483647:00"]),
    cells.gold_amount: NULL_CASES
    | {"20.3k": 20300, "62k": 62000, "5.k": 5000, "-1.23456k": -1234, " 61480": 61480}
    | dict.fromkeys(["k", "61,2k", "62K", ".5k", "9999999k", "62k\n"]),
    cells.flag: {"True": True, "False": False, "true": False, "-": False}
    | dict.fromkeys([None, "", "None"]),
    cells.iso_date: NULL_CASES
    | {"2024-02-29": date(2024, 2, 29)}
    | dict.fromkeys(
        ["2023-02-29", "2024-13-01", "2024-1-1", "2024-01-01\n", "0000-01-01"]
    ),
    cells.iso_timestamp: NULL_CASES
    | {
        "2026-01-03T05:04:25": datetime(2026, 1, 3, 5, 4, 25, tzinfo=timezone.utc),
        "2026-01-03T05:04:25.000007": datetime(
            2026, 1, 3, 5, 4, 25, 7, tzinfo=timezone.utc
        ),
    }
    | dict.fromkeys(
        ["2026-01-03 05:04:25", "2026-01-03T24:00:00", "2026-01-03T05:04:25.5"]
    ),
    cells.season_number: NULL_CASES | {"S9": 9, "S16": 16, "s16": None, "S": None},
    cells.series_score: {
        "2 - 1": score(2, 1),
        "2-": score(2, 0),
        "3": score(3, 0),
        "1-2-x": score(1, 2),
    }
    | dict.fromkeys([None, "", "-", "FF", "2 - x", "2 – 1"], score(0, 0)),
    cells.best_of: NULL_CASES
    | {"2 - 1": 3, "0-3": 5, "1-1-4": 7, "0 - 0": -1, "2-": None, "3": None},
    cells.kda_counts: {
        "2/80/4": ["2", "80", "4"],
        " +2 / 08 /-04": ["2", "8", "-4"],
        f"{10**19}/-00/0": [str(10**19), "0", "0"],
    }
    | dict.fromkeys([None, "", "2/8", "2/8/4/1", "2/x/4"], ["0", "0", "0"]),
    text.file_safe: {'a\\b/c*d?e:f"g<h>i|j é': "a_b_c_d_e_f_g_h_i_j é"},
    text.without_punctuation: {'Série: "A_1.5",  战队² é': "Série A_1.5  战队² e"},
    text.game_id: {
        game_url(5_000_000_000): "5000000000",
        f"{SITE}/game/stats/": "",
        None: None,
    },
    text.listed_player_id: {
        "./player-stats/44/season-S9/": 44,
        "./player-stats//": None,
        "#": None,
    },
    text.linked_player_id: {
        "../players/player-stats/187/": 187,
        "./player-stats/9": 9,
        "x/9a/": None,
        "old-player-stats/1/player-stats/2": 2,
    },
    lists.parse_list: {
        """["Kai'Ta", 'Lo Sun', 'A, B']""": ["Kai'Ta", "Lo Sun", "A, B"],
        '[ "a" ,\n"" ]': ["a", ""],
        r"['a\'b', 'c\\']": ["a'b", "c\\"],
        "[]": [],
    }
    | dict.fromkeys(
        [None, "", "None", "['a', 'b", "['a' 'b']", "['a',]", "[1]", "['a'] x"]
    ),
    lists.split_list: {
        """["Kai'Ta", 'Lo Sun', 'Nu & Wi']""": ['"KaiTa"', "LoSun", "Nu&Wi"],
        "[]": [""],
        "None": ["None"],
        None: None,
    },
    partitions.season_label: {"S16": "S16", None: "unknown"},
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parsing_is_independent_of_session_config(spark, configure, function, ansi):
    configure(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Asia/Kolkata"}
    )
    inputs = list(CASES[function])
    assert dict(zip(inputs, evaluate(spark, function, inputs))) == CASES[function]


def test_large_decimals_are_null_only_on_overflow(spark):
    inputs = [str(10**38), str(-(10**39)), str(10**309)]
    assert evaluate(spark, cells.strict_decimal, inputs) == [
        pytest.approx(1e38),
        None,
        None,
    ]
    assert evaluate(spark, cells.percent, inputs) == pytest.approx([1e36, -1e37, None])


def test_season_partition_labels_are_unique_and_path_safe(spark):
    seasons = ["S16", "s16", "S16 ", "S16\n", "", "None", "unknown", "../x", "战" * 300]
    labels = evaluate(spark, partitions.season_label, [*seasons, None])
    assert labels[:-1] == list(map(partitions.label_of_season, seasons))
    assert len({label.lower() for label in labels}) == len(labels)
    assert all(label.isalnum() and len(label) <= 32 for label in labels)


def test_gold_amount_has_no_rounding_errors(spark):
    amounts = range(20_000, 100_000, 100)
    assert evaluate(
        spark, cells.gold_amount, [f"{gold / 1000}k" for gold in amounts]
    ) == list(amounts)


def test_clock_text_rounds_minutes_down(spark):
    formatted = evaluate(spark, text.clock_text, [1865, 3700, 5, -1, None], pa.int32())
    assert formatted == ["31:05", "61:40", "0:05", "-1:59", None]


def test_weeks_start_on_monday_in_utc(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps = [
        datetime(2026, 11, 1, 23, 59, tzinfo=timezone.utc),
        datetime(2026, 11, 2, tzinfo=timezone.utc),
    ]
    weeks = evaluate(
        spark, partitions.week_label, timestamps, pa.timestamp("us", "UTC")
    )
    assert weeks == ["2026-10-26", "2026-11-02"]


def random_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices("""a é'"\\,:=[]{}1""", k=rng.randrange(6)))


def test_list_serialization_matches_python_repr_and_round_trips(spark):
    rng = random.Random(1)
    inputs = [
        [random_edge_case_text(rng) for _ in range(rng.randrange(4))]
        for _ in range(500)
    ]
    inputs.append(["x" * 50_000, *map(str, range(20_000))])
    serialized = evaluate(spark, lists.print_list, inputs, pa.list_(pa.string()))
    assert serialized == [str(values) for values in inputs]
    assert evaluate(spark, lists.parse_list, serialized) == inputs
