"""Test the page ingestion jobs on the sample tables against regex-based reference parsers.

Unlike the jobs, the reference parsers depend on the exact layout of the sample pages.
"""

import ast
import json
import re
from collections import Counter
from html import unescape

import pyarrow as pa
import pytest
from matchlake.ingest.game_pages import game_page_player_ids
from matchlake.ingest.games import ingest_games, ingest_player_games
from matchlake.ingest.listings import ingest_players, ingest_teams, ingest_tournaments
from matchlake.ingest.matches import ingest_matches
from matchlake.ingest.repairs import repair_loaded_games
from matchlake.plans.ingests import run_all_ingests
from matchlake.sources.schemas import (
    GAME_FIELDS,
    SCHEMAS,
    TEAM_HEADERS,
    TOURNAMENT_FIELDS,
)
from tests.made_up_pages import LIST_CLASSES
from tests.support import (
    SITE,
    assert_close,
    run_reference_sql,
    read_table,
    rows,
    write_tables,
)


@pytest.fixture(scope="module")
def data(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def tables(data) -> dict[str, list[dict]]:
    return {name: read_table(data, name) for name in SCHEMAS}


def latest_pages(fetches: list[dict], page_kind: str | None = None) -> list[dict]:
    pages = {}
    for fetch in sorted(fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])):
        text = fetch.get("html") or fetch.get("body")
        if fetch["http_status"] == 200 and text and fetch.get("page_kind") == page_kind:
            text = re.sub(r"(?s)<!--.*?-->|<script>.*?</script>", "", text).replace(
                "TD>", "td>"
            )
            pages[fetch["url"]] = {
                **fetch,
                "text": re.sub(r"='([^'\"]*)'", r'="\1"', text),
            }
    return list(pages.values())


def find(pattern: str, markup: str, default=None):
    regex_match = re.search(pattern, markup, re.DOTALL)
    return regex_match[1] if regex_match else default


def plain(markup: str) -> str:
    return unescape(re.sub("<[^>]*>", "", markup)).strip()


def extract_tables(markup: str, css_classes: str) -> list[str]:
    return re.findall(rf'(?s)<table class="{css_classes}">(.*?)(?:</table>|\Z)', markup)


def extract_cells(table: str) -> list[list[str]]:
    return [
        re.findall(r"(?s)<td.*?(?=</td>|\Z)", row) for row in table.split("<tr>")[1:]
    ]


def parse_listing_rows(tables, page_kind: str, css_classes: str):
    for page in latest_pages(tables["listing_pages"], page_kind):
        for table in extract_tables(page["text"], css_classes)[:1]:
            headers = [plain(header) for header in re.findall(r"<th>([^<]*)", table)]
            yield from ((page, headers, cells) for cells in extract_cells(table)[1:])


def to_raw_row(entry: dict, known_fields: list[str]) -> tuple:
    extras = {
        name: str(value) for name, value in entry.items() if name not in known_fields
    }
    return (
        *(str(entry.get(name, "")) for name in known_fields),
        to_compact_json(extras),
    )


def to_compact_json(fields: dict) -> str:
    return (
        json.dumps(fields, separators=(",", ":"), ensure_ascii=False) if fields else ""
    )


def attempt(parse, text, expected_type):
    try:
        value = parse(text or "")
    except (ValueError, SyntaxError):
        return None
    return value if isinstance(value, expected_type) else None


def tournaments(tables):
    for page in latest_pages(tables["listing_pages"], "tournament_feed"):
        for entry in attempt(json.loads, page["body"], list) or []:
            if isinstance(entry, dict):
                yield to_raw_row(
                    entry | {"season": page["season"] or ""}, TOURNAMENT_FIELDS
                )


def players(tables):
    for page, _, cells in parse_listing_rows(tables, "player_list", LIST_CLASSES):
        if len(cells) >= 26 and "<a" in cells[0]:
            player_fields = (
                plain(cells[0]),
                find('href="(.*?)"', cells[0]),
                plain(find("<span>(.*?)<", cells[1], cells[1])),
            )
            yield (
                *player_fields,
                *map(plain, cells[2:26]),
                page["season"] or "",
                page["split"] or "",
                "",
            )


def teams(tables):
    for page, headers, cells in parse_listing_rows(tables, "team_list", LIST_CLASSES):
        values = {"Season": page["season"] or ""} | dict(
            zip(headers, map(plain, cells))
        )
        if len(cells) >= 2 and values.get("Name"):
            *known_values, extras = to_raw_row(values, list(TEAM_HEADERS.values()))
            yield (
                *known_values,
                page["split"] or "",
                to_compact_json({"extras": extras}),
            )


def linked_games(tables) -> dict[str, list[str]]:
    return {
        page["url"]: [
            SITE + path
            for path in re.findall(
                r'menu-button"><a href="\.\.([^"]*/page-game/)', page["text"]
            )
        ]
        for page in latest_pages(tables["listing_pages"], "match_summary")
    }


def matches(tables):
    known_tournaments = {row["trname"] for row in tables["raw_tournaments"]} - {None}
    game_urls_by_match = linked_games(tables)
    for page, _, cells in parse_listing_rows(tables, "match_list", 'table_list[^"]*'):
        if (
            page["tournament"] in known_tournaments
            and len(cells) >= 7
            and "<a" in cells[0]
        ):
            name, team1, score, team2, *details = map(plain, cells[:7])
            url = f"{SITE}/game/stats/{find(r'/game/stats/([0-9]+)', cells[0])}/page-summary/"
            outcomes = {
                "victory" in cells[3]: (team2, team1),
                "victory" in cells[1]: (team1, team2),
            }
            is_valid_score = re.fullmatch(r"\d+ *- *\d+", score)
            best_of = (
                max(map(int, score.split("-"))) * 2 - 1 if is_valid_score else None
            )
            team_fields = team1, team2, *outcomes.get(True, ("None", "None"))
            yield (
                name,
                page["tournament"],
                url,
                *team_fields,
                score,
                *details,
                str(best_of),
                str(game_urls_by_match.get(url, [])),
                "",
            )


def pending_pages(tables, target_table: str) -> list[dict]:
    url_lists = [
        attempt(ast.literal_eval, row["game_urls"], list) or []
        for row in tables["raw_matches"]
    ]
    pending_urls = {url for urls in url_lists for url in urls} - {
        row["game_url"] for row in tables[target_table]
    }
    return [
        page
        for page in latest_pages(tables["game_pages"])
        if page["url"] in pending_urls
    ]


def team_rows(tables, pages=None):
    def extract_alt_texts(icon_size: str, markup: str) -> str:
        return str(
            [
                unescape(alt)
                for alt in re.findall(rf'icon_{icon_size}[^"]*" alt="([^"]+)"', markup)
            ]
        )

    for page in pages or pending_pages(tables, "raw_games"):
        for block in page["text"].partition("<table")[0].split('"col-12 col-sm-6"')[1:]:
            header = find('line-header">(.*?)</div>', block, "")
            if "<a" in header and "min-height" in block:
                icons = ("Kills", "Towers", "Dragons", "Nashor")
                yield (
                    plain(header.partition("</a>")[0]),
                    "WIN" if "WIN" in header else "LOSS",
                    *(
                        find(rf'{icon}"> ([0-9]+)(?:<|\Z)', block, "None")
                        for icon in icons
                    ),
                    find(r'Gold"> ([^<\s]+)', block, "None"),
                    *(
                        str(f'alt="First {name}"' in block)
                        for name in ("Blood", "Tower")
                    ),
                    extract_alt_texts("XS", block),
                    *(
                        extract_alt_texts(
                            "medium",
                            find(rf">{label}</div>(.*?)(?:</div>|\Z)", block, ""),
                        )
                        for label in ("Bans", "Picks")
                    ),
                    page["url"],
                    "",
                )


def player_rows_with_ids(pages):
    for page in pages:
        player_tables = extract_tables(page["text"], "playersInfosLine striped")
        game_number = find(r'active"><a[^>]*>Game ([0-9]+)<', page["text"], "1")
        for side, table in zip(
            ("blue", "red"), player_tables if len(player_tables) > 1 else []
        ):
            team = plain(
                find(f'{side}-line-header"><a[^>]*>(.*?)</a>', page["text"], "")
            )
            for cells in (cells for cells in extract_cells(table) if len(cells) >= 4):
                player = plain(find("player-stats[^>]*>(.*)", cells[0], "None"))
                champion = unescape(find('title="(.*?) stats"', cells[0], "None"))
                kda = find(r"\A(\d+/\d+/\d+)\Z", plain(cells[-2]), "0/0/0").split("/")
                creep_score = find(r"\A(\d+)(?:\s|\Z)", plain(cells[-1]), "0")
                row = (
                    page["url"],
                    game_number,
                    player,
                    team,
                    side,
                    champion,
                    *kda,
                    creep_score,
                    "",
                )
                yield find(r"player-stats/(\d+)", cells[0]), row


def player_lines(tables):
    return (
        row
        for _, row in player_rows_with_ids(pending_pages(tables, "raw_player_games"))
    )


def player_ids(tables):
    appearances = {
        (int(player_id), row[2], row[0])
        for player_id, row in player_rows_with_ids(latest_pages(tables["game_pages"]))
        if player_id
    }
    return [
        (*player_key, game_count)
        for player_key, game_count in Counter(
            entry[:2] for entry in appearances
        ).items()
    ]


def role_picks(tables):
    period_ranks = {
        ("S16", split): rank
        for rank, split in enumerate(("Summer", "Spring", "Winter"), 1)
    }
    picks_by_champion_role = {}
    for page, headers, cells in parse_listing_rows(tables, "role_list", "table_list"):
        picks_index = min(
            (index for index, header in enumerate(headers) if "Pick" in header),
            default=len(cells),
        )
        period = period_ranks.get((page["season"], page["split"]))
        if (
            period
            and page["role_name"]
            and picks_index < len(cells)
            and "<a" in cells[0]
        ):
            picks = int(find(r"\A([+-]?[0-9]+)\Z", plain(cells[picks_index]), "0"))
            picks_by_champion_role.setdefault(
                (plain(cells[0]), page["role_name"]), []
            ).append((picks, period))
    return [
        (*key, sum(picks for picks, _ in entries), min(period for _, period in entries))
        for key, entries in picks_by_champion_role.items()
    ]


def game_records(tables):
    records = {
        row["record_id"]: row
        for row in tables["scraped_records"]
        if row["record_kind"] == "game"
    }
    payloads = {
        record_id: attempt(json.loads, row["payload"], dict)
        for record_id, row in records.items()
    }
    return [
        (record_id, *to_raw_row(payload, GAME_FIELDS))
        for record_id, payload in payloads.items()
        if payload is not None
    ]


@pytest.mark.parametrize(
    ("job", "second_reading"),
    [
        (ingest_tournaments, tournaments),
        (ingest_players, players),
        (ingest_teams, teams),
        (ingest_matches, matches),
        (ingest_games, team_rows),
        (ingest_player_games, player_lines),
        (game_page_player_ids, player_ids),
    ],
)
def test_job_output_matches_reference_parser(spark, data, tables, job, second_reading):
    expected = list(second_reading(tables))
    assert expected
    assert_close(rows(job(spark, data)), expected)


def raw_rows(table_name: str, values) -> list[dict]:
    return [dict(zip(SCHEMAS[table_name].names, row)) for row in values]


@pytest.fixture(scope="module")
def enlarged(tables) -> dict[str, list[dict]]:
    updated_tables = dict(tables)
    parsers = {
        "raw_tournaments": tournaments,
        "raw_matches": matches,
        "raw_games": team_rows,
        "raw_player_games": player_lines,
    }
    for name, parser in parsers.items():
        updated_tables[name] = updated_tables[name] + raw_rows(
            name, parser(updated_tables)
        )
    return updated_tables


def test_run_all_ingests_reports_row_count_per_job(spark, data, tables, enlarged):
    expected = {
        f"scrape_{name}": len(enlarged[f"raw_{name}"]) - len(tables[f"raw_{name}"])
        for name in ("tournaments", "matches", "games")
    }
    expected |= {
        f"scrape_{parser.__name__}": len(list(parser(tables)))
        for parser in (players, teams)
    }
    expected["scrape_load_champ_roles"] = len({row[0] for row in role_picks(tables)})
    assert dict(rows(run_all_ingests(spark, data), "job_name", "row_count")) == expected


def test_repair_counts_differences_between_parsed_and_loaded_rows(
    spark, data, tables, tmp_path
):
    pages = latest_pages(tables["game_pages"])
    parsed_dir = write_tables(
        tmp_path,
        raw_games=raw_rows("raw_games", team_rows(tables, pages)),
        raw_player_games=raw_rows(
            "raw_player_games", (row for _, row in player_rows_with_ids(pages))
        ),
    )
    all_old_teams, all_new_teams, all_old_players, all_new_players = (
        rows(run_reference_sql(data_dir, name).drop_columns("extras"))
        for name in ("load_games", "load_player_games")
        for data_dir in (data, parsed_dir)
    )
    expected = []
    for page in pages:
        old_teams, new_teams, old_players, new_players = (
            {row for row in loaded_rows if page["url"] in row[:2]}
            for loaded_rows in (
                all_old_teams,
                all_new_teams,
                all_old_players,
                all_new_players,
            )
        )
        change_counts = [
            len(new_teams - old_teams),
            len(old_teams - new_teams),
            len(new_players - old_players),
            len(old_players - new_players),
        ]
        outcome = "replaced" if any(change_counts) else "unchanged"
        if (len(new_teams), len(new_players)) != (2, 10):
            outcome = "page_incomplete"
            change_counts = [0] * 4
        expected += [(page["url"], page["fetch_id"], outcome, *change_counts)] * bool(
            old_teams or old_players
        )
    assert expected
    assert rows(repair_loaded_games(spark, data)) == sorted(expected)
