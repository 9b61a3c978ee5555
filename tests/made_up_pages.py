"""Builders for synthetic HTML test pages that mirror the source site's markup."""

from html import escape

from tests.support import SITE, make_fetch, match_url

LIST_CLASSES = "table_list playerslist tablesaw trhover"


def link(href: str, text: str) -> str:
    return f'<a href="{href}"> {escape(text)} </a>'


def table(classes: str, headers: list[str], *table_rows: list[str]) -> str:
    """Build an HTML table, wrapping each cell in a ``td`` tag unless it already starts with one."""
    header_cells = "".join(f"<th>{header}</th>" for header in headers)
    body = "".join(
        "<tr>"
        + "".join(
            cell if cell.startswith("<td") else f"<td>{cell}</td>" for cell in row
        )
        + "</tr>"
        for row in table_rows
    )
    content = f"<thead><tr>{header_cells}</tr></thead><tbody>{body}</tbody>"
    return f'<table class="{classes}">{content}</table>'


def icons(classes: str, *alt_texts: str) -> str:
    return "".join(f'<img class="{classes}" alt="{escape(alt)}">' for alt in alt_texts)


def side_block(
    colour,
    team,
    result="WIN",
    scores=(),
    first_objectives=(),
    dragons=(),
    bans=(),
    picks=(),
) -> str:
    score_boxes = "".join(
        f'<span class="score-box"><img alt="{alt}"> {text}</span>'
        for alt, text in scores
    )
    draft_rows = "".join(
        f'<div class="row"><div class="col-2">{label}</div>'
        f'<div class="col-10">{icons("champion_icon_medium rounded", *names)}</div></div>'
        for label, names in (("Bans", bans), ("Picks", picks))
    )
    return (
        f'<div class="col-12 col-sm-6"><div class="col-12 {colour}-line-header">'
        f'{link("../teams/", team)} - {result}</div><div class="row" style="min-height:64px">'
        f'{score_boxes}{icons("champion_icon_XS", *dragons)}</div>'
        f'{icons("champion_icon_light", *first_objectives)}{draft_rows}</div>'
    )


def player_cells(
    name, champion="Ka", kda="1/2/3", cs="200", player_id="7"
) -> list[str]:
    portrait = f'<a href="../champion/champion-stats/1/" title="{escape(champion)} stats"><img></a>'
    return [
        f"{portrait}&nbsp;{link(f'../players/player-stats/{player_id}/', name)}",
        "<br>",
        kda,
        cs,
    ]


def game_page(blocks, player_tables=(), menu_entry="Game 1") -> str:
    tables = "".join(
        table("playersInfosLine striped", ["Player"], *rows) for rows in player_tables
    )
    return (
        "<html><body>"
        f'<ul><li class="nav-item game-menu-button-active"><a>{menu_entry}</a></li></ul>'
        f'<div class="row rowbreak">{"".join(blocks)}</div>{tables}</body></html>'
    )


def simple_game_page(blue="Owls", red="Foxes") -> str:
    blocks = [
        side_block("blue", blue, picks=["Ka"]),
        side_block("red", red, "LOSS", bans=["Zu"]),
    ]
    return game_page(
        blocks, [[player_cells(f"{blue} one")], [player_cells(f"{red} one")]]
    )


def match_cells(
    game: int, score="2 - 1", victor: int | None = 1, href=None
) -> list[str]:
    css_classes = [
        "text_victory" if victor == team_number else "text_plain"
        for team_number in (1, 2)
    ]
    team1_cell, team2_cell = (
        f'<td class="text-center {css_class}">{team}</td>'
        for css_class, team in zip(css_classes, ("Owls", "Foxes"))
    )
    href = href or f"../game/stats/{game}/page-summary/"
    return [
        link(href, f"Match {game}"),
        team1_cell,
        score,
        team2_cell,
        "WEEK1",
        "16.1",
        "2026-03-01",
    ]


def match_list(tournament: str, *matches: list[str], **kwargs) -> dict:
    body = table("table_list striped", ["Game"], *matches)
    return make_fetch(
        f"{SITE}/matches/{tournament}",
        body,
        page_kind="match_list",
        tournament=tournament,
        **kwargs,
    )


def summary_body(*game_ids: int) -> str:
    hrefs = [
        "../game/stats/0/page-summary/",
        *(f"../game/stats/{game_id}/page-game/" for game_id in game_ids),
    ]
    entries = "".join(
        f'<li class="nav-item game-menu-button">{link(href, "Game")}</li>'
        for href in hrefs
    )
    return (
        f'<ul>{entries}</ul><p>{link("../game/stats/999/page-game/", "See also")}</p>'
    )


def match_summary(*game_ids: int, **kwargs) -> dict:
    return make_fetch(
        match_url(game_ids[0]),
        summary_body(*game_ids),
        page_kind="match_summary",
        **kwargs,
    )


def filter_menu_body(seasons, splits, roles=("ALL", "TOP", "MID")) -> str:
    menus = (
        [link(f"./list/season-{season}/split-Spring/", season) for season in seasons],
        [link(f"./list/season-S15/split-{split}/", split) for split in splits],
        [f'<a href="#" role-val="{name}">{name}</a>' for name in roles],
    )
    return "".join(
        table("region_filter", [], [*links, link("#top", "Top")]) for links in menus
    )


def season_menu_body(seasons) -> str:
    return "".join(
        f"""<li class="season-link"><a onclick='show("{name}")'>x</a>"""
        for name in seasons
    )


def make_menu_fetches(
    seasons=("S15", "S16"), splits=("ALL", "Spring", "Summer"), **kwargs
) -> list[dict]:
    return [
        make_fetch(
            f"{SITE}/players/list/",
            filter_menu_body(seasons, splits),
            page_kind="filter_menu",
            **kwargs,
        ),
        make_fetch(
            f"{SITE}/tournament/list/",
            season_menu_body(seasons),
            page_kind="season_menu",
            **kwargs,
        ),
    ]
