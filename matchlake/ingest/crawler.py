"""Identify, fetch and save missing or stale pages."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.ingest.games import pending_games
from matchlake.ingest.matches import (
    extract_game_links,
    get_distinct_tournaments,
    parse_match_lists,
)
from matchlake.ingest.menus import plan_coverage
from matchlake.lake import Lake
from matchlake.operators.dedup import min_row_per_key
from matchlake.operators.joins import hint_no_broadcast
from matchlake.sources.pages import latest_listing_pages, is_usable
from matchlake.sources.schemas import REQUEST_FIELDS, SCHEMAS
from matchlake.sources.site import (
    Transport,
    fetch_pages,
    http_transport,
    recorded_answers,
)

# Adds the HTTP response to each request row, like ``fetch_pages``.
Fetcher = Callable[[DataFrame], DataFrame]

# URL paths for each page kind.
_MENU_PATHS = {"filter_menu": "/players/list/", "season_menu": "/tournament/list/"}
_MATCH_LIST_PATH = "/tournament/tournament-matchlist/%s/"
# Format arguments are season, split and role, in that order.
_LIST_PATHS = {
    "tournament_feed": "/tournament/feed/?season=%1$s",
    "player_list": "/players/list/season-%1$s/split-%2$s/tournament-ALL/",
    "team_list": "/teams/list/season-%1$s/split-%2$s/tournament-ALL/",
    "role_list": "/champion/list/season-%1$s/split-%2$s/tournament-ALL/?role=%3$s",
}
# For these page kinds, the site expects the query string as POST form data.
_POST_PAGE_KINDS = ("tournament_feed", "role_list")
_TEXT_COLUMNS = {"listing_pages": "body", "game_pages": "html"}


def _encode_path_segment(col_name: str) -> Column:
    """Percent-encode a column for a URL path, adjusting the form encoding of ``url_encode``."""
    encoded = F.url_encode(col_name)
    for form_encoded, path_encoded in (
        ("+", "%20"),
        ("*", "%2A"),
        ("%7E", "~"),
        ("%2F", "/"),
    ):
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(path_encoded))
    return encoded


def _build_requests(df: DataFrame, **columns: Column) -> DataFrame:
    """Add the given columns and project to the request schema, filling missing fields with null."""
    df = df.withColumns(columns)
    null_string = F.lit(None).cast("string")
    return df.select(
        *(
            name if name in df.columns else null_string.alias(name)
            for name in REQUEST_FIELDS
        )
    )


def _filter_unfetched(lake: Lake, table_name: str, requests: DataFrame) -> DataFrame:
    """Return the requests whose URL has no usable fetch in the given page table."""
    usable_fetches = lake.read(table_name, missing_ok=True).where(
        is_usable(_TEXT_COLUMNS[table_name])
    )
    return requests.join(usable_fetches.select("url").distinct(), "url", "anti")


def menu_requests(lake: Lake) -> DataFrame:
    """Build requests for both menus, which are always fetched to find new seasons and splits."""
    urls = {kind: lake.settings.site_url + path for kind, path in _MENU_PATHS.items()}
    url_map = F.map_from_arrays(F.lit(list(urls)), F.lit(list(urls.values())))
    return _build_requests(
        lake.spark.range(1).select(F.explode(url_map).alias("page_kind", "url"))
    )


def list_requests(lake: Lake, renewed_season: str | None = None) -> DataFrame:
    """Build requests for planned and match lists with no usable page or in ``renewed_season``."""
    site_url = F.lit(lake.settings.site_url)
    needs_refresh = (F.col("season") == F.lit(renewed_season)).eqNullSafe(True)
    paths = [
        F.when(
            F.col("page_kind") == kind,
            F.format_string(path, "season", "split", "role_name"),
        )
        for kind, path in _LIST_PATHS.items()
    ]
    planned_lists = (
        plan_coverage(lake.read("listing_pages", missing_ok=True))
        .where((F.col("usable_pages") == 0) | needs_refresh)
        .withColumns(
            {"url": F.concat(site_url, F.coalesce(*paths)), "renewed": needs_refresh}
        )
    )
    match_list_url = F.concat(
        site_url, F.format_string(_MATCH_LIST_PATH, _encode_path_segment("tournament"))
    )
    match_lists = (
        lake.read("raw_tournaments", missing_ok=True)
        .where(F.col("trname") != "")
        .groupBy(F.col("trname").alias("tournament"))
        .agg(F.bool_or(needs_refresh).alias("renewed"))
        .withColumns({"url": match_list_url, "page_kind": F.lit("match_list")})
    )
    candidates = planned_lists.unionByName(match_lists, allowMissingColumns=True)
    requests = _build_requests(_filter_unfetched(lake, "listing_pages", candidates))
    if renewed_season is not None:
        requests = requests.union(_build_requests(candidates.where("renewed")))
    return min_row_per_key(requests, ["page_kind", "url"])


def summary_requests(lake: Lake) -> DataFrame:
    """Build requests for known tournaments' match summaries that have no usable page."""
    tournaments = get_distinct_tournaments(
        lake.read("raw_tournaments", missing_ok=True)
    )
    match_lists = latest_listing_pages(
        lake.read("listing_pages", missing_ok=True), "match_list"
    )
    match_lists = match_lists.join(tournaments, "tournament", "semi")
    urls = (
        parse_match_lists(match_lists, lake.settings.site_url)
        .select("match_url")
        .toDF("url")
    )
    unfetched_urls = _filter_unfetched(lake, "listing_pages", urls.distinct())
    return _build_requests(unfetched_urls, page_kind=F.lit("match_summary"))


def game_requests(lake: Lake) -> DataFrame:
    """Build requests for unloaded games linked from a match or summary that have no usable page."""
    matches, games, fetches = (
        lake.read(name, missing_ok=True)
        for name in ("raw_matches", "raw_games", "listing_pages")
    )
    summaries = extract_game_links(
        latest_listing_pages(fetches, "match_summary"), lake.settings.site_url
    )
    linked_urls = summaries.select(F.explode("games").alias("game_url")).distinct()
    linked_urls = linked_urls.join(
        hint_no_broadcast(games.select("game_url").distinct()), "game_url", "anti"
    )
    urls = (
        pending_games(matches, games).select("game_url").union(linked_urls).toDF("url")
    )
    return _build_requests(
        _filter_unfetched(lake, "game_pages", urls.distinct()), page_kind=F.lit("game")
    )


def pending_site_requests(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return requests for every list, match and game page that has no usable saved copy."""
    lake = Lake(spark, data_dir, **options)
    request_dfs = (list_requests(lake), summary_requests(lake), game_requests(lake))
    return reduce(DataFrame.union, request_dfs).select(
        "page_kind", "url", *REQUEST_FIELDS[2:]
    )


def _fetch_and_append(
    lake: Lake, table_name: str, requests: DataFrame, fetch: Fetcher
) -> DataFrame:
    """Fetch the on-site requests, append the responses to a page table and return the outcomes."""
    table = lake.extendable(table_name)
    text_column = _TEXT_COLUMNS[table_name]
    start_version = table.version()
    max_fetch_id = table.read().agg(F.max("fetch_id")).first()[0] or 0
    # URLs come from scraped pages, so do not follow external links.
    on_site_requests = requests.where(
        F.col("url").startswith(lake.settings.site_url + "/")
    )
    form_data = F.when(
        F.col("page_kind").isin(*_POST_PAGE_KINDS), F.substring_index("url", "?", -1)
    )
    table.append(
        fetch(on_site_requests.withColumn("form", form_data))
        .withColumn("fetch_id", F.monotonically_increasing_id() + max_fetch_id + 1)
        .withColumnRenamed("text", text_column)
        .select(*SCHEMAS[table_name].names)
    )
    new_fetches = table.read_since(start_version)
    page_kind = (
        F.col("page_kind") if "page_kind" in new_fetches.columns else F.lit("game")
    )
    return new_fetches.select(
        page_kind.alias("page_kind"),
        "url",
        "http_status",
        is_usable(text_column).alias("usable"),
    )


def _crawl(lake: Lake, job_name: str, fetch: Fetcher) -> DataFrame:
    """Fetch menus, lists, summaries and games in order, as each stage finds URLs for the next."""
    stages = (
        ("listing_pages", menu_requests),
        (
            "listing_pages",
            partial(list_requests, renewed_season=lake.settings.current_season),
        ),
        ("listing_pages", summary_requests),
        ("game_pages", game_requests),
    )
    with lake.log.run(job_name) as run:
        outcome_dfs = [
            _fetch_and_append(lake, name, get_requests(lake), fetch)
            for name, get_requests in stages
        ]
        outcomes = reduce(DataFrame.union, outcome_dfs)
        run.records, failure_count = outcomes.agg(
            F.count("*"), F.count_if(~F.col("usable"))
        ).first()
        if failure_count:
            run.warning = f"{failure_count} pages failed"
    return outcomes


def fetch_site_pages(
    spark: SparkSession, data_dir: str, transport: Transport = http_transport, **options
) -> DataFrame:
    """Fetch pending listing and game pages into the page tables, and return each outcome.

    The menus and the current season's lists are always refetched. Every response is saved,
    including failures; pages without a usable response are retried on the next run.
    """
    lake = Lake(spark, data_dir, **options)
    fetch = partial(fetch_pages, settings=lake.settings, transport=transport)
    return _crawl(lake, "fetch_site_pages", fetch)


def crawl_recorded_site(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Populate the page tables like ``fetch_site_pages``, replaying recorded responses offline."""
    lake = Lake(spark, data_dir, **options)
    responses = lake.read("site_responses")
    fetch = partial(recorded_answers, settings=lake.settings, responses=responses)
    return _crawl(lake, "crawl_recorded_site", fetch)
