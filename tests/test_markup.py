import time

import pyarrow as pa
import pytest

from matchlake.sources.markup import (
    TEXT,
    attribute,
    select_all,
    first,
    parse_html,
    struct_of,
)

CELLS = select_all("tr", select_all("td", TEXT))


def read(spark, html, extractor):
    pages_df = spark.createDataFrame([(1, html)], "id int, html string")
    return (
        parse_html(pages_df.coalesce(1), "html", extractor)
        .toArrow()
        .to_pylist()[0]["page"]
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<table><tr><td>a<td>b<tr><td>c</table>", [["a", "b"], ["c"]]),
        ("<TABLE><TR><TD> a &amp; <b>b</b>&nbsp;</TD></TR></TABLE>", [["a & b"]]),
        ("<div><table><tr><td>a</div></span>b</td></tr></table></div>", [["ab"]]),
        ("<table><tr><td>a</td><td>cut o", [["a", "cut o"]]),
        ('<table><tr><td>1 < 2<a title="x > cut o', [["1 < 2"]]),
        (
            "<tr><td>a<!-- <td>b</td> --><script>'<td>c</td>'</script>d</td></tr>",
            [["ad"]],
        ),
        ("<div>" * 5000 + "<tr><td>deep", [["deep"]]),
        ("<tr><td>a<![odd]>&#" + "9" * 5000 + ";<td>b", [["a\ufffd", "b"]]),
        (None, []),
    ],
    ids=[
        "no end tags",
        "case and entities",
        "stray end tags",
        "cut off in text",
        "cut off in a tag",
        "decoys",
        "deep",
        "junk",
        "null",
    ],
)
def test_parses_malformed_html(spark, html, expected):
    assert read(spark, html, CELLS) == expected


def test_unclosed_and_unmatched_tags_parse_within_time_limit(spark):
    start_time = time.perf_counter()
    assert read(spark, "<p>x" * 20_000 + "</b>" * 20_000 + "<tr><td>end", CELLS) == [
        ["end"]
    ]
    assert time.perf_counter() - start_time < 5


def test_selectors_match_full_class_names_and_direct_children_without_duplicates(spark):
    html = """<div class='a b'><div class="a"><p title="x > y">one</p></div>"""
    html += "<p class=bb>two</p></div>"
    extractor = struct_of(
        anywhere=select_all("div.a p", TEXT),
        children=select_all("div.b.a >p", TEXT),
        part_of_a_class=first("p.b", TEXT),
        titles=select_all("p", attribute("title")),
    )
    assert read(spark, html, extractor) == {
        "anywhere": ["one", "two"],
        "children": ["two"],
        "part_of_a_class": None,
        "titles": ["x > y", None],
    }


def test_large_arrow_batch_is_parsed_in_bounded_chunks(spark, monkeypatch):
    batch = pa.record_batch(
        {"id": range(1_000), "html": [f"<b>{n}</b>" for n in range(1_000)]}
    )
    pages_df = spark.createDataFrame(pa.table(batch))
    monkeypatch.setattr(
        type(pages_df), "mapInArrow", lambda _, parse, schema: list(parse([batch]))
    )
    parsed_batches = parse_html(pages_df, "html", first("b", TEXT))
    assert max(map(len, parsed_batches)) <= 128
    assert pa.Table.from_batches(parsed_batches).to_pylist() == [
        {"id": n, "page": str(n)} for n in range(1_000)
    ]
