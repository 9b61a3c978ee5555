import random
from html.parser import HTMLParser
from xml.etree.ElementTree import tostring

from matchlake.sources.markup import _PageParser

# Synthetic HTML fragments, some deliberately malformed.
HTML_FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "</DIV >",
        "<table>",
        "</table>",
        "<tr>",
        "<td>",
        "</td>",
        "</a>",
        "text",
    ),
    *(
        '<a href="x > y" href="">',
        '<a title="&amp;">',
        "<A CLASS='b'>",
        '<img alt="a b=c" />',
    ),
    *(
        "<script>",
        "</script>",
        "</#page>",
        "<!--",
        "-->",
        '<span class="',
        '"',
        "<li/>",
        "&am",
    ),
]


class ReferenceParser(_PageParser):
    parse_starttag = HTMLParser.parse_starttag
    parse_endtag = HTMLParser.parse_endtag
    updatepos = HTMLParser.updatepos


def test_plain_tags_do_not_fall_back_to_stdlib_parser(monkeypatch):
    for method in ("parse_starttag", "parse_endtag"):
        monkeypatch.delattr(HTMLParser, method)
    html = '<div class="row"><a href="/x">Ana</a><img alt="Ka" /></div>'
    assert tostring(_PageParser().read(html)[0], "unicode") == html


def test_parsed_tree_matches_reference_parser():
    rng = random.Random(1)
    for _ in range(3_000):
        html = "".join(rng.choices(HTML_FRAGMENTS, k=12))
        assert tostring(_PageParser().read(html)) == tostring(
            ReferenceParser().read(html)
        )


def test_consecutive_plain_tags_are_parsed_in_single_call():
    start_offsets = []

    class RecordingParser(_PageParser):
        def parse_starttag(self, offset: int) -> int:
            start_offsets.append(offset)
            return super().parse_starttag(offset)

    html = (
        "<table><tbody>"
        + '<tr><td class="x"><b>Ana</b> 1</td></tr>' * 50
        + "</tbody></table>"
    )
    assert tostring(RecordingParser().read(html)[0], "unicode") == html
    assert start_offsets == [0]
