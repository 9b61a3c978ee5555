"""Parse an HTML column into a nested column using declarative extractors.

Spark has no HTML parser, so this step runs Python's ``html.parser`` on Arrow batches. It only
extracts text and attributes; interpreting them is left to column expressions. For example,

    select_all("li.menu a", struct_of(label=TEXT, href=attribute("href")))

produces an ``array<struct<label, href>>``. A selector is a series of ``tag.class`` steps. Each step
searches the descendants of the previous match or, with a leading ``>``, only its direct children.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
_NON_RENDERED_TAGS = frozenset(("script", "style"))
# Maps a start tag to (open tags it implicitly closes, boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "li": ({"li"}, {"ul", "ol", "table"}),
    "a": ({"a"}, {"td", "th"}),
}
# Numeric entities this long are not valid code points and can exceed Python's int conversion limit.
_OVERLONG_ENTITY = re.compile("&#[0-9]{100,};?")
# Lowercase start tags with double-quoted attributes and no entities can skip the tolerant parser.
_SIMPLE_TAG_NAME = (
    "(a|b|br|div|h[1-6]|i|img|li|nav|p|span|table|tbody|td|th|thead|tr|ul)"
)
_SIMPLE_START_TAG = re.compile(
    _SIMPLE_TAG_NAME + r'((?: [a-z][a-z-]*+="[^"&]*+")*+)(?: ?/)?'
)
_SIMPLE_END_TAG = re.compile(f"/{_SIMPLE_TAG_NAME}")
_SIMPLE_ATTRIBUTE = re.compile(r' ([^=]++)="([^"]*+)"')
# Captures entity-free text and the content between the next tag's angle brackets.
_TEXT_AND_TAG = re.compile("([^<&]*+)<([^<>]{1,500}+)>")
# Pages from the same site share most of their tags, so cache up to this many parsed tags.
_TAG_CACHE_SIZE = 10_000
# Parsed Python objects use several times the memory of the raw HTML, so keep batches small.
_PARSE_BATCH_SIZE = 128


class _SimpleTagCache(dict):
    """Cache mapping raw tag text to ``(name, attributes)``.

    End tags map to ``(name, None)``, and tags that need the full parser to ``(None, None)``.
    """

    def __missing__(self, text: str) -> tuple[str | None, dict[str, str] | None]:
        if len(self) >= _TAG_CACHE_SIZE:
            self.clear()
        if start_match := _SIMPLE_START_TAG.fullmatch(text):
            self[text] = start_match[1], dict(
                reversed(_SIMPLE_ATTRIBUTE.findall(start_match[2]))
            )
        else:
            self[text] = text[1:] if _SIMPLE_END_TAG.fullmatch(text) else None, None
        return self[text]


class _PageParser(HTMLParser):
    """Builds an element tree from HTML, tolerating missing, unmatched or truncated end tags."""

    def __init__(self, tag_cache: _SimpleTagCache | None = None):
        super().__init__()
        self._plain_tags = _SimpleTagCache() if tag_cache is None else tag_cache
        self._builder = TreeBuilder()
        self._open: list[str] = []
        # Depths of the open elements by tag name, to avoid a stack scan on unmatched end tags.
        self._depths: dict[str, list[int]] = defaultdict(lambda: [-1])

    def read(self, html: str) -> Element:
        self.handle_starttag("#page", [])
        self.feed(_OVERLONG_ENTITY.sub("\ufffd", html))
        # Flush any trailing text, but discard truncated markup.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_nearest(("#page",), ())
        return self._builder.close()

    def parse_starttag(self, start: int) -> int:
        return self._read_plain(start) or super().parse_starttag(start)

    def parse_endtag(self, start: int) -> int:
        return (
            not self.cdata_elem and self._read_plain(start)
        ) or super().parse_endtag(start)

    def _read_plain(self, start: int) -> int | None:
        """Consume consecutive simple tags and text. Return the end offset, or None if no match."""
        html = self.rawdata
        tag_cache = self._plain_tags
        match_token = _TEXT_AND_TAG.match
        builder = self._builder
        open_tags = self._open
        depths = self._depths
        end = start
        while token := match_token(html, end):
            text, raw_tag = token.groups()
            tag, attributes = tag_cache[raw_tag]
            if tag is None:
                break
            if text and open_tags[-1] not in _NON_RENDERED_TAGS:
                builder.data(text)
            if attributes is not None:
                self._start(tag, attributes)
            elif tag == open_tags[-1]:
                depths[tag].pop()
                builder.end(open_tags.pop())
            else:
                self.handle_endtag(tag)
            end = token.end()
        return end if end > start else None

    def updatepos(self, start: int, end: int) -> int:
        """Skip line and column tracking, since positions are never used."""
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._start(tag, {name: value or "" for name, value in reversed(attrs)})

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            if self._open[-1] not in boundary_tags:
                self._end_nearest(tags_to_close, boundary_tags)
        self._builder.start(tag, attributes)
        if tag in _VOID_TAGS:
            self._builder.end(tag)
        else:
            self._depths[tag].append(len(self._open))
            self._open.append(tag)

    # Match browser behavior: ignore self-closing slashes and treat any `<![...>` as a comment.
    handle_startendtag = handle_starttag
    parse_marked_section = HTMLParser.parse_bogus_comment

    def handle_endtag(self, tag: str) -> None:
        if tag == self._open[-1]:
            self._end_last()
        else:
            self._end_nearest((tag,), ("table",))

    def handle_data(self, data: str) -> None:
        if self._open[-1] not in _NON_RENDERED_TAGS:
            self._builder.data(data)

    def _end_last(self) -> None:
        self._depths[self._open[-1]].pop()
        self._builder.end(self._open.pop())

    def _end_nearest(
        self, tags: Collection[str], boundary_tags: Collection[str]
    ) -> None:
        """Close the innermost match and its descendants, unless it has an open boundary tag."""
        depth = max(self._depths[tag][-1] for tag in tags)
        if depth >= 0 and all(self._depths[tag][-1] <= depth for tag in boundary_tags):
            while len(self._open) > depth:
                self._end_last()


class Extractor(NamedTuple):
    """A function that extracts a value from an element, with the value's Spark data type."""

    data_type: DataType
    read: Callable[[Element], object]


TEXT = Extractor(StringType(), lambda element: "".join(element.itertext()).strip())


def attribute(name: str) -> Extractor:
    """Extract an attribute's value, or null if it is missing."""
    return Extractor(StringType(), lambda element: element.get(name))


def struct_of(**fields: Extractor) -> Extractor:
    """Extract a struct whose fields are all read from the same element."""
    data_type = StructType(
        [StructField(name, field.data_type) for name, field in fields.items()]
    )
    readers = [field.read for field in fields.values()]
    return Extractor(
        data_type, lambda element: tuple([read(element) for read in readers])
    )


def select_all(selector: str, item: Extractor) -> Extractor:
    """Extract an array with one item per element matching the selector, in document order."""
    find = _compile_selector(selector)
    return Extractor(
        ArrayType(item.data_type), lambda element: list(map(item.read, find(element)))
    )


def first(selector: str, item: Extractor) -> Extractor:
    """Extract an item from the first element matching the selector, or null if none matches."""
    find = _compile_selector(selector)
    return Extractor(
        item.data_type, lambda element: next(map(item.read, find(element)), None)
    )


def _compile_selector(selector: str) -> Callable[[Element], Iterable[Element]]:
    steps = []
    for step in selector.split():
        tag, *classes = step.removeprefix(">").split(".")
        steps.append(
            (
                Element.findall if step.startswith(">") else Element.iter,
                tag,
                set(classes),
            )
        )

    def find_matches(root: Element) -> Iterable[Element]:
        matches = (root,)
        for traverse, tag, classes in steps:
            matches = {
                element: None
                for parent in matches
                for element in traverse(parent, tag)
                if element is not parent
                and (not classes or classes.issubset(element.get("class", "").split()))
            }
        return matches

    # Fast path: a single step never matches an element twice, so it needs no deduplication.
    def find_descendants(root: Element) -> Iterable[Element]:
        _, tag, classes = steps[0]
        matches = root.iter(tag)
        if root.tag == tag:
            next(matches)
        if not classes:
            return matches
        return (
            node for node in matches if classes.issubset(node.get("class", "").split())
        )

    return (
        find_matches if len(steps) > 1 or selector.startswith(">") else find_descendants
    )


def parse_html(pages: DataFrame, column: str, extractor: Extractor) -> DataFrame:
    """Replace the HTML column with an extracted ``page`` column, passing other columns through."""
    base_schema = pages.drop(column).schema
    page_type = to_arrow_type(extractor.data_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tag_cache = _SimpleTagCache()
        for batch in batches:
            for offset in range(0, len(batch), _PARSE_BATCH_SIZE):
                chunk = batch.slice(offset, _PARSE_BATCH_SIZE)
                trees = (
                    _PageParser(tag_cache).read(html.as_py() or "")
                    for html in chunk[column]
                )
                parsed = pa.array([extractor.read(tree) for tree in trees], page_type)
                yield pa.record_batch(
                    [*chunk.select(base_schema.names).columns, parsed],
                    [*base_schema.names, "page"],
                )

    return pages.mapInArrow(
        parse_batches,
        StructType([*base_schema, StructField("page", extractor.data_type)]),
    )
