"""Strip the markup from a web page, producing one line per text block and blank lines for structural tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import chain

from firmlink.llm import html_hints

# A blank line count larger than any window, which forces a region boundary.
BARRIER_GAP = 1 << 30

# Element categories, based on the HTML standard.
_RAW_TEXT_TAGS = frozenset("script style title textarea iframe".split())
_HIDDEN_TAGS = frozenset(
    "template noscript svg canvas object audio video select button".split()
)
_CELL_TAGS = frozenset("td th".split())
_CONTAINER_TAGS = (
    html_hints.BOILERPLATE_TAGS
    | _CELL_TAGS
    | frozenset("main article div center fieldset".split())
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        "section p pre blockquote address ul ol li dl dt dd table caption tr figure figcaption details summary".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}

# Matches a comment, a tag, or anything else browsers treat as a comment. Unterminated markup runs to the end of input.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{8})0*([0-9]+)")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SENTENCE_ENDS = tuple(".!?…。")
_MIN_PARAGRAPH_CHARS = 80


@dataclass(frozen=True)
class Line:
    """A text block preceded by `gap` blank lines. Its `weight` is its length, or zero for links and boilerplate.

    `box` is the id of the innermost article or multi-line container, or 0 for the page itself. `is_marked` is true
    inside an element marked as an article. `in_home` is true inside the content root, the container that holds the
    headline and its body text.
    """

    text: str
    gap: int
    weight: int
    box: int
    is_headline: bool
    is_marked: bool
    in_home: bool


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    attributes: dict[str, str] = field(default_factory=dict)
    chars: int = 0
    lines: int = 0
    paragraphs: int = 0
    inner_containers: int = 0
    holds_headline: bool = False
    holds_prose: bool = False
    holds_run: bool = False
    is_furniture: bool = False
    in_header: bool = False
    in_article: bool = False
    in_main: bool = False
    in_home: bool = False
    blank_lines: int = 0
    box: int = 0

    @property
    def is_box(self) -> bool:
        return (
            self.tag in _CONTAINER_TAGS
            and self.lines > 1
            or self.in_article
            and not self.parent.in_article
        )


def extract_text_lines(html: str, use_hints: bool = True) -> list[Line]:
    """Return the page's text blocks in order, with character references decoded and whitespace collapsed.

    Each start or end tag of a container adds one blank line, or two if it holds several containers. Hints adjust only
    those counts and the weights: they put barrier gaps around the article and boilerplate, and remove boilerplate
    inside the article without leaving a gap.
    """
    parser = _PageParser(html, use_hints)
    _compute_element_stats(parser.elements)
    if use_hints:
        _apply_hints(parser.elements)
    for element_id, element in enumerate(parser.elements[1:], start=1):
        element.box = element_id if element.is_box else element.parent.box
    lines, gap = [], 0
    for text, link_chars, element, boundaries in parser.blocks:
        gap += sum(boundary.blank_lines for boundary in boundaries)
        is_heading = element.tag in _HEADING_TAGS
        is_sentence = text.endswith(_SENTENCE_ENDS)
        is_header_metadata = element.in_header and not (
            is_heading or is_sentence or len(text) >= _MIN_PARAGRAPH_CHARS
        )
        if element.in_article and element.is_furniture or is_header_metadata:
            continue
        is_prose = (
            element.in_article
            or 2 * link_chars <= len(text)
            or is_sentence
            and link_chars < len(text)
        )
        weight = len(text) if is_prose and not element.is_furniture else 0
        is_headline = use_hints and element.tag == "h1" and weight > 0
        lines.append(
            Line(
                text,
                gap,
                weight,
                element.box,
                is_headline,
                element.in_article,
                element.in_home,
            )
        )
        gap = 0
    return lines


class _PageParser:
    """Parses a page into block elements and their text, implicitly closing unclosed tags as a browser does."""

    def __init__(self, html: str, use_hints: bool):
        self.elements = [_Element("body")]
        self.blocks: list[tuple[str, int, _Element, list[_Element]]] = []
        self._use_hints = use_hints
        self._open = [("", self.elements[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._crossed: list[_Element] = []
        self._pieces: list[str] = []
        self._link_chars = 0

        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not match[3].endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            elif tag:
                self._start(tag, match[3])
                if match[3].endswith("/"):
                    self._end(tag)
        self._add_text(html[pos:])
        self._end_line()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            while self._open[-1][0] in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end(self._open[-1][0])
        _, element, is_hidden = self._open[-1]
        if not is_hidden and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            self._end_line()
        if tag in _VOID_TAGS:
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_hidden |= (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if tag not in _BLOCK_TAGS:
            is_hidden |= self._use_hints and html_hints.is_advert(attributes)
        elif not is_hidden:
            self.elements.append(element := _Element(tag, element, attributes))
            self._crossed.append(element)
        self._open.append((tag, element, is_hidden))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        while self._open_tags[tag]:
            innermost_tag, element, is_hidden = self._open[-1]
            if innermost_tag in _BLOCK_TAGS and not is_hidden:
                if tag not in _BLOCK_TAGS and tag != "a":
                    return
                self._end_line()
                self._crossed.append(element)
            self._open.pop()
            self._open_tags[innermost_tag] -= 1
            if innermost_tag == tag:
                return

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            # Truncate long numeric references: eight digits already exceed the Unicode range, and int() rejects
            # strings with thousands of digits.
            self._pieces.append(
                text := unescape(
                    _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#{match[1][:8]}", text)
                )
            )
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1][1]
            self.blocks.append((text, self._link_chars, element, self._crossed))
            self._crossed = []
            element.chars += len(text)
            element.lines += 1
            if element.tag not in _HEADING_TAGS:
                element.paragraphs += (
                    len(text) - self._link_chars >= _MIN_PARAGRAPH_CHARS
                )
                element.holds_prose |= element.paragraphs > 0 or text.endswith(
                    _SENTENCE_ENDS
                )
        self._pieces, self._link_chars = [], 0


def _compute_element_stats(elements: list[_Element]) -> None:
    """Aggregate content statistics bottom-up, then derive each element's blank line count."""
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.chars += element.chars
        parent.lines += element.lines
        is_container = element.tag in _CONTAINER_TAGS and element.tag not in _CELL_TAGS
        parent.inner_containers += (
            element.lines > 0 if is_container else element.inner_containers
        )
        element.holds_headline |= element.tag in ("h1", "main")
        parent.holds_headline |= element.holds_headline
    for element in elements[1:]:
        if element.tag in _CELL_TAGS:
            # Treat multi-line cells as page layout and other cells as tabular data.
            element.blank_lines = BARRIER_GAP * (element.lines > 1)
        elif element.tag in _CONTAINER_TAGS and element.lines:
            element.blank_lines = 1 + (element.inner_containers > 1)


def _apply_hints(elements: list[_Element]) -> None:
    for element in elements[1:]:
        parent, tag = element.parent, element.tag
        in_content = parent.in_article or parent.in_main
        is_article = html_hints.is_article(tag, element.attributes)
        signals = (
            set()
            if tag in _HEADING_TAGS
            else html_hints.find_boilerplate_signals(
                tag, element.attributes, in_content
            )
        )
        is_content_header = signals == {"header"} and in_content
        wraps_article = (
            element.holds_headline
            and signals != {"header"}
            and 2 * element.chars > elements[0].chars
        )
        is_comment = (
            tag == "article" and parent.in_article and not element.holds_headline
        )
        is_boilerplate = (
            bool(signals) and not wraps_article and not is_content_header or is_comment
        )
        element.is_furniture = parent.is_furniture or is_boilerplate
        element.in_header = parent.in_header or is_content_header
        element.in_article = (
            parent.in_article or is_article and not element.is_furniture
        )
        element.in_main = parent.in_main or tag == "main"
        if parent.in_article or is_content_header:
            element.blank_lines = 0
        elif is_boilerplate or is_article or tag == "main":
            element.blank_lines = BARRIER_GAP

    if content_root := _find_content_root(elements):
        content_root.in_home, content_root.blank_lines = True, (
            content_root.blank_lines if content_root.in_article else BARRIER_GAP
        )
    for element in elements[1:]:
        element.in_home |= element.parent.in_home


def _find_content_root(elements: list[_Element]) -> _Element | None:
    """Return the first headline's innermost container with a run of paragraphs, falling back to one with a sentence.

    User comments do not form such a run, because each has its own container.
    """
    for element in reversed(elements[1:]):
        if not element.is_furniture:
            element.parent.paragraphs += 0 if element.is_box else element.paragraphs
            element.parent.holds_run |= (
                element.holds_run or element.parent.paragraphs > 1
            )
            element.parent.holds_prose |= element.holds_prose
    ancestors, element = [], next(
        (el for el in elements if el.tag == "h1" and not el.is_furniture), None
    )
    while element := element and element.parent:
        ancestors += [element] if element.is_box else []
    return next(
        chain(
            (el for el in ancestors if el.holds_run),
            (el for el in ancestors if el.holds_prose),
        ),
        None,
    )
