"""Strip HTML markup from a web page, producing one line per block of visible text.

No visible text is dropped here. Each line retains its markup metadata and enclosing layout boxes. Forms and
elements explicitly marked as boilerplate (menus, adverts, comments, etc.) are separated from the surrounding text:
their lines go into their own *flow*.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by role. All other tags are inline and do not end a line.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = frozenset(
    "address blockquote dd dl dt figcaption figure hr li ol p pre ul".split()
)
_LANDMARK_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = frozenset("center div fieldset main td".split())
_OTHER_BLOCK_TAGS = frozenset(
    "article body caption details form section summary table th tr".split()
)
_LINE_BREAK_TAGS = (
    HEADING_TAGS | PARAGRAPH_TAGS | _LANDMARK_TAGS | _CONTAINER_TAGS | _OTHER_BLOCK_TAGS
)
_PAGE_LEVEL_TAGS = frozenset("body html main".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Words in a class, id or role that indicate boilerplate rather than article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Words that only describe position or presentation, and are ignored when classifying a name.
_FILLER_WORDS = frozenset(
    """area article articles bar block bottom box button buttons container entry form icons inline item links list main
    page post posts reader section signup site slot stories thread tools top unit user wrap wrapper x""".split()
)
_TITLE_BOX = re.compile(
    r"(?:article|entry|page|post|story)[-_]*(?:head|title)", re.IGNORECASE
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |leave a |reader |user )?(?:comments?|repl(?:y|ies))(?: \(\d+\))?:?|\d+ responses?",
    re.IGNORECASE,
)
# These are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_TRUNCATED_MARKUP = re.compile(r"<!--|<[a-zA-Z/!?][^>]*\Z")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ContentMarker(IntEnum):
    """How specifically a tag or role identifies the main content."""

    NONE, MAIN, ARTICLE = range(3)


class BoilerplateSignal(IntEnum):
    """Strength of the evidence for boilerplate: "comment-list" is DECLARED; "ads-enabled" or a form is HINTED."""

    NONE, HINTED, DECLARED = range(3)


_CONTENT_MARKERS = {"main": ContentMarker.MAIN, "article": ContentMarker.ARTICLE}


@dataclass(eq=False, slots=True)
class LayoutBox:
    """A layout element and the range of lines it spans within its flow. A flow's root box has no parent."""

    parent: LayoutBox | None = None
    depth: int = 0
    n_divs: int = 0
    start: int = 0
    end: int = 0
    mark: ContentMarker = ContentMarker.NONE


class Line(NamedTuple):
    """A text block with its length excluding links, its block tag and its layout context."""

    text: str
    length: int
    tag: str
    mark: ContentMarker
    doubt: BoilerplateSignal
    box: LayoutBox


@dataclass(eq=False, slots=True)
class TextFlow:
    """A sequence of lines in reading order and the layout boxes that contain them."""

    lines: list[Line] = field(default_factory=list)
    boxes: list[LayoutBox] = field(default_factory=list)


def strip_markup(html: str) -> list[TextFlow]:
    """Return the non-empty text flows of a page. A truncated trailing tag or comment is also stripped."""
    stripper = _MarkupStripper()
    stripper.feed(
        _OVERSIZED_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    return [flow for flow in stripper.finish() if flow.lines]


class _InheritedContext(NamedTuple):
    """Parser state that an element passes down to its children."""

    flow: TextFlow
    box: LayoutBox
    block: str = ""
    mark: ContentMarker = ContentMarker.NONE
    doubt: BoilerplateSignal = BoilerplateSignal.NONE
    in_link: bool = False
    invisible: bool = False


class _Element(NamedTuple):
    """An open element and, if it opened a layout box, that box and its flow."""

    tag: str
    place: _InheritedContext
    opened: tuple[TextFlow, LayoutBox] | None = None


class _MarkupStripper(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._flows = [TextFlow()]
        self._open = [_Element("", _InheritedContext(self._flows[0], LayoutBox()))]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def finish(self) -> list[TextFlow]:
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            self.close()
        self._end_line()
        while len(self._open) > 1:
            self._pop()
        return self._flows

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        is_embedded = self._open[-1].place.invisible and any(
            self._n_open[name] for name in _NON_TEXT_TAGS
        )
        if tag in _LINE_BREAK_TAGS and not is_embedded:
            self._close("p")
            self._end_line()
        if tag == self._open[-1].tag and tag in ("a", "dd", "dt", "li", "td", "th"):
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._open[-1].place.invisible:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1].place
        if not context.invisible:
            self._parts.append(data)
            if context.in_link:
                self._linked += len(data.strip()) + 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, because the base class raises an error on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent_context = self._open[-1].place
        # <main> does not inherit hidden or boilerplate state, since an ancestor may have been left unclosed.
        inherits = tag != "main"
        context = parent_context._replace(
            in_link=parent_context.in_link or (tag == "a" and "href" in attributes),
            invisible=(parent_context.invisible and inherits)
            or _is_invisible(tag, attributes),
        )
        if tag not in _LINE_BREAK_TAGS:
            return _Element(tag, context)

        names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        has_title = _TITLE_BOX.search(names) or (
            parent_context.mark and (tag == "header" or "header" in names.split())
        )
        signal = (
            BoilerplateSignal.NONE if has_title else _classify_boilerplate(tag, names)
        )
        marker = max(
            _CONTENT_MARKERS.get(tag, ContentMarker.NONE),
            _CONTENT_MARKERS.get(attributes.get("role"), ContentMarker.NONE),
        )
        context = context._replace(
            block=tag,
            mark=max(parent_context.mark, marker),
            doubt=max(parent_context.doubt * inherits, signal),
        )
        if signal == BoilerplateSignal.DECLARED or tag == "form":
            context = self._in_new_flow(context)
        if has_title or (tag not in _CONTAINER_TAGS and not marker):
            return _Element(tag, context)
        parent_box = context.box
        box = LayoutBox(
            parent_box,
            parent_box.depth + 1,
            parent_box.n_divs + (tag == "div"),
            len(context.flow.lines),
        )
        box.mark = marker if marker > parent_context.mark else ContentMarker.NONE
        return _Element(tag, context._replace(box=box), (context.flow, box))

    def _in_new_flow(self, context: _InheritedContext) -> _InheritedContext:
        self._flows.append(TextFlow())
        return context._replace(flow=self._flows[-1], box=LayoutBox())

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            self._pop()

    def _pop(self) -> None:
        parent, element = self._open[-2:]
        if element.tag in HEADING_TAGS - {"h1"} and _COMMENTS_HEADING.fullmatch(
            "".join(self._parts).strip()
        ):
            # Treat this heading and the rest of its parent element as reader comments.
            comments_context = self._in_new_flow(
                parent.place._replace(doubt=BoilerplateSignal.DECLARED)
            )
            self._open[-2:] = parent._replace(place=comments_context), element._replace(
                place=comments_context
            )
        if element.tag in _LINE_BREAK_TAGS and not parent.place.invisible:
            self._end_line()
        if element.opened:
            flow, box = element.opened
            box.end = len(flow.lines)
            if box.end > box.start:
                flow.boxes.append(box)
        self._n_open[self._open.pop().tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            context = self._open[-1].place
            non_link_length = len(text) - self._linked
            # Give link-heavy lines zero length, so separators between menu links do not count as text.
            length = non_link_length * (non_link_length > len(text) / 3)
            context.flow.lines.append(
                Line(
                    text,
                    length,
                    context.block,
                    context.mark,
                    context.doubt,
                    context.box,
                )
            )
        self._parts, self._linked = [], 0


def _is_invisible(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether an element renders no text. Page-level tags are exempt: they are only hidden until scripts run."""
    if tag in _NON_TEXT_TAGS:
        return True
    if not attributes or tag in _PAGE_LEVEL_TAGS:
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _classify_boilerplate(tag: str, names: str) -> BoilerplateSignal:
    """Return the boilerplate signal from an element's tag, class, id and role.

    Heading attributes are ignored because they are usually derived from the heading text.
    """
    if tag in _LANDMARK_TAGS:
        return BoilerplateSignal.DECLARED
    signal = BoilerplateSignal.HINTED if tag == "form" else BoilerplateSignal.NONE
    for name in (
        names.split() if tag not in _PAGE_LEVEL_TAGS and tag not in HEADING_TAGS else ()
    ):
        words = {word.lower() for word in _NAME_WORDS.findall(name)} - _FILLER_WORDS
        if words & _BOILERPLATE_WORDS:
            signal = max(
                signal,
                (
                    BoilerplateSignal.DECLARED
                    if words <= _BOILERPLATE_WORDS
                    else BoilerplateSignal.HINTED
                ),
            )
    return signal
