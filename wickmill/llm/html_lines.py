"""Parse HTML into lines, one per text block, annotated with their position in the page layout."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from html.parser import HTMLParser

# Elements whose content is not readable text.
SKIPPED_TAGS = frozenset(
    "script style title template noscript svg canvas iframe object video audio "
    "button select textarea".split()
)
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alert "
    "alertdialog".split()
)
COMMENT_WORDS = frozenset("comment comments reply replies".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header "
    "masthead footer foot sidebar aside widget related recommended notice alert cookie "
    "cookies consent popup modal banner ad ads advert adverts advertisement advertising sponsor "
    "sponsored promo newsletter subscribe signup login share sharing social discussion".split()
)
# Classes with these prefixes (e.g. "has-sidebar") are modifiers and do not indicate boilerplate.
MODIFIER_WORDS = frozenset("has with no is tag category".split())
# Layout containers, block elements (which end a text block) and void elements (no end tag).
CONTAINER_TAGS = frozenset("main article div center td".split()) | BOILERPLATE_TAGS
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "html body section p h1 h2 h3 h4 h5 h6 hgroup hr pre blockquote address figure figcaption "
    "details summary fieldset legend ul ol li dl dt dd table caption thead tbody tfoot "
    "tr th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches variants of "sidebar" but not unrelated names such as "side-effects".
_SIDEBAR_PATTERN = re.compile(r"\bside(?:[-_](?:bar|col|column|panel))?$")
_PAGE_TAGS = ("html", "body", "main")


@dataclass(eq=False)
class Section:
    """An article, main or boilerplate section. ``leading`` is set if it holds the main content.

    ``words`` holds the class/id keywords that flagged it as boilerplate, if its tag or role did not.
    """

    tag: str
    outer: "Section | None" = None
    words: frozenset[str] = frozenset()
    leading: bool = False
    titled: bool = False

    def outwards(self) -> Iterator["Section"]:
        """Yield this section and its ancestors, innermost first."""
        section = self
        while section:
            yield section
            section = section.outer


@dataclass(slots=True)
class ElementContext:
    """Parser state that text inherits from its enclosing elements."""

    tag: str = ""
    block: str = ""
    depth: int = 0
    unread: bool = False
    link: bool = False
    furniture: Section | None = None
    #: The innermost boilerplate section flagged by tag or role. ``suspicions`` counts the
    #: enclosing sections flagged by class or id.
    fixture: Section | None = None
    suspicions: int = 0
    story: Section | None = None


@dataclass(slots=True)
class Line:
    """A text block. ``shared`` is the number of containers it shares with the previous line."""

    text: str
    link_chars: int
    shared: int
    place: ElementContext

    @property
    def depth(self) -> int:
        """Container nesting depth. A container that holds text directly counts as a paragraph."""
        return self.place.depth - (self.place.block in CONTAINER_TAGS)

    @property
    def is_furniture(self) -> bool:
        """Whether the line is in a boilerplate section that does not hold the main content."""
        return bool(self.place.furniture) and not self.place.furniture.leading


def extract_page_lines(html: str) -> list[Line]:
    """Return a page's text blocks, excluding boilerplate identified by tag or ARIA role.

    Malformed HTML is tolerated.
    """
    parser = _HtmlLineParser()
    # HTMLParser supports only a few kinds of marked section; browsers treat them all as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    boilerplate_sections = (line.place.fixture for line in parser.lines)
    return select_lines(
        parser.lines,
        (not section or section.leading for section in boilerplate_sections),
    )


def select_lines(lines: list[Line], wanted: Iterable[bool]) -> list[Line]:
    """Filter lines by the ``wanted`` mask, recomputing ``shared`` against the previous kept line."""
    selected, shared_depth = [], 0
    for line, is_wanted in zip(lines, wanted):
        shared_depth = min(shared_depth, line.shared)
        if is_wanted:
            selected.append(
                line
                if shared_depth == line.shared
                else replace(line, shared=shared_depth)
            )
            shared_depth = line.place.depth
    return selected


def _is_boilerplate_element(
    tag: str, attributes: dict[str, str | None], in_content: bool
) -> bool:
    # A header inside the main content holds the article title, so it is not boilerplate.
    is_boilerplate_tag = tag in BOILERPLATE_TAGS and not (
        in_content and tag == "header"
    )
    return is_boilerplate_tag or (
        attributes.get("role") in BOILERPLATE_ROLES and tag not in _PAGE_TAGS
    )


def _find_boilerplate_words(
    tag: str, attributes: dict[str, str | None], in_content: bool
) -> frozenset[str]:
    # Heading and section ids are derived from the heading text, so they can contain any keyword.
    id_keywords = (
        ()
        if tag[1:].isdigit()
        else COMMENT_WORDS if tag == "section" else BOILERPLATE_WORDS
    )
    matched = set()
    if attributes and tag not in _PAGE_TAGS:
        for attribute, keywords in (("class", BOILERPLATE_WORDS), ("id", id_keywords)):
            for name in (attributes.get(attribute) or "").split():
                words = [
                    word.lower()
                    for word in _NAME_WORD_PATTERN.findall(
                        _SIDEBAR_PATTERN.sub("sidebar", name)
                    )
                ]
                if MODIFIER_WORDS.isdisjoint(words[:1]):
                    matched.update(word for word in words if word in keywords)
    return frozenset(matched - {"header"} if in_content else matched)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style


class _HtmlLineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._places = [ElementContext()]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._lowest_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_line()
        while tag in IMPLICITLY_CLOSED_BY.get(self._places[-1].block, ()):
            self.handle_endtag(self._places[-1].block)
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in VOID_TAGS:
            self._places.append(self._entered(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        while self._open[tag]:
            if self._places[-1].tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and tag not in SKIPPED_TAGS:
                    return
                self.end_line()
            closed_tag = self._places.pop().tag
            self._open[closed_tag] -= 1
            self._lowest_depth = min(self._lowest_depth, self._places[-1].depth)
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        context = self._places[-1]
        if not context.unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if context.link else 0
            self._after_break = self._after_break and data.isspace()

    def end_line(self) -> None:
        """Flush any buffered text as a new line."""
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            context = self._places[-1]
            self.lines.append(Line(text, self._link_chars, self._lowest_depth, context))
            self._lowest_depth = context.depth
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _entered(self, tag: str, attributes: dict[str, str | None]) -> ElementContext:
        context = replace(self._places[-1], tag=tag)
        context.link |= tag == "a" and "href" in attributes
        context.unread |= tag in SKIPPED_TAGS or _is_hidden(attributes)
        if tag not in BLOCK_TAGS:
            # Syntax highlighters use classes such as "comment", so code is exempt.
            in_code = self._open["pre"] or self._open["code"]
            flagged = _is_boilerplate_element(
                tag, attributes, True
            ) or _find_boilerplate_words(tag, attributes, True)
            context.unread |= bool(flagged) and not in_code
            return context
        context.block, in_content = tag, context.story is not None
        context.depth += tag in CONTAINER_TAGS
        if _is_boilerplate_element(tag, attributes, in_content):
            context.furniture = context.fixture = Section(tag, context.furniture)
        elif words := _find_boilerplate_words(tag, attributes, in_content):
            context.furniture = Section(tag, context.furniture, words)
            context.suspicions += 1
        elif tag == "main" or attributes.get("role") == "main":
            context.story = Section("main")
            _mark_leading(context.furniture)
        elif tag == "article" and not (
            context.story and context.story.tag == "article"
        ):
            context.story = Section("article", context.furniture)
        elif tag == "h1" and context.story:
            _mark_leading(context.story)
        elif tag == "h1" and context.furniture and context.furniture.tag == "form":
            # Some sites wrap the whole page in one form.
            _mark_leading(context.furniture)
        elif tag == "h1" and context.furniture:
            context.furniture.titled = True
        return context


def _mark_leading(section: Section | None) -> None:
    while section and not section.leading:
        section.leading, section = True, section.outer
