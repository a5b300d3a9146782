"""Parse an HTML page into text blocks and scored containers, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# Matches a comment, a raw text element, a tag, or a declaration.
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references this long are treated as invalid, and can exceed Python's int digit limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML tags grouped by their role in text extraction.
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article main section div center td".split())
_LIST_TAGS = frozenset("ul ol".split())
_IMPLIED_END_TAGS = frozenset("li dt dd tr td th".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_CONTROL_TAGS = frozenset(
    "button select option noscript template iframe object svg canvas audio video".split()
)
_BLOCK_TAGS = frozenset(
    "p pre blockquote address figure figcaption dl table caption details summary hgroup".split()
).union(
    _HEADING_TAGS, _CONTAINER_TAGS, _LIST_TAGS, _IMPLIED_END_TAGS, _BOILERPLATE_TAGS
)

# Keywords in class, id and role attributes that indicate an element's purpose.
_AD_KEYWORDS = frozenset(
    "ad ads adsense advert adverts advertisement sponsor sponsored".split()
)
_ASIDE_KEYWORDS = _AD_KEYWORDS.union("""
    comment comments reply replies discussion disqus related recommended promo newsletter subscribe
    signup share sharing social cookie cookies consent gdpr notice disclaimer copyright popup modal
    """.split())
_LAYOUT_KEYWORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar search
    header masthead banner footer foot contentinfo sidebar side aside widget complementary dialog
    """.split())
_CONTENT_KEYWORDS = frozenset("article main content post entry story body text".split())
# Matches classes such as "has-sidebar" that describe an element's state rather than its purpose.
_STATE_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|is|no|with|without|tag|category)[-_].*"
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``path`` is a hash of its normalised selector path from the root."""

    tag: str
    step: str = ""
    words: frozenset[str] = frozenset()
    parent: "Element | None" = None
    path: int = 0
    article: "Element | None" = None
    first_block: int = 0
    end_block: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    holds_title: bool = False
    holds_main: bool = False
    furniture: bool = False
    titled: bool = False
    prose: int = 0
    score: float = 0.0

    def trail(self) -> str:
        """Return the selector path as a string, such as ``body>div.page>article``."""
        selectors, element = [], self
        while element:
            selectors.append(element.step)
            element = element.parent
        return ">".join(reversed(selectors))


def _parse_element(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's selector, its attribute keywords, and whether it is hidden.

    The selector is the tag plus its sorted classes. Ids, positions and numbers are omitted
    because they vary between pages.
    """
    if not attributes:
        return tag, frozenset(), False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = [
        _STATE_CLASS_PATTERN.sub("", name) for name in values.get("class", "").split()
    ]
    names = " ".join([*classes, values.get("role", ""), values.get("itemprop", "")])
    # Heading and section ids are often title slugs, which can contain misleading keywords.
    if tag not in _HEADING_TAGS and (
        tag != "section" or values.get("id", "").isalpha()
    ):
        names += " " + values.get("id", "")
    keywords = frozenset(
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)
    )
    class_stems = {re.sub(r"[-_]*\d.*", "", name.lower()) for name in classes} - {""}
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return ".".join([tag, *sorted(class_stems)]), keywords, hidden


class Outline:
    """A parsed page: its text blocks and the ``containers`` that hold them, in document order."""

    def __init__(self, html: str):
        root = Element("div", "body")
        self._elements, self._blocks = [root], []
        # Stack of open tags as (tag, innermost block element, text is suppressed, inside a link).
        self._open = [("", root, False, False)]
        self._open_tags = Counter()
        self._pending, self._pending_link_chars = [], 0
        self._read(html)
        self._mark_furniture()
        self.containers = self._score()

    def best(self) -> Element | None:
        """Return the most likely main content container, based on this page alone."""
        best = max(self.containers, key=lambda element: element.score, default=None)
        if best is None or best.article:
            return best and best.article
        # Expand to an ancestor that contains the title, provided this adds only headings.
        ancestor = best
        while (
            not ancestor.titled
            and ancestor.parent
            and ancestor.parent.prose == best.prose
        ):
            ancestor = ancestor.parent
        return ancestor if ancestor.titled and ancestor.tag in _CONTAINER_TAGS else best

    def extract(
        self, content_paths: Sequence[int] = (), static_paths: Collection[int] = ()
    ) -> tuple[str, str | None, bool]:
        """Return the main text, its selector path, and whether one of ``content_paths`` matched.

        Uses the first matching content path, excluding nested containers on ``static_paths``.
        Falls back to the page's best container if none matches.
        """
        if matches := next(filter(None, map(self._at, content_paths)), None):
            return self._text(matches, static_paths), matches[0].trail(), True
        if best := self.best():
            siblings = self._at(best.path)
            return (
                self._text(siblings if best in siblings else [best]),
                best.trail(),
                False,
            )
        return "", None, False

    def _at(self, path: int) -> list[Element]:
        """Return a path's best container, plus matching siblings unless the selector is generic."""
        matches = [element for element in self.containers if element.path == path]
        best = max(matches, key=lambda element: element.score, default=None)
        if best and best.step in ("div", "td", "article"):
            return [best]
        return [element for element in matches if element.parent is best.parent]

    def _text(
        self, containers: Sequence[Element], excluded_paths: Collection[int] = ()
    ) -> str:
        """Join the containers' blocks with newlines, skipping boilerplate and excluded subtrees."""
        excluded = set()
        for element in self._elements if excluded_paths else ():
            if element.path in excluded_paths or element.parent in excluded:
                excluded.add(element)
            if element.path == containers[0].path:
                excluded.discard(element)
        return "\n".join(
            text
            for container in containers
            for element, text, _ in self._blocks[
                container.first_block : container.end_block
            ]
            if not element.furniture and element not in excluded
        )

    def paths(self) -> set[int]:
        """Return the paths of all containers, even empty ones. Only these affect ``extract``."""
        return {
            element.path for element in self._elements if element.tag in _CONTAINER_TAGS
        }

    def fingerprints(self) -> dict[int, int]:
        """Map each container path to a hash of its non-boilerplate text."""
        cumsum = [0]
        for element, text, _ in self._blocks:
            cumsum.append(
                cumsum[-1]
                + (0 if element.furniture else xxh3_64_intdigest(text.encode()))
            )
        totals = Counter()
        for element in self.containers:
            totals[element.path] += (
                cumsum[element.end_block] - cumsum[element.first_block]
            )
        return {path: total % 2**63 for path, total in totals.items()}

    def _read(self, html: str) -> None:
        position = 0
        for token in _MARKUP_PATTERN.finditer(html):
            if token.start() > position:
                self._add_text(html[position : token.start()])
            position = token.end()
            _, closing, tag, attributes = token.groups()
            if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            is_unmatched = closing and not self._open_tags[tag, None]
            if tag in ("p", "br", "hr") or tag in _BLOCK_TAGS and not is_unmatched:
                self._end_block()
            if closing:
                self._close(tag)
            elif tag in _BLOCK_TAGS or not (
                tag in ("br", "hr") or _is_self_closing(tag, attributes)
            ):
                self._begin(tag, attributes)
        self._add_text(html[position:])
        self._end_block()
        for _, element, *_ in self._open:
            element.end_block = len(self._blocks)

    def _add_text(self, text: str) -> None:
        _, _, suppressed, in_link = self._open[-1]
        if not suppressed:
            text = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("&#0;", text))
                if "&" in text
                else text
            )
            self._pending.append(text)
            self._pending_link_chars += len(text.strip()) * in_link

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                link_chars = min(self._pending_link_chars, len(text))
                self._blocks.append((self._open[-1][1], text, link_chars))
            self._pending, self._pending_link_chars = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        selector, keywords, hidden = _parse_element(tag, attributes)
        if tag in _BLOCK_TAGS and self._open[-1][1].tag == "p":
            self._close("p")
        if tag in _IMPLIED_END_TAGS and self._open[-1][1].tag == tag:
            self._close(tag)
        _, element, suppressed, in_link = self._open[-1]
        if tag in _BLOCK_TAGS:
            path = xxh3_64_intdigest(selector.encode(), element.path) >> 1
            element = Element(
                tag,
                selector,
                keywords,
                element,
                path,
                element.article,
                len(self._blocks),
            )
            element.article = element if tag == "article" else element.article
            self._elements.append(element)
        else:
            hidden = (
                hidden or tag in _CONTROL_TAGS or not keywords.isdisjoint(_AD_KEYWORDS)
            )
            element.links += tag == "a"
        self._open.append((tag, element, suppressed or hidden, in_link or tag == "a"))
        self._open_tags[tag, None if tag in _BLOCK_TAGS else element] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag. Inline end tags never close a block."""
        is_open = (
            self._open_tags[tag, None if tag in _BLOCK_TAGS else self._open[-1][1]] > 0
        )
        while is_open:
            closed_tag, element, _, _ = self._open.pop()
            self._open_tags[
                closed_tag, None if closed_tag in _BLOCK_TAGS else element
            ] -= 1
            element.end_block, is_open = len(self._blocks), closed_tag != tag

    def _mark_furniture(self) -> None:
        for element, text, link_chars in self._blocks:
            element.chars += len(text)
            element.link_chars += link_chars
        root, *descendants = self._elements
        for element in reversed(descendants):
            parent = element.parent
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.holds_title |= element.holds_title or element.tag == "h1"
            parent.holds_main |= element.holds_main or element.tag == "main"
            parent.holds_main |= element.tag == "article" and element.holds_title
        for element in descendants:
            inherited = element.parent.furniture and not _is_article_heading(element)
            element.furniture = inherited or _is_boilerplate(
                element, root.chars - root.link_chars
            )

    def _score(self) -> list[Element]:
        """Score containers by text length, discounting links and halving scores up the tree."""
        for element, text, link_chars in self._blocks:
            if not element.furniture:
                element.score += len(text) - 0.9 * link_chars
                element.prose += element.tag not in _HEADING_TAGS
                element.titled |= element.tag == "h1"
        for element in reversed(self._elements):
            is_content = element.tag == "main" or not element.words.isdisjoint(
                _CONTENT_KEYWORDS
            )
            if parent := element.parent:
                is_paragraph = (
                    element.end_block - element.first_block == 1 and not is_content
                )
                should_halve = element.tag in _CONTAINER_TAGS and not is_paragraph
                parent.score += element.score * (0.5 if should_halve else 0.99)
                parent.prose += element.prose
                parent.titled |= element.titled
                element.score *= (
                    3 if element.tag == "article" else 1.5 if is_content else 1
                )
                element.score *= 1.9 if element.titled else 1
        containers = (
            element for element in self._elements if element.tag in _CONTAINER_TAGS
        )
        return [
            element for element in containers if element.score and not element.furniture
        ]


def _is_self_closing(tag: str, attributes: str) -> bool:
    return tag != "a" and attributes.endswith("/")


def _is_article_heading(element: Element) -> bool:
    """Return whether the element is a heading in an article header rather than the page header."""
    header = element.parent
    is_header = header.tag == "header" or "header" in header.words
    if element.tag not in _HEADING_TAGS or not is_header or header.parent.furniture:
        return False
    return bool(header.article or header.words & {"article", "post", "entry", "story"})


def _is_boilerplate(element: Element, page_chars: int) -> bool:
    if element.tag in _HEADING_TAGS:
        return not element.words.isdisjoint(_ASIDE_KEYWORDS)
    is_main = element.tag == "main" or element.tag == "article" and element.holds_title
    if is_main or element.holds_main:
        return False
    if (
        element.tag in _BOILERPLATE_TAGS
        and element.tag != "form"
        or element.words & _ASIDE_KEYWORDS
    ):
        return True
    if element.tag == "form" or element.words & _LAYOUT_KEYWORDS:
        # Some sites wrap the whole page in a form, or in a class such as "sidebar-layout".
        return not (
            element.holds_title and element.chars - element.link_chars > page_chars / 2
        )
    is_menu = element.links >= 3 and element.link_chars > 0.75 * element.chars
    return (
        is_menu
        and not element.holds_title
        and element.tag in _CONTAINER_TAGS | _LIST_TAGS
    )
