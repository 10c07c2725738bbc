"""Strip HTML markup to produce one line of text per block element.

Scripts, styles and elements marked up as boilerplate are removed along with their content.
Each remaining line keeps only the metadata that ``extract_main_text`` needs for layout.
"""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from itertools import count
from string import digits

# HTML elements grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg".split()
)
_HIDDEN_TAGS |= {"template", "textarea", "title", "video"}
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = (
    set("article body center div fieldset main section td".split()) | _BOILERPLATE_TAGS
)
_ITEM_TAGS = set("dd dt li td th tr".split())
_BLOCK_TAGS = set(
    "address blockquote caption details dl figcaption figure hr ol p pre".split()
)
_BLOCK_TAGS |= {"summary", "table", "ul"} | HEADING_TAGS | _CONTAINER_TAGS | _ITEM_TAGS

# Keywords that commonly identify boilerplate in class, id and role attributes.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisement|advertising|alert|banner|breadcrumbs?|comments?"
    r"|complementary|consent|contentinfo|cookies?|copyright|dialog|disqus|footer|gdpr|header"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related"
    r"|replies|reply|share|sharing|side|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar"
    r"|topbar|widget)(?![a-z])"
)
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(has|with|without|no|tag|category)[-_]\S*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class _Furniture:
    """A candidate boilerplate element and statistics about its content."""

    outer: "_Furniture | None"
    is_header: bool
    is_form: bool
    characters: int = 0
    has_landmark: bool = False
    dropped: bool = True


@dataclass(slots=True)
class DomContext:
    """The position of a text node in the DOM.

    ``box`` is the id of its container and ``outer_box`` the id of the parent container. Sibling
    containers with the same tag and name share an id, as does everything within one article.
    Anonymous containers are distinguished by ``nameless``, which is 0 for all others.
    """

    tag: str = ""
    block: str = ""
    box: int = 0
    outer_box: int = 0
    nameless: int = 0
    in_article: bool = False
    in_main: bool = False
    in_link: bool = False
    unseen: bool = False
    furniture: _Furniture | None = None


@dataclass(slots=True)
class Line:
    text: str
    link_characters: int
    place: DomContext


def _is_boilerplate(tag: str, names: str) -> bool:
    if tag in ("html", "body", "main") or tag in HEADING_TAGS and "header" in names:
        return False
    return tag in _BOILERPLATE_TAGS or bool(
        names and _BOILERPLATE_NAME.search(_MODIFIER_CLASS.sub("", names))
    )


class _TextBlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[list[tuple[str, DomContext]]] = [[]]
        self.furniture: list[_Furniture] = []
        self._open = [DomContext()]
        self._open_tags = Counter()
        self._boxes = {}
        self._nameless = count(1)

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _enter(self, tag: str, attributes: dict[str, str]) -> DomContext:
        parent = self._open[-1]
        context = replace(
            parent, tag=tag, block=tag if tag in _BLOCK_TAGS else parent.block
        )
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        names = _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
        context.in_link |= tag == "a" and "href" in attributes
        context.in_main |= tag == "main" or attributes.get("role") == "main"
        context.unseen |= tag in _HIDDEN_TAGS or "hidden" in attributes
        context.unseen |= bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        if tag in _CONTAINER_TAGS and not parent.in_article:
            context.in_article = (
                tag == "article" or attributes.get("itemprop") == "articleBody"
            )
            name = attributes.get("class") or attributes.get("id", "").rstrip(digits)
            container_key = len(self._boxes) if context.in_article else (tag, name)
            context.nameless = (
                0
                if name or context.in_article or tag == "section"
                else next(self._nameless)
            )
            context.outer_box = parent.box
            context.box = self._boxes.setdefault(
                (parent.box, container_key), len(self._boxes) + 1
            )
        if ancestor := parent.furniture:
            ancestor.has_landmark |= (
                tag in ("h1", "main") or tag == "article" and ancestor.is_form
            )
            if tag in HEADING_TAGS and ancestor.is_header:
                context.furniture = ancestor.outer
        if _is_boilerplate(tag, names):
            is_content_header = (
                parent.in_article or parent.in_main
            ) and "header" in f"{tag} {names}"
            context.furniture = _Furniture(
                context.furniture, is_content_header, tag == "form"
            )
            self.furniture.append(context.furniture)
        return context

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
            if tag in _ITEM_TAGS and self._open[-1].block == tag:
                self.handle_endtag(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(
                self._enter(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data):
        context = self._open[-1]
        if not context.unseen:
            self.blocks[-1].append((data, context))
            if context.furniture:
                context.furniture.characters += len(data.strip())


def _unmark_page_wrappers(candidates: list[_Furniture], total_chars: int) -> None:
    """Keep boilerplate candidates that are actually page wrappers, regardless of their name.

    A wrapper contains a landmark, such as the headline, and more than half of the text.
    """
    for child in reversed(candidates):
        if child.outer:
            child.outer.characters += child.characters
            child.outer.has_landmark |= child.has_landmark
    for element in candidates:
        is_wrapper = element.has_landmark and 2 * element.characters > total_chars
        element.dropped = not is_wrapper or bool(
            element.outer and element.outer.dropped
        )


def strip_markup(html: str) -> list[Line]:
    """Return the non-empty text blocks, with HTML entities decoded and whitespace collapsed."""
    parser = _TextBlockParser()
    # Browsers treat marked sections as comments, but some versions of the parser reject them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    total_chars = sum(len(data.strip()) for block in parser.blocks for data, _ in block)
    _unmark_page_wrappers(parser.furniture, total_chars)
    lines = []
    for block in parser.blocks:
        content = [
            (data, ctx)
            for data, ctx in block
            if not (ctx.furniture and ctx.furniture.dropped)
        ]
        if text := " ".join("".join(data for data, _ in content).split()):
            link_chars = sum(len(data.strip()) for data, ctx in content if ctx.in_link)
            lines.append(Line(text, link_chars, content[0][1]))
    return lines
