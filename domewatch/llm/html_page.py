"""Parse an HTML page into text and candidate article containers.

Tags are matched with a single regex, which is several times faster than ``html.parser`` and accepts
any input. Unclosed and unmatched tags are repaired only as needed to assign text to elements.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\b[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_RELEVANT_ATTRIBUTE = re.compile(
    "|".join([*_NAMING_ATTRIBUTES, "style", "hidden"]), re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")
_SELF_CLOSING = re.compile(r"""[\s"']?/""")

# Truncate to eight digits: that already exceeds the Unicode range, and Python refuses to parse
# integers with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tags grouped by their role in text extraction.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_CONTAINER_TAGS = _name_set("article center div form main section td")
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "tr": _name_set("td th tr"),
    **dict.fromkeys(("td", "th"), _name_set("td th")),
    **dict.fromkeys(("dd", "dt"), _name_set("dd dt")),
}
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_CONTROL_TAGS = _name_set("audio button canvas label object select svg template video")
_LINK_LIST_TAGS = _name_set("div dl ol section table td ul")
_BLOCK_TAGS = (
    _name_set(
        "address blockquote br caption details fieldset figcaption figure hr p pre summary"
    )
    | _HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset(_IMPLIED_END_TAGS)
    | _BOILERPLATE_TAGS
    | _LINK_LIST_TAGS
)

# Keywords in class names, ids and roles that indicate boilerplate, article content or a modifier.
# A name with a modifier prefix, such as "has-sidebar", describes its element without classifying it.
_BOILERPLATE_WORDS = _name_set("""
    ad ads adsbygoogle advert advertisement adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog discussion disqus foot
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply respond search share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget
""")
_ARTICLE_WORDS = _name_set("article content entry main post story")
_MODIFIER_WORDS = _name_set("category has no tag with without")

# Text in nested containers is discounted, so the innermost enclosing container scores highest.
_NESTING_DISCOUNT = 0.75
_TAG_BONUS = {"article": 3.0, "main": 1.8}
_NAME_BONUS = 1.2
_HEADLINE_BONUS = 1.7
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.7
_MAX_PATH_DEPTH = 8

# These tags are generic without a class or id, so a path ending in one also matches unrelated
# containers. Only matches that reach this fraction of the best score count as article content.
_LAYOUT_TAGS = _name_set("center div td")
_SIBLING_RATIO = 0.1


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    path: tuple[str, ...] = ()
    bonus: float = 1.0
    is_furniture: bool = False
    is_header: bool = False
    in_article: bool = False
    has_headline: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    value: float = 0.0

    @property
    def score(self) -> float:
        has_own_headline = self.has_headline and self.parent is not None
        return self.value * self.bonus * (_HEADLINE_BONUS if has_own_headline else 1)


class Page:
    """A parsed page whose containers are identified by paths such as ``div.page/article.post-#``.

    A path lists the innermost enclosing containers by tag and class, falling back to id, with each
    number replaced by ``#``. The page root has the empty path.
    """

    def __init__(self, markup: str):
        root = _Element("")
        self._elements = [root]
        self._open = [root]
        self._n_open = Counter()
        # (element, text) fragments in document order; None marks a block boundary.
        self._pieces: list[tuple[_Element, str] | None] = []
        leading_text, *parts = _MARKUP.split(markup.removeprefix("\ufeff"))
        self._add_text(leading_text)
        for _, slash, tag, attributes, text in zip(*[iter(parts)] * 5, strict=True):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._containers = self._scored_containers()

    def best_path(self) -> str:
        """Return the path of the highest-scoring article container, based on this page alone."""
        return "/".join(
            max(self._containers, key=lambda container: container.score).path
        )

    def first_path(self, paths: Sequence[str]) -> str | None:
        """Return the first of ``paths`` that contains text on this page, or None."""
        nonempty_paths = {"/".join(c.path) for c in self._containers if c.n_chars}
        return next((path for path in paths if path in nonempty_paths), None)

    def text(self, path: str) -> str:
        """Return the non-boilerplate text of all containers at ``path``, one block per line."""
        selected = {c for c in self._containers if "/".join(c.path) == path}
        if path.rpartition("/")[2] in _LAYOUT_TAGS:
            best_score = max((c.score for c in selected), default=0)
            selected = {c for c in selected if c.score >= _SIBLING_RATIO * best_score}
        for element in self._elements:
            if element.parent in selected and not element.is_furniture:
                selected.add(element)
        return "\n".join(filter(None, self._blocks(selected)))

    def _blocks(self, elements: set[_Element]) -> Iterator[str]:
        block = []
        for fragment in (*self._pieces, None):
            if fragment is None and block:
                yield " ".join("".join(block).split())
                block = []
            elif fragment and fragment[0] in elements:
                block.append(_decode_entities(fragment[1]))

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        n_chars = len(text.strip())
        self._pieces.append((element, text))
        element.n_chars += n_chars
        if self._n_open["a"]:
            element.n_link_chars += n_chars
        else:
            element.value += n_chars

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_tag("p")
        if tag == "a":
            self._end_tag(tag)
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_tag(self._open[-1].tag)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or _is_self_closed(attributes)
        ):
            return
        parent = self._open[-1]
        element = _create_element(tag, attributes, parent)
        if tag in _HEADING_TAGS and parent.is_header and parent.parent.in_article:
            element.parent = parent.parent
        self._elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._pieces.append(None)
        closed_tag = None
        while closed_tag != tag and self._n_open[tag]:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def _scored_containers(self) -> list[_Element]:
        """Aggregate text statistics bottom-up and return the non-boilerplate containers."""
        wrappers = set()
        for element in self._elements[:0:-1]:
            parent, tag = element.parent, element.tag
            is_marked_article = (
                tag == "main" or element.has_headline and element.bonus > 1
            )
            if element in wrappers:
                element.is_furniture = False
            elif tag in _LINK_LIST_TAGS and element.n_links >= _MENU_LINKS:
                element.is_furniture |= (
                    element.n_link_chars > _MENU_LINK_SHARE * element.n_chars
                )
            if element.is_furniture:
                continue
            if (
                is_marked_article or element in wrappers
            ) and parent.tag in _CONTAINER_TAGS:
                wrappers.add(parent)
            parent.n_chars += element.n_chars
            parent.n_link_chars += element.n_link_chars
            parent.n_links += element.n_links + (tag == "a")
            parent.value += element.value * (
                _NESTING_DISCOUNT if tag in _CONTAINER_TAGS else 1
            )
            parent.has_headline |= (
                tag == "h1" or element.has_headline and tag not in _CONTAINER_TAGS
            )
        root, *descendants = self._elements
        for element in descendants:
            element.is_furniture |= element.parent.is_furniture
        return [
            root,
            *(
                e
                for e in descendants
                if e.tag in _CONTAINER_TAGS and not e.is_furniture
            ),
        ]


def _decode_entities(text: str) -> str:
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _is_self_closed(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and bool(_SELF_CLOSING.fullmatch(attributes[-2:]))


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(tag, parent, parent.path, _TAG_BONUS.get(tag, 1.0))
    element.is_furniture = tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS
    element.is_header = tag == "header"
    names = (
        _read_attributes(element, attributes)
        if _RELEVANT_ATTRIBUTE.search(attributes)
        else []
    )
    element.in_article = parent.in_article or element.bonus > 1
    if tag in _CONTAINER_TAGS:
        segment = ".".join(
            [tag, *sorted({_DIGITS.sub("#", name.lower()) for name in names})]
        )
        element.path = (*parent.path, segment)[-_MAX_PATH_DEPTH:]
    return element


def _read_attributes(element: _Element, attributes: str) -> list[str]:
    """Update the element's flags and bonus, and return the class names or id for its path."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    words = set()
    for name in " ".join(values.get(key, "") for key in _NAMING_ATTRIBUTES).split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if parts.isdisjoint(_MODIFIER_WORDS):
            words |= parts
    boilerplate_words = words & _BOILERPLATE_WORDS
    is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    element.is_furniture |= bool(
        is_hidden or boilerplate_words and element.tag != "main"
    )
    element.is_header |= boilerplate_words == {"header"}
    if words & _ARTICLE_WORDS:
        element.bonus = max(element.bonus, _NAME_BONUS)
    return values.get("class", "").split() or values.get("id", "").split()
