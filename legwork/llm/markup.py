"""Convert HTML to plain text, with one line per text block and blank lines between sections."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their effect on extraction: void elements, elements that never contain main
# text, section boundaries, and other block-level elements that start a new line.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style "
    "svg template textarea title video".split()
)
_SECTION_TAGS = frozenset(
    "article aside body div footer form header main nav section".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_SECTION_TAGS | _HEADING_TAGS).union(
    "address blockquote caption center dd details dl dt fieldset figcaption figure hr li menu ol p "
    "pre summary table td th tr ul".split()
)

# Maps elements whose end tag is optional before a sibling to their parent elements.
_PARENT_TAGS = {
    "li": ["ul", "ol", "menu"],
    "dd": ["dl"],
    "dt": ["dl"],
    "td": ["tr"],
    "tr": ["table"],
}

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe".split()
)
# Names with these prefixes, such as `has-sidebar`, describe layout and do not indicate boilerplate.
_MODIFIERS = frozenset({"category", "has", "no", "tag", "with", "without"})

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Line(NamedTuple):
    """A block of text, with flags for whether it is inside an article and is mostly link text."""

    text: str = ""
    in_article: bool = False
    is_links: bool = False


class _OpenElement(NamedTuple):
    tag: str = ""
    hidden: bool = False
    in_form: bool = False
    in_article: bool = False


def extract_lines(html: str) -> list[Line]:
    """Return a page's lines in order. Boilerplate such as menus and ads leaves only blank lines."""
    parser = _LineParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._open = [_OpenElement()]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_line()
        if tag in _BLOCK_TAGS:
            self._close("p")
        n_open_parents = sum(
            self._open_tags[parent_tag] for parent_tag in _PARENT_TAGS.get(tag, ())
        )
        if tag in _PARENT_TAGS and self._open_tags[tag] >= n_open_parents:
            self._close(tag)
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        if tag in _SECTION_TAGS:
            self.lines.append(Line())
        is_main = tag == "main" or attributes.get("role") == "main"
        hidden = parent.hidden or _is_boilerplate(tag, attributes, parent.in_article)
        is_article = is_main or tag == "article"
        # Some sites wrap the whole page in one form.
        in_form = tag == "form" or (parent.in_form and not is_article)
        in_article = parent.in_article or is_article
        self._open.append(
            _OpenElement(tag, hidden and not is_main, in_form, in_article)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)
        if tag in _SECTION_TAGS:
            self.lines.append(Line())

    def handle_data(self, data):
        if not (self._open[-1].hidden or self._open[-1].in_form):
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def end_line(self):
        if text := " ".join("".join(self._pieces).split()):
            is_mostly_links = 2 * self._link_chars > len(text)
            self.lines.append(Line(text, self._open[-1].in_article, is_mostly_links))
        self._pieces, self._link_chars = [], 0

    def _close(self, tag):
        """Close the innermost open `tag` element, if any, along with its unclosed descendants."""
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    if tag in ("html", "body"):
        return False
    style = attributes.get("style") or ""
    is_hidden = "hidden" in attributes or re.search(r"display:\s*none", style)
    keywords = {tag} & {"header"}
    # Ignore the ids of article headings: they are slugs of the heading text, e.g. `related-work`.
    keys = (
        ("class", "role")
        if in_article and tag in _HEADING_TAGS
        else ("class", "id", "role")
    )
    for name in " ".join(attributes.get(key) or "" for key in keys).split():
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        if _MODIFIERS.isdisjoint(parts[:1]):
            keywords.update(parts)
    # Keep a header inside an article, since it contains the headline.
    is_page_header = "header" in keywords and not in_article
    return bool(
        tag in _NON_CONTENT_TAGS
        or is_hidden
        or is_page_header
        or keywords & _BOILERPLATE_KEYWORDS
    )
