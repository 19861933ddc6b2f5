"""A lenient HTML parser that builds a tree of layout elements with text nodes as leaves.

Inline markup is flattened into its enclosing block. Plain paragraphs, headings and list items are
flattened too, so consecutive ones form a single leaf. Pages from the same site therefore have the
same tree shape regardless of article length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT = "#text"

# Deeper elements are flattened into their parent. Browsers do the same with a higher limit.
_MAX_DEPTH = 100

# Element categories, based on the HTML standard.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre caption figcaption".split()
)
_LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div fieldset figure footer form header hgroup "
    "main menu nav section summary table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _LAYOUT_TAGS),
}

# Tags and class, id or role words that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo recommended related "
    "replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Names containing these words describe page state, e.g. "has-sidebar" or "tag-social".
_STATE_WORDS = frozenset("category has no open tag with without".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A paragraph, heading or other span of text between block boundaries."""

    text: str
    linked_chars: int
    is_title: bool


@dataclass(slots=True, eq=False)
class Node:
    """A layout element, or a text node (tag ``TEXT``) holding consecutive blocks."""

    tag: str
    name: str = ""
    is_furniture: bool = False
    is_article: bool = False
    children: list["Node"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def leaves(self) -> Iterator["Node"]:
        """Yield the text nodes of this subtree in document order."""
        if self.blocks:
            yield self
        for child in self.children:
            yield from child.leaves()


def parse(html: str) -> Node:
    """Parse a full page, skipping the text of scripts, styles, controls and hidden elements."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        builder.text(html[position : markup.start()])
        position = markup.end()
        _, slash, tag, attributes = markup.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[position:])
    builder.end_block()
    return builder.root


class _OpenElement(NamedTuple):
    """An open element and the parser state that applies to its content."""

    tag: str
    node: Node
    depth: int = 0
    is_silent: bool = False
    in_article: bool = False


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("body")
        self._open = [_OpenElement("", self.root)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._after_line_break = False

    def text(self, raw_text: str) -> None:
        if not raw_text or self._open[-1].is_silent:
            return
        text = (
            unescape(_OVERLONG_CHAR_REF.sub("�", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pieces.append(text)
        self._after_line_break &= text.isspace()
        if self._open_tags["a"]:
            self._linked_chars += len(text.strip())

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS:
            self._void(tag)
        elif tag not in ("html", "head", "body") and not _is_self_closing(
            raw_attributes
        ):
            self._end_implied_by(tag)
            self._open.append(self._opened(tag, _parse_attributes(raw_attributes)))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _PROSE_TAGS or tag in _LAYOUT_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            siblings = self._open[-1].node.children
            if not siblings or siblings[-1].tag != TEXT:
                siblings.append(Node(TEXT))
            siblings[-1].blocks.append(
                Block(text, self._linked_chars, self._open_tags["h1"] > 0)
            )
        self._pieces, self._linked_chars = [], 0

    def _void(self, tag: str) -> None:
        """Treat one ``<br>`` as whitespace; end the block on a repeated ``<br>`` or an ``<hr>``."""
        if tag == "hr" or tag == "br" and self._after_line_break:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_line_break = True

    def _end_implied_by(self, tag: str) -> None:
        if tag in _PROSE_TAGS or tag in _LAYOUT_TAGS:
            self.end("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            for ancestor in reversed(self._open[-_MAX_DEPTH:]):
                if ancestor.tag in tags_to_close:
                    self.end(ancestor.tag)
                if ancestor.tag in tags_to_close or ancestor.tag in scope_tags:
                    break

    def _opened(self, tag: str, attributes: dict[str, str]) -> _OpenElement:
        _, parent, depth, skip_text, in_article = self._open[-1]
        # Ignore names on headings and highlighted code: they describe content, e.g. "related-work".
        names = (
            []
            if tag in _HEADING_TAGS or self._open_tags["pre"]
            else _tokenize_attributes(attributes)
        )
        words = {
            word for name in names if _STATE_WORDS.isdisjoint(name) for word in name
        }
        in_article = (
            in_article or tag in ("article", "main") or bool(words & _ARTICLE_WORDS)
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or bool(words & _BOILERPLATE_WORDS)
            or ((tag == "header" or "header" in words) and not in_article)
        )
        skip_text = skip_text or tag in _CONTROL_TAGS or _is_hidden(attributes)
        if depth >= _MAX_DEPTH or not (
            tag in _LAYOUT_TAGS or tag in _PROSE_TAGS and names
        ):
            return _OpenElement(
                tag, parent, depth, skip_text or is_boilerplate, in_article
            )
        is_article = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        node = Node(
            tag, "-".join(names[0]) if names else "", is_boilerplate, is_article
        )
        parent.children.append(node)
        return _OpenElement(tag, node, depth + 1, skip_text, in_article)


def _is_self_closing(raw_attributes: str) -> bool:
    return raw_attributes[-2:] in ("/", " /", '"/', "'/")


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(raw_attributes)
    }


def _tokenize_attributes(attributes: dict[str, str]) -> list[list[str]]:
    """Split each class, id and role into words, dropping digits because they vary between pages."""
    names = " ".join(
        [attributes[key] for key in ("class", "id", "role") if key in attributes]
    )
    return [
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    ]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
