"""Parse an HTML page into text blocks, each with its tag path from the root."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field, replace

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# HTML tag categories: inline elements, word separators, void elements (no content), raw text
# elements (content is not markup), and elements whose content is not displayed as text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}


@dataclass(eq=False)
class TagPath:
    """A path from the root, shared by elements with the same tags and names (role, id, class).

    An unnamed ``div`` with block children gets its own path, since nothing else distinguishes it.
    """

    tag: str
    names: str
    parent: "TagPath | None"


@dataclass(frozen=True)
class Block:
    """A block of whitespace-normalized text. ``linked`` counts the characters inside links."""

    path: TagPath
    text: str
    linked: int


@dataclass
class Page:
    """A parsed page, with ``blocks`` in document order and ``paths`` ordered parents first."""

    paths: list[TagPath] = field(default_factory=lambda: [TagPath("body", "", None)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse HTML into text blocks in linear time, tolerating malformed markup."""
    parser, pos = _PageParser(), 0
    while match := _MARKUP_PATTERN.search(markup, pos):
        parser.text(markup[pos : match.start()])
        pos, (is_end, tag, raw_attrs) = match.end(), match.groups("")
        tag = tag.lower()
        if tag in _BREAK_TAGS:
            parser.text(" ")
        elif (
            tag in _VOID_TAGS
            or tag in ("", "html", "head", "body")
            or (is_end and tag in _RAW_TEXT_TAGS)
        ):
            continue
        elif is_end:
            parser.end(tag)
        elif raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/")):
            parser.text("" if tag in _INLINE_TAGS else " ")
        elif tag in _RAW_TEXT_TAGS:
            end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(markup, pos)
            pos = end_match.start() if end_match else len(markup)
        else:
            parser.start(tag, raw_attrs)
    parser.text(markup[pos:])
    parser.end_block()
    return parser.page


@dataclass(eq=False)
class _Box:
    """An open block element."""

    path: TagPath
    holds_blocks: bool = False


@dataclass(frozen=True)
class _OpenElement:
    tag: str
    box: _Box
    hidden: bool


class _PageParser:
    """Tracks the open element stack. Inline elements neither end a block nor extend its path."""

    def __init__(self):
        self.page = Page()
        self._open = [_OpenElement("", _Box(self.page.paths[0]), False)]
        self._open_tags: Counter[str] = Counter()
        self._paths: dict[tuple, TagPath] = {}
        self._parts: list[str] = []
        self._linked = 0

    def text(self, raw: str) -> None:
        if raw and not self._open[-1].hidden:
            text = (
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            self._linked += len(text.strip()) if self._open_tags["a"] else 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag == "a":
            self.end(tag)
        is_inline = (
            tag in _INLINE_TAGS or tag in _NON_CONTENT_TAGS or self._in_control()
        )
        if not is_inline:
            while (open_tag := self._open[-1].box.path.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.end(open_tag)
            self.end_block()
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
        )
        hidden = hidden or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "").lower())
        )
        parent = self._open[-1]
        box = parent.box if is_inline else _Box(self._path_in(parent.box, tag, attrs))
        self._open.append(_OpenElement(tag, box, parent.hidden or hidden))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_CONTENT_TAGS
            and not self._in_control()
        ):
            self.end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._open[-1].box is not self._open[-2].box:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            path = self._open[-1].box.path
            self.page.blocks.append(Block(path, text, min(self._linked, len(text))))
        self._parts, self._linked = [], 0

    def _in_control(self) -> bool:
        return self._open[-1].hidden and any(
            self._open_tags[tag] for tag in _NON_CONTENT_TAGS
        )

    def _path_in(self, parent: _Box, tag: str, attrs: dict[str, str]) -> TagPath:
        if (
            not parent.holds_blocks
            and parent.path.tag == "div"
            and not parent.path.names
        ):
            parent.path, parent.holds_blocks = replace(parent.path), True
            self.page.paths.append(parent.path)
        # Strip digits from ids, where they enumerate similar elements. In classes they denote type.
        names = (
            attrs.get("role"),
            re.sub(r"\d+", "", attrs.get("id", "")),
            attrs.get("class"),
        )
        key = (tag, " ".join(filter(None, names)), parent.path)
        if key not in self._paths:
            self._paths[key] = TagPath(*key)
            self.page.paths.append(self._paths[key])
        return self._paths[key]
