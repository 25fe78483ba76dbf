"""Parse a page's HTML, even if malformed, into a tree of layout branches and text runs."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# HTML elements grouped by content model.
_NON_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "template",
    "iframe",
    "svg",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav"
    " ol section table td ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre"
    " summary th tr".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Boilerplate is detected by tag name, ARIA role, or a keyword in the class or id.
_BOILERPLATE_TAGS = {
    "nav",
    "aside",
    "footer",
    "menu",
    "dialog",
    "button",
    "select",
    "label",
}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORD_PATTERN = re.compile(
    r"ads?|adsbygoogle|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|"
    r"copyright|disclaimer|foot|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|"
    r"notice|pager|pagination|popup|promo|related|replies|reply|share|sharing|sidebar|signup|"
    r"social|sponsor\w*|subscribe|toolbar|topbar|widget"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)"""
    r"""((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _NON_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MAX_CACHED_TAG_LENGTH = 200


class TagInfo(NamedTuple):
    """Metadata parsed from a start tag.

    ``furniture`` marks definite boilerplate. ``suspect`` marks likely boilerplate, based on signals
    that can also appear on page wrappers.
    """

    label: str
    furniture: bool = False
    suspect: bool = False
    article: bool = False


@dataclass(slots=True, eq=False)
class Branch:
    """A container or named block. Plain paragraphs and headings belong to the enclosing branch.

    ``node`` is the branch's id in the site style tree, shared by all pages of a host that have the
    same label path. ``layout`` lists the labels of its child blocks.
    """

    node: int
    parent: "Branch | None"
    markup: TagInfo
    layout: list[str] = field(default_factory=list)
    has_title: bool = False


class Run(NamedTuple):
    """Text between two tags."""

    branch: Branch | None
    text: str
    linked: bool


# Sentinel run that marks a block boundary.
BREAK = Run(None, " ", False)


class PageTree:
    """A parsed page, with ``branches`` ordered parent first and ``runs`` in document order."""

    def __init__(self, html: str, host: str):
        root = Branch(stable_hash(host.encode()), None, TagInfo("body"))
        self.branches, self.runs = [root], []
        self._open = [("", root)]
        self._depths = Counter()
        self._siblings = Counter()
        self._linked = False
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : match.start()])
            pos, (closing_slash, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag not in _NON_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _END_TAG_PATTERNS[tag].search(html, pos).end()
            if tag in _BLOCK_TAGS:
                self.runs.append(BREAK)
        self._add_text(html[pos:])

    def _add_text(self, text: str) -> None:
        if text:
            self.runs.append(
                Run(self._open[-1][1], _unescape_entities(text), self._linked)
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and tag != "br":
            if self._depths["p"]:
                self._end("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1][0])
        if tag == "a":
            self._linked = "href" in attributes.lower()
        if tag in _VOID_TAGS or tag in ("", "html", "head", "body"):
            return

        parse_tag = (
            _parse_tag_info_cached
            if len(attributes) <= _MAX_CACHED_TAG_LENGTH
            else _parse_tag_info
        )
        tag_info = parse_tag(
            tag, attributes, bool(self._depths["article"] or self._depths["main"])
        )
        branch = self._open[-1][1]
        maybe_boilerplate = tag_info.furniture or tag_info.suspect
        if tag in _BLOCK_TAGS:
            branch.layout.append(tag_info.label)
        elif not (maybe_boilerplate or self._depths[tag]):
            return
        if (
            maybe_boilerplate
            or tag in _CONTAINER_TAGS
            or (tag in _BLOCK_TAGS and tag_info.label != tag and tag != "h1")
        ):
            self._siblings[branch, tag_info.label] += 1
            path_segment = f"{tag_info.label} {self._siblings[branch, tag_info.label]}"
            branch = Branch(
                stable_hash(path_segment.encode(), branch.node), branch, tag_info
            )
            self.branches.append(branch)
        branch.has_title |= tag == "h1"
        self._open.append((tag, branch))
        self._depths[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a" or tag in _CONTAINER_TAGS:
            self._linked = False
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._depths[self._open.pop()[0]] -= 1


def stable_hash(content: bytes, seed: int = 0) -> int:
    """Return a hash that fits in a signed long and is deterministic across processes."""
    return xxh64_intdigest(content, seed) >> 1


def _unescape_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, which are not valid code points anyway.
    return unescape(re.sub(r"&#[0-9]{100,};?", "&#0;", text)) if "&" in text else text


def _parse_tag_info(tag: str, attributes: str, in_article: bool) -> TagInfo:
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    # Skip modifiers such as "has-sidebar" or "tag-social", which don't identify the element's role.
    semantic_names = (
        name for name in names if not re.match(r"(has|no|with|tag|category)[-_]", name)
    )
    words = [word for name in semantic_names for word in re.findall("[a-z]+", name)]
    role = attrs.get("role")
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    belongs_to_article = in_article or {"article", "entry", "post", "story"} & set(
        words
    )
    is_page_header = "header" in (tag, *words) and not belongs_to_article
    return TagInfo(
        label=".".join([tag, *sorted(words)]),
        furniture=is_hidden or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES,
        suspect=is_page_header
        or tag == "form"
        or any(map(_BOILERPLATE_KEYWORD_PATTERN.fullmatch, words)),
        article=bool({tag, role} & {"article", "main"})
        or attrs.get("itemprop") == "articlebody",
    )


_parse_tag_info_cached = lru_cache(2**14)(_parse_tag_info)
