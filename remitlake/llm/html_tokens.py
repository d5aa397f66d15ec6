"""Tokenize HTML pages into block-level tags and text nodes for template induction.

A token's role is a hash of its DOM path, so the same tag or text at a different path is a different
token. Omitted end tags are inferred, and inline markup is flattened into the enclosing block's text.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

# Token kinds. Order matters: kinds >= BLOCK are start tags, and kinds >= WRAPPER can contain an article.
END, TEXT, BLOCK, HEADLINE, FURNITURE, WRAPPER, SECTION, MAIN, ARTICLE = range(9)

_KIND_OF_TAG = {
    **dict.fromkeys(
        "address blockquote caption dd details dl dt figcaption figure h2 h3 h4 h5 h6".split(),
        BLOCK,
    ),
    **dict.fromkeys(
        "hgroup li ol p pre summary table tbody tfoot th thead tr ul".split(), BLOCK
    ),
    **dict.fromkeys(
        "aside dialog fieldset footer form header menu nav".split(), FURNITURE
    ),
    **dict.fromkeys("center div td".split(), WRAPPER),
    **{"h1": HEADLINE, "section": SECTION, "main": MAIN, "article": ARTICLE},
}
# For tags with an optional end tag: (open tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in `class`, `id` and `role` attributes that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo
    related replies share sidebar social sponsor sponsored subscribe widget""".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|template|noscript|iframe|select|button|svg)(?![\w-]){_ATTRIBUTES_PATTERN}(?<!/)>
        .*?(?:</\1\s*>|\Z)
      | (/?)([a-z][\w:-]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
      | [!?][^<>]*+>
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_HIDDEN_RE = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)
_MODIFIER_CLASS_RE = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_LETTERS_RE = re.compile("[a-z]+")


class PageTokens(NamedTuple):
    """A page's tokens as parallel lists, except `texts`, which has one entry per TEXT token.

    `prose` and `linked` hold the character counts outside and inside links.
    """

    roles: list[int]
    kinds: list[int]
    prose: list[int]
    linked: list[int]
    texts: list[str]


def tokenize(html: str) -> PageTokens:
    return _HtmlTokenizer().read(html)


class _Element(NamedTuple):
    tag: str
    role: int
    children: Counter


class _HtmlTokenizer:
    def __init__(self) -> None:
        self._tokens: list[tuple[int, int, int, int]] = []
        self._texts: list[str] = []
        self._open = [_Element("", 0, Counter())]
        self._open_tags: Counter = Counter()
        self._pending: list[str] = []
        self._linked = 0

    def read(self, html: str) -> PageTokens:
        parts, in_link = _MARKUP_RE.split(html), False
        self._pending.append(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            tag = tag and tag.lower()
            if tag in _KIND_OF_TAG:
                self._end_text()
                if slash:
                    self._close(tag)
                    in_link = False
                else:
                    self._start(tag, attributes)
            elif tag == "a":
                in_link = not slash and "href" in attributes.lower()
            elif tag == "br":
                self._pending.append(" ")
            elif tag == "hr":
                self._end_text()
            if text:
                self._pending.append(text)
                self._linked += in_link * len(text)
        self._end_text()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        return PageTokens(
            *([token[field] for token in self._tokens] for field in range(4)),
            self._texts,
        )

    def _start(self, tag: str, attributes: str) -> None:
        if self._open[-1].tag == "p":
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            closes, scope = _IMPLIED_END_TAGS[tag]
            if any(self._open_tags[other_tag] for other_tag in closes):
                nearest_tag = next(
                    ancestor.tag
                    for ancestor in reversed(self._open)
                    if ancestor.tag in closes | scope
                )
                if nearest_tag in closes:
                    self._close(nearest_tag)
        label, kind = self._describe(tag, attributes)
        parent = self._open[-1]
        if kind >= WRAPPER:
            # Append the sibling index so that wrappers with the same label get distinct roles.
            parent.children[label] += 1
            label = f"{label} {parent.children[label]}"
        role = _hash_role(label, parent.role)
        self._open.append(_Element(tag, role, Counter()))
        self._open_tags[tag] += 1
        self._tokens.append((role, kind, 0, 0))

    def _describe(self, tag: str, attributes: str) -> tuple[str, int]:
        """Return an element's label and token kind. Digits in attributes are dropped because they vary by page."""
        kind = (
            BLOCK
            if tag == "header" and self._open_tags["article"]
            else _KIND_OF_TAG[tag]
        )
        if not attributes:
            return tag, kind
        names = _LETTERS_RE.findall(
            _MODIFIER_CLASS_RE.sub(
                "", " ".join(_NAME_ATTRIBUTE_RE.findall(attributes)).lower()
            )
        )
        if not _BOILERPLATE_NAMES.isdisjoint(names) or _HIDDEN_RE.search(attributes):
            kind = FURNITURE
        return " ".join([tag, *names]), kind

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, role, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._tokens.append((-role, END, 0, 0))

    def _end_text(self) -> None:
        if self._pending:
            if text := " ".join("".join(map(unescape, self._pending)).split()):
                link_len = min(self._linked, len(text))
                self._tokens.append(
                    (
                        _hash_role(f" {text}", self._open[-1].role),
                        TEXT,
                        len(text) - link_len,
                        link_len,
                    )
                )
                self._texts.append(text)
            self._pending, self._linked = [], 0


def _hash_role(label: str, parent_role: int) -> int:
    return xxhash.xxh64_intdigest(label.encode(), parent_role) >> 1
