"""Lenient HTML parser that represents the block structure of web pages as flat arrays."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

import numpy as np

CUES = (
    PARAGRAPH,
    TITLE,
    HEADING,
    LIST,
    TABLE,
    CONTROL,
    ARTICLE,
    CONTENT,
    HEADER,
    FURNITURE,
    COMMENTS,
) = tuple(1 << bit for bit in range(11))
HIDDEN = 1 << len(CUES)

TAGS_BY_CUE = {
    PARAGRAPH: "p pre blockquote figcaption",
    TITLE: "h1",
    HEADING: "h2 h3 h4 h5 h6",
    LIST: "ul ol li dl dt dd",
    TABLE: "table caption thead tbody tfoot tr td th",
    CONTROL | FURNITURE: "form input button label fieldset",
    ARTICLE | CONTENT: "article",
    CONTENT: "main",
    HEADER: "header",
    FURNITURE: "nav aside footer menu dialog",
    HIDDEN: "noscript template svg select object canvas audio video",
}
TAG_CUES = {tag: cue for cue, tags in TAGS_BY_CUE.items() for tag in tags.split()}
# Common keywords in class, id and role attributes. Short keywords only match as whole words.
ATTRIBUTE_CUES = {
    CONTENT: re.compile(
        r"article|content|\b(?:main|post|entry|story|body|text|prose)\b"
    ),
    HEADER: re.compile(r"header|masthead|topbar|\b(?:head|hdr|top|logo|brand)\b"),
    FURNITURE: re.compile(
        r"advert|sponsor|promo|banner|menu|navig|navbar|crumb|pagina|sidebar|widget|related|recommend|popular"
        r"|trending|teaser|footer|copyright|contentinfo|complementary|disclaimer|cookie|consent|notice|popup|modal"
        r"|dialog|newsletter|subscri|signup|login|social|byline|toolbar|nav\b"
        r"|\b(?:ads?|adsense|adsbygoogle|adslot|adbox|side|aside|rail|foot|ftr|legal|gdpr|alert|search|form|share"
        r"|sharing|meta|tags|links|pager|skip|cta)\b"
    ),
    COMMENTS: re.compile(
        r"comment(?!ary)|discuss|disqus|feedback|\b(?:reply|replies|responses?|reactions?|cmts?)\b"
    ),
}

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var".split()
)
IGNORED_TAGS = frozenset("img wbr source track link meta base area col param".split())
BREAK_TAGS = frozenset("br hr embed html head body".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|iframe)(?=[\s>])(?![^>]*/>) .*? (?:</\1[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


def _get_cue_flags(tag: str, attributes: str) -> int:
    values = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    cues = TAG_CUES.get(tag, 0)
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or INVISIBLE_STYLE.search(values.get("style", ""))
    ):
        cues |= HIDDEN
    if names := " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    ):
        tokens = " ".join(NAME_PART.findall(names)).lower()
        cues |= sum(
            cue for cue, pattern in ATTRIBUTE_CUES.items() if pattern.search(tokens)
        )
    return cues


@dataclass(frozen=True)
class Forest:
    """DOM nodes for a batch of pages, in document order: one root per page, block elements and text leaves.

    A node's subtree spans from its own index to ``end`` (exclusive), and a root is its own ``parent``.
    Inline elements are not stored as nodes; each text node counts them in ``inline_tags``. Only text
    nodes populate ``texts`` and ``chars``.
    """

    texts: list[str]
    parent: np.ndarray
    end: np.ndarray
    tag: np.ndarray
    cues: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    inline_tags: np.ndarray

    @property
    def nodes(self) -> np.ndarray:
        return np.arange(len(self.parent))

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.parent == self.nodes)

    @property
    def page(self) -> np.ndarray:
        return np.cumsum(self.parent == self.nodes) - 1

    def has(self, cues: int) -> np.ndarray:
        return self.cues & cues != 0

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def path_count(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged nodes on the path from the root to each node, inclusive."""
        return np.cumsum(
            flags - np.bincount(self.end[flags], minlength=len(flags) + 1)[:-1]
        )


class _ForestBuilder:
    """Accumulates nodes page by page, storing each node as a list ordered like ``Forest``'s array fields."""

    END, CUES = 1, 3

    def __init__(self):
        self.texts = []
        self.nodes = []
        self.tag_numbers = {}

    def read(self, html: str) -> None:
        self.open, self.open_tags = [("", len(self.nodes))], Counter()
        self.run, self.link_chars, self.inline_tags, self.link_depth = [], 0, 0, 0
        self._add_node("#page", 0)
        parts = MARKUP.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_run()
        while self.open:
            self._close()

    def _inside(self, cues: int) -> int:
        return self.nodes[self.open[-1][1]][self.CUES] & cues

    def _add_node(self, tag: str, cues: int, text: str = "") -> None:
        tag_id = self.tag_numbers.setdefault(tag, len(self.tag_numbers))
        counts = len(text), min(self.link_chars, len(text)), self.inline_tags
        self.nodes.append(
            [self.open[-1][1], len(self.nodes) + 1, tag_id, cues, *counts]
        )
        self.texts.append(text)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        self.run.append(text)
        if self.link_depth:
            self.link_chars += len(text)

    def _end_run(self) -> None:
        if (
            self.run
            and not self._inside(HIDDEN)
            and (text := " ".join("".join(self.run).split()))
        ):
            self._add_node("#text", 0, text)
        self.run, self.link_chars, self.inline_tags = [], 0, 0

    def _close(self) -> str:
        tag, node = self.open.pop()
        self.open_tags[tag] -= 1
        self.nodes[node][self.END] = len(self.nodes)
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        return tag

    def _start_tag(self, tag: str, attributes: str) -> None:
        cues = _get_cue_flags(tag, attributes) if attributes else TAG_CUES.get(tag, 0)
        treat_as_block = (
            cues & HIDDEN
            or cues & (FURNITURE | COMMENTS)
            and not self._inside(PARAGRAPH)
        )
        if tag in IGNORED_TAGS or tag in INLINE_TAGS and not treat_as_block:
            self.inline_tags += 1
        elif tag in BREAK_TAGS:
            self._end_run()
        else:
            self._start_block(
                tag, cues, empty=tag == "input" or attributes.endswith("/")
            )
        if tag == "a" and "href" in attributes.lower():
            self.link_depth = len(self.open)

    def _start_block(self, tag: str, cues: int, empty: bool) -> None:
        self._end_run()
        if tag not in INLINE_TAGS and not cues & (HIDDEN | CONTROL):
            while self.open[-1][0] == "p" or self.open[-1][0] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
        self._add_node(tag, cues | self._inside(HIDDEN))
        if not empty:
            self.open.append((tag, len(self.nodes) - 1))
            self.open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self.open_tags[tag] or tag not in INLINE_TAGS and tag not in IGNORED_TAGS:
            self._end_run()
        while self.open_tags[tag] and self._close() != tag:
            pass
        if tag == "a":
            self.link_depth = 0


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse one or more pages into a ``Forest`` in linear time, with no limit on nesting depth.

    Text in scripts, styles, HTML comments and hidden elements is dropped. Character references are
    decoded, and consecutive whitespace within a text node is collapsed to a single space.
    """
    builder = _ForestBuilder()
    for html in pages:
        builder.read(html.removeprefix("\N{BYTE ORDER MARK}"))
    return Forest(builder.texts, *np.array(builder.nodes, np.int64).T.copy())
