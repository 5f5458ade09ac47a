"""Parse possibly malformed HTML into a tree of block elements and text runs."""

import re
from collections import Counter
from html.parser import HTMLParser

# HTML tags grouped by structural role. All other tags are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption hgroup summary "
    "table caption thead tbody tfoot tr th".split()
)
_CONTAINER_TAGS = frozenset(
    "main article section div td center details fieldset".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video "
    "select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ROOT_TAGS = frozenset("html head body".split())
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
}

# Boilerplate markers in a class, id or role. The set matches whole tokens, the pattern substrings.
_BOILERPLATE_WORDS = frozenset(
    "nav topnav subnav pager toolbar masthead topbar foot contentinfo copyright legal "
    "side aside complementary widget related recommended share sharing social "
    "subscribe signup login search notice consent alert popup modal dialog ad ads promo".split()
)
_BOILERPLATE_PATTERN = re.compile(
    "navbar|navigation|menu|breadcrumb|pagination|banner|footer|sidebar|newsletter|cookie|"
    "advert|adbox|adsby|sponsor"
)
_COMMENT_SECTION_PATTERN = re.compile(
    r"comment(?!ary)|\b(?:reply|replies|discussion|responses)\b"
)

_ATTRIBUTE_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_REPEATED_SPACES_PATTERN = re.compile("  +")

# These references are far outside the Unicode range, and int() raises on thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{64,};?")


class Node:
    """A block element, or a text run between block boundaries when ``tag`` is None.

    Nodes are stored in document order, so a node's subtree is ``nodes[node.start : node.end]``.
    Counts initially cover only the node itself, not its descendants.
    """

    __slots__ = (
        *(
            "tag",
            "label",
            "parent",
            "start",
            "end",
            "text",
            "is_furniture",
            "is_comment",
        ),
        *("chars", "link_chars", "tags", "links"),
    )

    def __init__(self, tag: str | None, parent: "Node | None", start: int):
        self.tag = tag
        self.parent = parent
        self.start = start
        self.end = start + 1
        self.label = self.text = ""
        self.is_furniture = self.is_comment = False
        self.chars = self.link_chars = self.tags = self.links = 0


def _collapse_spaces(text: str) -> str:
    for space in "\t\n\v\f\r":
        text = text.replace(space, " ")
    return (_REPEATED_SPACES_PATTERN.sub(" ", text) if "  " in text else text).strip()


def _tokenize_attributes(attributes: dict) -> set[str]:
    label = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return {token.lower() for token in _ATTRIBUTE_TOKEN_PATTERN.findall(label)}


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.block = Node("body", None, 0)
        self.nodes = [self.block]
        self.open: list[tuple[str, bool]] = []
        self.n_open = Counter()
        self.n_unseen = 0
        self.run: list[str] = []
        self.run_links = self.run_link_chars = 0
        self.after_break = False

    def end_run(self) -> None:
        text = _collapse_spaces("".join(self.run)) if self.run else ""
        if text or self.run_links:
            node = Node(None, self.block, len(self.nodes))
            node.text, node.chars = text, len(text)
            node.link_chars = min(self.run_link_chars, len(text))
            node.tags = node.links = self.run_links
            self.nodes.append(node)
        self.run, self.run_links, self.run_link_chars = [], 0, 0

    def close_last(self) -> str:
        tag, is_invisible = self.open.pop()
        self.n_open[tag] -= 1
        self.n_unseen -= is_invisible
        if tag in _BLOCK_TAGS:
            self.end_run()
            self.block.end = len(self.nodes)
            self.block = self.block.parent
        return tag

    def open_block(self, tag: str, label: str, tokens: set[str]) -> None:
        while self.block.tag == "p" or self.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close_last()
        self.end_run()
        node = Node(tag, self.block, len(self.nodes))
        node.label = label
        # A page header is boilerplate, but an article header contains the article's title.
        if tag == "header" or "header" in tokens and tag not in HEADING_TAGS:
            node.is_furniture = not (self.n_open["article"] or self.n_open["main"])
        else:
            node.is_furniture = tag in _BOILERPLATE_TAGS
        if tokens:
            token_text = " ".join(tokens)
            node.is_comment = bool(_COMMENT_SECTION_PATTERN.search(token_text))
            boilerplate_match = (
                tokens & _BOILERPLATE_WORDS or _BOILERPLATE_PATTERN.search(token_text)
            )
            node.is_furniture |= node.is_comment or bool(boilerplate_match)
        self.nodes.append(node)
        self.block = node

    def handle_starttag(self, tag, attrs):
        if tag == "hr" or tag == "br" and self.after_break:
            self.end_run()
        elif tag == "br":
            self.run.append(" ")
            self.after_break = True
        if tag in _VOID_TAGS or tag in _ROOT_TAGS:
            return
        attributes = dict(attrs)
        if tag in _BLOCK_TAGS:
            # Ignore heading ids: they are anchors generated from arbitrary heading text.
            label_attributes = (
                attributes | {"id": ""} if tag in HEADING_TAGS else attributes
            )
            tokens = _tokenize_attributes(label_attributes) if attrs else set()
            self.open_block(tag, attributes.get("class") or "", tokens)
        elif tag == "a":
            if "href" not in attributes:
                return
            if self.open and self.open[-1][0] == "a":
                self.close_last()
            self.run_links += not self.n_unseen
        is_invisible = (
            tag in _NON_CONTENT_TAGS or bool(attrs) and _is_hidden(attributes)
        )
        self.open.append((tag, is_invisible))
        self.n_open[tag] += 1
        self.n_unseen += is_invisible

    def handle_endtag(self, tag):
        if self.n_open[tag]:
            while self.close_last() != tag:
                pass
        elif tag == "p":
            self.end_run()

    def handle_data(self, data):
        if not self.n_unseen:
            self.run.append(data)
            self.after_break = self.after_break and data.isspace()
            if self.n_open["a"]:
                self.run_link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> list[Node]:
    """Parse HTML and return the body node and all its blocks and text runs in document order.

    Invisible content, such as scripts and hidden elements, produces no text. Character
    references are decoded. A single ``<br>`` becomes a space, and two in a row end a text run.
    """
    builder = _TreeBuilder()
    # The trailing newline flushes buffered text. Avoid ``close``: it retries an unterminated tag
    # at every "<", which takes quadratic time, whereas browsers simply drop the tag.
    builder.feed(
        _OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")) + "\n"
    )
    while builder.open:
        builder.close_last()
    builder.end_run()
    builder.block.end = len(builder.nodes)
    return builder.nodes
