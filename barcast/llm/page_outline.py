"""Parse an HTML page into layout nodes and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas audio video select textarea button".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article main div section center fieldset table td th".split()
)
_LIST_TAGS = frozenset("ul ol dl".split())
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr pre blockquote address figure figcaption caption details summary legend hr".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _LIST_TAGS | _PARAGRAPH_TAGS
# Start tags and the open elements they implicitly close. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that indicate boilerplate rather than article content.
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager search toolbar header masthead topbar banner
    footer contentinfo copyright sidebar aside complementary widget related recommended share social notice cookie
    cookies consent alert dialog modal popup ad ads advert adverts advertisement advertising sponsor sponsored promo
    newsletter subscribe signup login comment comments reply replies discussion""".split()
)
# Classes that describe a state or topic, such as "has-sidebar" or "tag-advertising", rather than the element itself.
_STATE_CLASS = re.compile(r"\b(?:has|with|no|is|tag|category)-\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# References this long are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_MAIN_CONTENT_RATIO = 0.6


@dataclass(eq=False, slots=True)
class Node:
    """A layout element. `key` hashes the host and the element's path, so it is stable across a site's pages."""

    key: int
    tag: str
    label: str
    parent: "Node | None" = None
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    in_main: bool = False
    holds_main: bool = False
    holds_title: bool = False
    chars: int = 0
    link_chars: int = 0
    branch_chars: int = 0
    style: list[str] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)


class Outline(NamedTuple):
    """A page's layout nodes (parents before children) and its (node, text) blocks in document order."""

    nodes: list[Node]
    blocks: list[tuple[Node, str]]


def signed_hash(text: str, seed: int = 0) -> int:
    """Return a signed 64-bit hash that fits in a Spark long."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed % (1 << 64)) - (1 << 63)


def parse_outline(html: str, site: str) -> Outline:
    """Parse a page into an outline, tolerating malformed markup."""
    parser = _OutlineParser(Node(signed_hash(site), "body", "body"))
    # Drop a truncated trailing tag so it is not parsed as text.
    last_tag_start = html.rfind("<")
    is_truncated = last_tag_start > html.rfind(">") and re.match(
        "<[A-Za-z/!]", html[last_tag_start : last_tag_start + 2]
    )
    parser.feed(
        _OVERSIZED_CHAR_REF.sub(
            "\N{REPLACEMENT CHARACTER}", html[:last_tag_start] if is_truncated else html
        )
    )
    parser.close()
    parser.end_block()
    nodes = list(parser.nodes.values())
    _classify_nodes(nodes)
    return Outline(nodes, parser.blocks)


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    unseen: bool


class _OutlineParser(HTMLParser):
    """Tracks block and hidden elements on a stack. Other inline elements neither split nor hide text."""

    def __init__(self, root: Node):
        super().__init__()
        self.nodes, self.blocks = {root.key: root}, []
        self._stack = [_OpenElement("", root, False)]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes
        if tag in _VOID_TAGS:
            return
        _, node, hidden = self._stack[-1]
        hidden = (
            hidden
            or tag in _HIDDEN_TAGS
            or (
                bool(attributes)
                and tag not in ("html", "body")
                and _is_hidden(attributes)
            )
        )
        if tag in _BLOCK_TAGS and not hidden:
            node.style.append(tag)
            node = self._node_for(tag, attributes, node)
            node.holds_title |= tag == "h1"
        if tag in _BLOCK_TAGS or hidden:
            self._stack.append(_OpenElement(tag, node, hidden))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text as a block of the current node."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                node = self._stack[-1].node
                node.chars += len(text)
                node.link_chars += min(self._link_chars, len(text))
                self.blocks.append((node, text))
            self._pieces, self._link_chars = [], 0

    def _pop(self) -> str:
        tag = self._stack[-1].tag
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in _BOILERPLATE_TAGS or tag == "li":
            self._in_link = False
        self._stack.pop()
        self._open_tags[tag] -= 1
        return tag

    def _node_for(self, tag: str, attributes: dict[str, str], parent: Node) -> Node:
        """Create a node for a layout element, or return `parent` for plain content such as paragraphs."""
        names = " ".join(
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        )
        words = (
            [word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", names))]
            if names
            else []
        )
        if not words:
            if parent.in_article:
                is_layout = tag in _BOILERPLATE_TAGS or tag == "article"
            else:
                is_layout = tag in _CONTAINER_TAGS or (
                    tag in _LIST_TAGS and parent.parent is None
                )
            if not is_layout:
                return parent
        label = ".".join([tag, *words])
        self._siblings[parent.key, label] += 1
        key = signed_hash(f"{label}[{self._siblings[parent.key, label]}]", parent.key)
        boilerplate_hints = _BOILERPLATE_KEYWORDS.intersection(words) | (
            {tag} & _BOILERPLATE_TAGS
        )
        node = self.nodes[key] = Node(key, tag, label, parent)
        # Inside an article, a header contains the headline and a nested article is a reader comment.
        node.is_furniture = bool(
            boilerplate_hints - {"header"} if parent.in_article else boilerplate_hints
        )
        node.is_furniture |= tag == "article" and parent.in_article
        node.is_article = (
            tag == "article" or attributes.get("itemprop") == "articleBody"
        )
        node.in_article = node.is_article or parent.in_article
        node.holds_main = tag == "main" or attributes.get("role") == "main"
        parent.children.append(node)
        return node


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or (
        "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )


def _classify_nodes(nodes: list[Node]) -> None:
    """Propagate boilerplate flags to descendants, except from article wrappers, and mark the main content subtree."""
    root, descendants = nodes[0], nodes[1:]
    title_nodes = {node for node in nodes if node.holds_title}
    declared_main = [node for node in descendants if node.holds_main]
    _aggregate_subtree_stats(nodes, nodes, title_nodes)
    for node in descendants:
        is_wrapper = node.holds_main or (
            node.holds_title
            and node.branch_chars > _MAIN_CONTENT_RATIO * root.branch_chars
        )
        is_wrapper &= node.tag not in ("nav", "header", "footer", "aside")
        node.is_furniture = node.parent.is_furniture or (
            node.is_furniture and not is_wrapper
        )
    _aggregate_subtree_stats(
        nodes, [node for node in nodes if not node.is_furniture], title_nodes
    )

    def text_length(node: Node) -> int:
        return node.branch_chars

    main = max(filter(text_length, declared_main), key=text_length, default=root)
    article = max(
        (node for node in descendants if node.is_article and not node.is_furniture),
        key=text_length,
        default=None,
    )
    if article and (
        article.holds_title
        or not main.holds_title
        or text_length(article) >= _MAIN_CONTENT_RATIO * text_length(main)
    ):
        main = article
    while not main.in_article and (
        child := max(main.children, key=text_length, default=None)
    ):
        is_repeated_section = (
            child.label not in ("div", "td")
            and sum(sibling.label == child.label for sibling in main.children) > 1
        )
        is_dominant = (
            child.holds_title
            if main.holds_title
            else text_length(child) >= _MAIN_CONTENT_RATIO * text_length(main)
        )
        if not is_dominant or is_repeated_section or text_length(child) <= main.chars:
            break
        main = child
    for node in nodes:
        node.in_main = node is main or (node.parent is not None and node.parent.in_main)


def _aggregate_subtree_stats(
    nodes: list[Node], included_nodes: list[Node], title_nodes: set[Node]
) -> None:
    """Roll up non-link text length and the title and main flags per subtree, counting only `included_nodes`."""
    for node in nodes:
        node.branch_chars, node.holds_title = 0, False
    for node in reversed(included_nodes):
        node.branch_chars += node.chars - node.link_chars
        node.holds_title |= node in title_nodes
        if node.parent:
            node.parent.branch_chars += node.branch_chars
            node.parent.holds_title |= node.holds_title
            node.parent.holds_main |= node.holds_main
