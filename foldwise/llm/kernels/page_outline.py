"""Parse an HTML page into a tree of layout nodes and a list of text blocks."""

import html
import re
import string
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Node roles, inferred from the markup of a single page. FURNITURE means boilerplate.
ARTICLE = "article"
IN_ARTICLE = "in article"
FURNITURE = "furniture"
UNMARKED = "unmarked"
BESIDE_ARTICLE = "beside article"

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)\s(?:id|class|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d{2,}|\d{4,}")
_HIDDEN_PATTERN = re.compile(
    r"""(?i)^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none"""
)

# HTML tags grouped by their function in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article center details div dl fieldset form main ol section td ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre"
    " summary table tbody tfoot th thead tr".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in id, class and role attributes that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog footer form header"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Other keywords can appear on a content wrapper, e.g. <div class="with-sidebar">; these rarely do.
_NON_WRAPPER_NAMES = frozenset("banner comment comments header masthead".split())
_MENU_LINK_DENSITY = 0.7


@dataclass(eq=False)
class Node:
    """A text layout element. Nodes are matched across pages by their path."""

    tag: str
    parent: "Node | None" = None
    in_article: bool = False
    marks: frozenset[str] = frozenset()
    role: str = UNMARKED
    path: int = 0
    style: list[str] = field(default_factory=list)
    children: "dict[str, list[Node]]" = field(default_factory=dict)
    blocks: list[str] = field(default_factory=list)
    n_chars: int = 0
    n_linked: int = 0
    n_chars_below: int = 0
    has_headline: bool = False
    holds_headline: bool = False
    holds_article: bool = False


def describe(page: bytes) -> tuple[int, list[tuple[int, int, int]]]:
    """Return a page's deduplication digest and each text node's path, style and content hashes.

    Duplicates may differ in their ads, so a page with a headline is identified by its headline and
    longest text. Text outside the article is also included if it is longer than any text inside.
    """
    nodes = [node for node in OutlineParser(page).nodes if node.blocks]
    content_hashes = {node: _digest(node.blocks) for node in nodes}
    key_nodes = [node for node in nodes if node.role not in (FURNITURE, BESIDE_ARTICLE)]
    if headline_nodes := [node for node in key_nodes if node.has_headline]:
        key_nodes = [*headline_nodes, max(key_nodes, key=lambda node: node.n_chars)]
    max_chars = max((node.n_chars for node in key_nodes), default=0)
    key_nodes += [
        node
        for node in nodes
        if node.role == BESIDE_ARTICLE and node.n_chars > max_chars
    ]
    rows = [(node.path, _digest(node.style), content_hashes[node]) for node in nodes]
    return _digest([str(content_hashes[node]) for node in key_nodes]), rows


def _digest(parts: list[str], seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts).encode(), seed) >> 1


class OutlineParser:
    """Lenient HTML parser that ignores unmatched end tags and infers missing ones."""

    def __init__(self, page: bytes):
        self.nodes = [Node("body")]
        self.blocks: list[tuple[Node, str]] = []
        self._open: list[tuple[str, Node | None]] = [("", self.nodes[0])]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False

        leading_text, *tokens = _MARKUP_PATTERN.split(
            page.decode("utf-8-sig", errors="replace")
        )
        self._text(leading_text)
        for _, slash, tag, attributes, text in zip(*[iter(tokens)] * 5):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        _assign_paths(self.nodes)
        _assign_roles(self.nodes)

    def _text(self, raw_text: str) -> None:
        if node := self._open[-1][1]:
            self._pieces.append(html.unescape(raw_text))
            if self._in_link:
                node.n_linked += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces and (node := self._open[-1][1]):
            if text := " ".join("".join(self._pieces).split()):
                node.blocks.append(text)
                node.n_chars += len(text)
                self.blocks.append((node, text))
            self._pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        """Open an element. Hidden and ignored elements get no node."""
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close()
        node = self._open[-1][1]
        if node:
            node.style.append(tag)
        if tag == "br":
            self._text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or tag in _IGNORED_TAGS
            and attributes.endswith("/")
        ):
            return
        if (
            not node
            or tag in _IGNORED_TAGS
            or attributes
            and _HIDDEN_PATTERN.search(attributes)
        ):
            node = None
        elif is_block:
            node = self._block_node(node, tag, attributes)
            node.has_headline |= tag == "h1"
        else:
            self._in_link = (
                "href" in attributes.lower() if tag == "a" else self._in_link
            )
            return
        self._open.append((tag, node))
        self._n_open[tag] += 1

    def _block_node(self, parent: Node, tag: str, attributes: str) -> Node:
        """Get or create the node for a block element.

        Each container gets its own node. Other blocks share one per name, or use the parent if
        they have no id, class or role.
        """
        names = (
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)) if attributes else ""
        )
        is_container = tag in _CONTAINER_TAGS and not (
            tag == "td" and parent.in_article
        )
        if not names and not is_container:
            return parent
        words = [
            tag,
            *map(
                str.lower,
                _NAME_WORD_PATTERN.findall(_SERIAL_NUMBER_PATTERN.sub("", names)),
            ),
        ]
        siblings = parent.children.setdefault(" ".join(words), [])
        if is_container or not siblings:
            markers = _BOILERPLATE_WORDS.intersection(
                word.rstrip(string.digits) for word in words
            )
            markers -= {"header"} if parent.in_article else set()
            siblings.append(
                Node(tag, parent, parent.in_article or tag == "article", markers)
            )
            self.nodes.append(siblings[-1])
        return siblings[-1]

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag == "a" or tag in _CONTAINER_TAGS:
            self._in_link = False
        if self._n_open[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        if self._open[-1][0] in _BLOCK_TAGS:
            self._end_block()
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag


def _assign_paths(nodes: list[Node]) -> None:
    """Assign path hashes. Same-named siblings match by position on pages with the same count."""
    for parent in nodes:
        for label, siblings in parent.children.items():
            for position, node in enumerate(siblings):
                node.path = _digest(
                    [label, f"{position} of {len(siblings)}"], parent.path
                )


def _assign_roles(nodes: list[Node]) -> None:
    """Assign each node a role based on its markup. Parents must precede their children."""
    _mark_boilerplate(nodes)
    for node in nodes:
        if node.n_linked > _MENU_LINK_DENSITY * node.n_chars and not node.holds_article:
            node.role = FURNITURE
    if article := _find_article_node([node for node in nodes if node.role == UNMARKED]):
        article.role, article_nodes = ARTICLE, {article}
        for node in nodes:
            if node.parent in article_nodes:
                article_nodes.add(node)
                node.role = IN_ARTICLE if node.role == UNMARKED else node.role
            elif node.role == UNMARKED:
                node.role = BESIDE_ARTICLE


def _mark_boilerplate(nodes: list[Node]) -> None:
    """Flag each subtree whose root has boilerplate markers, unless it clearly wraps the article."""
    for node in reversed(nodes):
        node.n_chars_below += node.n_chars
        node.holds_headline |= node.has_headline
        node.holds_article |= (
            node.tag == "main" or node.tag == "article" and node.holds_headline
        )
        if node.parent:
            node.parent.n_chars_below += node.n_chars_below
            node.parent.holds_headline |= node.holds_headline
            node.parent.holds_article |= node.holds_article
    unmarked = {nodes[0]}
    for node in nodes:
        if node.parent in unmarked and not node.marks:
            unmarked.add(node)
    has_headline = any(node.has_headline for node in unmarked)
    char_threshold = (
        nodes[0].n_chars_below / 2
        if has_headline
        else sum(node.n_chars for node in unmarked)
    )
    for node in nodes[1:]:
        is_dominant = node.holds_headline and node.n_chars_below > char_threshold
        is_wrapper = (
            node.holds_article or is_dominant and not node.marks & _NON_WRAPPER_NAMES
        )
        is_boilerplate = node.marks and (
            node.tag in _BOILERPLATE_TAGS or not is_wrapper
        )
        if is_boilerplate or node.parent.role == FURNITURE:
            node.role = FURNITURE


def _find_article_node(unmarked: list[Node]) -> Node | None:
    """Return the primary <article>, else the longest text node if it has a headline, else <main>."""
    n_chars = sum(node.n_chars for node in unmarked)

    def find_primary(tag: str) -> Node | None:
        outermost = [
            node for node in unmarked if node.tag == tag and not node.parent.in_article
        ]
        headline_nodes = [node for node in outermost if node.holds_headline]
        if len(headline_nodes) == 1:
            return headline_nodes[0]
        is_dominant = len(outermost) == 1 and 2 * outermost[0].n_chars_below >= n_chars
        return outermost[0] if is_dominant else None

    longest = max(unmarked, key=lambda node: node.n_chars, default=None)
    is_article = (
        longest and longest.parent and longest.has_headline and len(longest.blocks) > 2
    )
    return find_primary("article") or (longest if is_article else find_primary("main"))
