"""Parse HTML pages into flattened trees of element and text nodes, and compute per-node features."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np

# Tags grouped by their role in content extraction. Text nodes use group 0 and inline elements use the last group.
_TAG_GROUPS = (
    "#text",
    "p pre blockquote",
    "h1",
    "h2 h3 h4 h5 h6 hgroup",
    "ul ol dl li dt dd",
    "table thead tbody tfoot tr td th caption",
    "div section center figure figcaption details summary address fieldset legend body",
    "article main",
    "header",
    "nav menu footer aside dialog",
    "form",
    "#inline",
)
_GROUP_BY_TAG = {
    tag: group_id for group_id, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
TEXT, PARAGRAPH, TITLE, LANDMARK, HEADER, MARGIN, FORM = (
    _GROUP_BY_TAG[tag]
    for tag in ("#text", "p", "h1", "article", "header", "nav", "form")
)

# Keywords in class, id and role attributes that indicate content, headers, comments and other boilerplate, in order.
_HINT_WORDS = (
    "article content main post entry story text prose",
    "header masthead head top",
    "comment comments reply replies discussion responses disqus",
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar footer foot bottom contentinfo
    copyright legal sidebar side aside rail complementary widget related recommended popular trending share sharing
    social tags ad ads adv advert adverts advertisement advertising adsbygoogle banner sponsor sponsored promo
    cookie cookies consent gdpr notice alert popup modal overlay dialog newsletter subscribe signup login search""",
)
_HINT_BIT_BY_WORD = {
    word: 1 << bit for bit, words in enumerate(_HINT_WORDS) for word in words.split()
}
CONTENT_HINT, HEADER_HINT, COMMENT_HINT, MARGIN_HINT = (
    1 << bit for bit in range(len(_HINT_WORDS))
)

# Elements with no visible prose, elements with no end tag, and the open elements that a start tag implicitly closes.
_IGNORED_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class PageForest:
    """Flattened DOM trees for a batch of pages. Nodes are in preorder, so a subtree is a range up to `end` (exclusive).

    Each node has a `page`, `parent` (itself for a root), `depth`, tag `group` and attribute `hints`. Text nodes
    also have a `texts` entry, an `is_link` flag and a `block` id shared by all text in the same block.
    """

    def __init__(self, pages: Iterable[str]):
        nodes, self.texts, roots = [], [], []
        for html in pages:
            roots.append(len(nodes))
            _TreeBuilder(nodes, self.texts).build(html)
        (
            self.parent,
            self.depth,
            self.group,
            self.hints,
            self.is_link,
            self.block,
            self.end,
        ) = np.array(nodes).T.copy()
        self.roots = np.array(roots)
        self.page = np.repeat(np.arange(len(roots)), self.end[self.roots] - self.roots)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including itself, for which `mask` is true."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def characters(self) -> np.ndarray:
        """Return the length of each node's stripped text, excluding descendants."""
        return np.array([len(text.strip()) for text in self.texts])

    def features(self) -> np.ndarray:
        """Build one feature row per node: own and ancestor tags and hints, subtree densities, position and siblings."""
        parent = self.parent
        root = self.roots[self.page]
        group = self.group
        n_chars = self.characters()
        size = self.below(n_chars)
        link_size = self.below(n_chars * self.is_link)
        n_elements = self.below(group != TEXT)
        n_punctuation = self.below(
            [text.count(".") + text.count(",") for text in self.texts]
        )
        link_density = link_size / np.maximum(size, 1)
        text_ratio = size / np.maximum(size[root], 1)

        has_title = self.below(group == TITLE) > 0
        is_content = (group == LANDMARK) | (self.hints == CONTENT_HINT)
        is_header = (group == HEADER) | (self.hints & HEADER_HINT > 0)
        is_boilerplate = np.isin(group, (MARGIN, FORM)) | (
            self.hints & (COMMENT_HINT | MARGIN_HINT) > 0
        )
        in_content = self.above(is_content & ~is_boilerplate)
        # Exempt wrappers of the whole article, which are often named after adjacent boilerplate, e.g. `has-sidebar`.
        in_boilerplate = (
            self.above(is_boilerplate & ~has_title & (text_ratio < 0.97)) > 0
        )
        prose_size = self.below(n_chars * (1 - self.is_link) * ~in_boilerplate)
        prose_ratio = prose_size / np.maximum(prose_size[root], 1)
        is_core = (prose_ratio > 0.6) & (group > PARAGRAPH)
        core_distance = self.below(is_core)[root] - self.above(is_core)

        def sum_over_children(values: np.ndarray) -> np.ndarray:
            return np.bincount(parent, values * (self.depth > 0), len(parent))

        def sum_preceding(values: np.ndarray) -> np.ndarray:
            prefix_sums = np.cumsum(values) - values
            return prefix_sums - prefix_sums[root]

        n_children = sum_over_children(size > 0)
        n_paragraphs = sum_over_children(group == PARAGRAPH)
        element = np.where(group == TEXT, parent, np.arange(len(parent)))
        container = parent[element]
        columns = [
            *(group[element] == group_id for group_id in range(1, len(_TAG_GROUPS))),
            *(self.hints[element] >> bit & 1 for bit in range(len(_HINT_WORDS))),
            *(
                group == TEXT,
                in_content,
                in_boilerplate,
                self.above(is_boilerplate),
                self.above(is_header),
                has_title,
            ),
            *(
                self.above(is_header & (in_content == 0)),
                self.above(group == LANDMARK),
                self.below(is_content)[root],
            ),
            *(
                size,
                size[element],
                text_ratio,
                prose_ratio,
                prose_ratio[container],
                core_distance,
                size / (n_elements + 1),
            ),
            *(
                link_density[element],
                link_density[container],
                n_punctuation[element] / np.maximum(size[element], 1),
            ),
            *(
                self.depth,
                sum_preceding(n_chars) / np.maximum(size[root], 1),
                sum_preceding(group == TITLE),
            ),
            *(
                n_children,
                n_paragraphs,
                n_children[container],
                n_paragraphs[container],
                has_title[container],
            ),
            size[element] * n_children[container] / np.maximum(size[container], 1),
        ]
        return np.stack(columns, axis=1, dtype=np.float32)


class _TreeBuilder(HTMLParser):
    """Parser that appends one page's nodes. Block elements become nodes; inline ones only with attribute hints."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        super().__init__()
        self._nodes = nodes
        self._texts = texts
        self._root = len(nodes)
        nodes.append([self._root, 0, _GROUP_BY_TAG["div"], 0, 0, 0, 0])
        texts.append("")
        # Stack of open elements: (tag, own or nearest ancestor's node, nearest block tag, whether it is skipped).
        self._open = [("", self._root, "", False)]
        self._open_tags = Counter()
        self._block, self._has_text = 0, False

    def build(self, html: str) -> None:
        # Browsers read `<![` as the start of a comment; some versions of the parser reject it.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        while len(self._open) > 1:
            self._pop()
        self._nodes[self._root][-1] = len(self._nodes)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is not needed here."""
        return end

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _GROUP_BY_TAG or tag == "hr":
            while self._open[-1][2] == "p" or self._open[-1][
                2
            ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1][2])
            self._end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head"):
            return
        _, node, block_tag, is_skipped = self._open[-1]
        hints, is_hidden = _read_attributes(attributes if tag != "body" else [])
        is_skipped = is_skipped or is_hidden or tag in _IGNORED_TAGS
        if not is_skipped and (tag in _GROUP_BY_TAG or hints):
            node = self._add(
                _GROUP_BY_TAG.get(tag, _GROUP_BY_TAG["#inline"]), hints, ""
            )
        self._open.append(
            (
                tag,
                node,
                tag if tag in _GROUP_BY_TAG or tag in _IGNORED_TAGS else block_tag,
                is_skipped,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1][3] and (self._has_text or not data.isspace()):
            self._add(TEXT, 0, data)
            self._has_text = True

    def _add(self, group: int, hints: int, text: str) -> int:
        parent = self._open[-1][1]
        node = len(self._nodes)
        is_link = self._open_tags["a"] > 0
        self._nodes.append(
            [
                parent,
                self._nodes[parent][1] + 1,
                group,
                hints,
                is_link,
                self._block,
                node + 1,
            ]
        )
        self._texts.append(text)
        return node

    def _pop(self) -> str:
        tag, node, _, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._nodes[node][-1] = len(self._nodes)
        if tag in _GROUP_BY_TAG:
            self._end_block()
        return tag

    def _end_block(self) -> None:
        if not self._open[-1][3]:
            self._block, self._has_text = self._block + 1, False


def _read_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return the hint bitmask for an element's attributes and whether the element is hidden."""
    hints, is_hidden = 0, False
    for name, value in attributes:
        if value and name in ("class", "id", "role", "itemprop"):
            for word in _ATTRIBUTE_WORD.findall(value):
                hints |= _HINT_BIT_BY_WORD.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or ""):
            is_hidden = True
    return hints, is_hidden
