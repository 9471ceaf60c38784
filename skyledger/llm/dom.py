"""Parse real-world HTML into text blocks and a simplified DOM tree, and align pairs of those trees."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe|xmp)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>|\Z)
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | !--(?:-?>|.*?(?:-->|\Z))
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Inline elements do not start a new text block. Void elements have no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to the <p> that any block element closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})
# Tags, and keywords in a class, id or role, that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related share sidebar "
    "sponsor sponsored subscribe".split()
)
# Class names that start with these words describe the state or subject of an element, not its purpose.
_MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())
# Elements nested deeper than this are flattened into their ancestor, as in browsers. Their text is kept.
_MAX_DEPTH = 100

TEXT, LINKS = "#text", "#links"
OUTSIDE, IN_MAIN, IN_ARTICLE = range(3)

# A label and its deduplicated child subtrees, so a list or article has the same tree regardless of its length.
DomTree = tuple[str, tuple]
Path = tuple[int, ...]


class TextBlock(NamedTuple):
    """A run of text with its leaf ``path`` in the tree, enclosing ``landmark`` and boilerplate flag (``furniture``)."""

    text: str
    path: Path
    landmark: int
    furniture: bool


class _OpenElement(NamedTuple):
    tag: str
    children: list
    landmark: int
    furniture: bool
    link: bool


def parse_html(page_html: str) -> tuple[DomTree, list[TextBlock]]:
    """Parse a page into its tree and ordered text blocks, decoding character references and collapsing whitespace."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(page_html):
        builder.add_text(page_html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes.lower())
    builder.add_text(page_html[position:])
    builder.end_block()
    tree, blocks = _collapse_children("", builder.stack[0].children)
    return tree, [
        TextBlock(text, path, *metadata) for path, (text, *metadata) in blocks
    ]


def align_trees(wrapper: DomTree, page: DomTree) -> dict[Path, Path]:
    """Map page node paths to their matching wrapper node paths using simple tree matching (Yang, 1991).

    The result is the maximum matching of equal labels that preserves parent-child relationships and sibling order.
    """
    if wrapper[0] != page[0]:
        return {}
    if wrapper == page:
        return {path: path for path in _iter_paths(page)}
    child_alignments = [
        [align_trees(wrapper_child, page_child) for page_child in page[1]]
        for wrapper_child in wrapper[1]
    ]
    scores = [[0] * (len(page[1]) + 1) for _ in range(len(wrapper[1]) + 1)]
    for i, row in enumerate(child_alignments):
        for j, child_alignment in enumerate(row):
            scores[i + 1][j + 1] = max(
                scores[i][j + 1], scores[i + 1][j], scores[i][j] + len(child_alignment)
            )

    alignment, i, j = {(): ()}, len(wrapper[1]), len(page[1])
    while i and j:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            alignment.update(
                ((j, *page_path), (i, *wrapper_path))
                for page_path, wrapper_path in child_alignments[i][j].items()
            )
    return alignment


def iter_leaves(tree: DomTree, path: Path = ()) -> Iterator[tuple[Path, str]]:
    """Yield the path and label of each leaf (text node), in order."""
    for index, child in enumerate(tree[1]):
        if child[1]:
            yield from iter_leaves(child, (*path, index))
        else:
            yield (*path, index), child[0]


class _TreeBuilder:
    """Builds the tree of block elements. End tags also close any open descendants; unmatched ones close nothing."""

    def __init__(self) -> None:
        self.stack = [_OpenElement("", [], OUTSIDE, False, False)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            self.pieces.append(text := html.unescape(raw_text))
            self.link_chars += len(text.strip()) if self.stack[-1].link else 0

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                parent = self.stack[-1]
                label = LINKS if 2 * self.link_chars > len(text) else TEXT
                parent.children.append(
                    (label, (text, parent.landmark, parent.furniture))
                )
            self.pieces, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pieces.append(" ")
            return
        if tag not in _INLINE_TAGS:
            self.end_block()
            if self.open_tags["p"] and tag not in (
                "button",
                "input",
                "label",
                "select",
                "svg",
            ):
                self.close("p")
            while self.stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self.stack[-1].tag)
        if tag in _VOID_TAGS or attributes.endswith("/") and tag != "a":
            return
        parent = self.stack[-1]
        label, landmark, is_boilerplate = _classify_element(
            tag, attributes, parent.landmark
        )
        if is_boilerplate:
            self.end_block()
        children = parent.children
        if tag not in _INLINE_TAGS and len(self.stack) < _MAX_DEPTH:
            parent.children.append((label, children := []))
        # Some sites wrap whole pages in a form or layout class, so a main landmark never inherits the boilerplate flag.
        is_boilerplate = is_boilerplate or parent.furniture and landmark != IN_MAIN
        self.stack.append(
            _OpenElement(
                tag,
                children,
                max(landmark, parent.landmark),
                is_boilerplate,
                parent.link or tag == "a",
            )
        )
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        while self.open_tags[tag]:
            top = self.stack[-1]
            if tag in _INLINE_TAGS and top.tag not in _INLINE_TAGS:
                return
            if top.furniture != self.stack[-2].furniture:
                self.end_block()
            self.open_tags[self.stack.pop().tag] -= 1
            if top.tag == tag:
                return


def _classify_element(
    tag: str, attributes: str, parent_landmark: int
) -> tuple[str, int, bool]:
    """Return an element's label for tree matching, its landmark type, and whether it is marked as boilerplate."""
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or tag == "header" and parent_landmark == OUTSIDE
    )
    landmark = IN_ARTICLE if tag == "article" else IN_MAIN if tag == "main" else OUTSIDE
    if not attributes or tag in ("html", "body"):
        return tag, landmark, is_boilerplate
    attr_values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    ).split()
    names = [
        words
        for name in names
        if (words := re.findall("[a-z]+", name)) and words[0] not in _MODIFIER_KEYWORDS
    ]
    landmark = landmark or IN_MAIN * (attr_values.get("role") == "main")
    if landmark != IN_MAIN and not re.fullmatch("h[1-6]", tag):
        is_boilerplate |= any(
            not _BOILERPLATE_KEYWORDS.isdisjoint(words) for words in names
        )
        is_boilerplate |= parent_landmark == OUTSIDE and any(
            words in (["header"], ["site", "header"]) for words in names
        )
    is_boilerplate |= "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    return ".".join([tag, *(names[0] if names else ())]), landmark, is_boilerplate


def _collapse_children(
    label: str, children: list
) -> tuple[DomTree, list[tuple[Path, tuple]]]:
    subtree_indices: dict[DomTree, int] = {}
    blocks = []
    for child_label, content in children:
        if child_label in (TEXT, LINKS):
            subtree, child_blocks = (child_label, ()), [((), content)]
        else:
            subtree, child_blocks = _collapse_children(child_label, content)
        if child_blocks:
            index = subtree_indices.setdefault(subtree, len(subtree_indices))
            blocks += [((index, *path), block) for path, block in child_blocks]
    return (label, tuple(subtree_indices)), blocks


def _iter_paths(tree: DomTree) -> Iterator[Path]:
    yield ()
    for index, child in enumerate(tree[1]):
        yield from ((index, *path) for path in _iter_paths(child))
