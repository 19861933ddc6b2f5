"""Wrapper induction: infer a site's template by aligning the DOM trees of its pages.

Each page is aligned with the union of the previous pages using simple tree matching
(Yang, "Identifying syntactic differences between two programs", 1991). Text that nearly all pages
share at a node is template text; nodes whose text varies are the content slots.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from newsloom.llm.html_tree import TEXT, Block, Node

# Text is constant if it appears in at least this fraction of the distinct pages containing its node.
_CONSTANT_SHARE = 0.9

# Minimum page count to treat a block within varying text as template, since articles can share one.
MIN_PAGES_FOR_CONSTANT_BLOCK = 5

# The article search descends into a node with at least this fraction of its parent's varying text.
_DOMINANT_SHARE = 2 / 3

# Notices and page headers are shorter than this many characters.
_ARTICLE_CHARS = 500

_CONTAINER_TAGS = frozenset("center div form section table tbody td tr".split())

# Child lists are aligned in batches of this size, which keeps matching linear for huge tables.
_CHILDREN_PER_BATCH = 64

_Pairs = list[tuple[int, int, "_Pairs"]]


@dataclass(slots=True, eq=False)
class _Slot:
    """A wrapper tree node, with the number of ``pages`` that contain it and a page count per text."""

    tag: str
    name: str
    children: list["_Slot"] = field(default_factory=list)
    pages: int = 0
    texts: Counter = field(default_factory=Counter)
    varying_chars: int = 0


def extract_article_texts(pages: list[Node]) -> list[str]:
    """Induce a wrapper from a bounded set of same-site pages and extract each page's article text.

    Duplicate articles are counted once so that they are not classified as template. A page with
    no others to compare against has no constant text, so extraction relies on its markup alone.
    """
    wrapper = _Slot("body", "")
    slots: dict[Node, _Slot] = {}
    seen = set()
    for page in pages:
        _merge_into_wrapper(wrapper, page, _match(wrapper, page)[1], slots)
        dedup_key = tuple(
            block.text for leaf in _iter_content_leaves(page) for block in leaf.blocks
        )
        if dedup_key not in seen:
            seen.add(dedup_key)
            for leaf in page.leaves():
                slots[leaf].pages += 1
                slots[leaf].texts.update({block.text for block in leaf.blocks})
    page_contents = [_PageContent(page, slots) for page in pages]
    return [content.article() for content in page_contents]


def _match(slot: _Slot, node: Node) -> tuple[int, _Pairs]:
    """Return the weight and child pairs of the best order-preserving matching of two trees."""
    if slot.tag != node.tag or slot.name != node.name:
        return 0, []
    if node.tag == TEXT:
        return 1 + (node.blocks[0].text in slot.texts), []
    weight, pairs = 1, []
    for start in range(
        0, min(len(slot.children), len(node.children)), _CHILDREN_PER_BATCH
    ):
        batch = slice(start, start + _CHILDREN_PER_BATCH)
        batch_weight, batch_pairs = _match_rows(
            slot.children[batch], node.children[batch]
        )
        weight += batch_weight
        pairs += (
            (start + i, start + j, child_pairs) for i, j, child_pairs in batch_pairs
        )
    return weight, pairs


def _match_rows(slots: list[_Slot], nodes: list[Node]) -> tuple[int, _Pairs]:
    matches = [[_match(slot, node) for node in nodes] for slot in slots]
    best = [[0] * (len(nodes) + 1) for _ in range(len(slots) + 1)]
    for i in reversed(range(len(slots))):
        for j in reversed(range(len(nodes))):
            best[i][j] = max(
                best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + matches[i][j][0]
            )
    pairs, i, j = [], 0, 0
    while best[i][j]:
        weight, child_pairs = matches[i][j]
        if weight and best[i][j] == best[i + 1][j + 1] + weight:
            pairs.append((i, j, child_pairs))
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return best[0][0], pairs


def _merge_into_wrapper(
    slot: _Slot, node: Node, pairs: _Pairs, slots: dict[Node, _Slot]
) -> None:
    """Map each node to its slot. An unmatched node gets a new slot after its previous sibling's."""
    slots[node] = slot
    matches = {j: (i, child_pairs) for i, j, child_pairs in pairs}
    merged, next_idx = [], 0
    for j, child in enumerate(node.children):
        i, child_pairs = matches.get(j, (None, []))
        if i is None:
            merged.append(_Slot(child.tag, child.name))
        else:
            merged += slot.children[next_idx : i + 1]
            next_idx = i + 1
        _merge_into_wrapper(merged[-1], child, child_pairs, slots)
    slot.children = merged + slot.children[next_idx:]


def _iter_content_leaves(node: Node) -> Iterator[Node]:
    """Yield text nodes, skipping those marked up as boilerplate, since menus and adverts can vary too."""
    if node.blocks:
        yield node
    for child in node.children:
        if not child.is_furniture or _is_page_container(child):
            yield from _iter_content_leaves(child)


def _is_page_container(node: Node) -> bool:
    """Check whether an element that looks like boilerplate actually wraps the page's content.

    Some sites put the whole page inside a form, or an element with a name like "sidebar-layout".
    """
    blocks = [block for leaf in node.leaves() for block in leaf.blocks]
    has_title = any(block.is_title for block in blocks)
    return (
        has_title
        and node.tag in ("div", "form")
        and _count_content_chars(blocks) > _ARTICLE_CHARS
    )


def _count_content_chars(blocks: Iterable[Block]) -> int:
    """Count the characters in blocks whose link density is at most 50%."""
    return sum(
        len(block.text) for block in blocks if 2 * block.linked_chars <= len(block.text)
    )


class _PageContent:
    """A page aligned with the wrapper, with its varying blocks and their character count per node."""

    def __init__(self, page: Node, slots: dict[Node, _Slot]):
        self._page, self._slots = page, slots
        leaves = list(_iter_content_leaves(page))
        self._blocks = {leaf: self._varying(leaf) for leaf in leaves}
        if not any(map(_count_content_chars, self._blocks.values())):
            self._blocks = {leaf: leaf.blocks for leaf in leaves}
        self._chars: dict[Node, int] = {}
        self._weigh(page)

    def article(self) -> str:
        """Return the varying text of the article's slot, prepending the title if it is outside the slot."""
        region = self._marked_article() or self._dominant_slot()
        article_leaves = {leaf for node in region for leaf in self._prose_leaves(node)}
        titles, blocks = [], []
        for leaf, varying_blocks in self._blocks.items():
            if leaf in article_leaves:
                blocks += varying_blocks
            elif not blocks:
                titles += (block for block in varying_blocks if block.is_title)
        if not any(block.is_title for block in blocks):
            blocks = titles[-1:] + blocks
        return "\n\n".join(block.text for block in blocks)

    def _prose_leaves(self, node: Node) -> Iterator[Node]:
        """Yield the text nodes under a node, skipping elements that contain only links."""
        leaves = [child for child in node.children if child.tag == TEXT]
        if node.tag in ("td", "th", "p", "li") or any(map(self._chars.get, leaves)):
            yield from leaves
        for child in node.children:
            if self._chars[node] and child.tag != TEXT:
                yield from self._prose_leaves(child)

    def _varying(self, leaf: Node) -> list[Block]:
        slot = self._slots[leaf]
        threshold = max(_CONSTANT_SHARE * slot.pages, 2)
        varying_blocks = [
            block for block in leaf.blocks if slot.texts[block.text] < threshold
        ]
        # If much of a text node is constant and the rest varies, the pages are revisions of one article.
        is_revision = (
            _count_content_chars(leaf.blocks) - _count_content_chars(varying_blocks)
            > _ARTICLE_CHARS
        )
        if varying_blocks and (
            is_revision or slot.pages < MIN_PAGES_FOR_CONSTANT_BLOCK
        ):
            return leaf.blocks
        return varying_blocks

    def _weigh(self, node: Node) -> int:
        chars = _count_content_chars(self._blocks.get(node, ())) + sum(
            map(self._weigh, node.children)
        )
        self._chars[node] = chars
        self._slots[node].varying_chars += chars
        return chars

    def _site_weight(self, node: Node) -> int:
        return self._slots[node].varying_chars if self._chars[node] else 0

    def _marked_article(self) -> list[Node]:
        """Find the ``article`` element with the most varying text site-wide, inside ``main`` if present."""
        node = self._page
        while node.tag != "article" and (
            candidates := list(self._outermost_marked(node))
        ):
            best = max(candidates, key=self._site_weight)
            share = self._site_weight(best) / self._site_weight(node)
            if node is not self._page and share < 1 - _DOMINANT_SHARE:
                break
            node = best
        return [] if node is self._page else [node]

    def _outermost_marked(self, node: Node) -> Iterator[Node]:
        for child in filter(self._chars.get, node.children):
            yield from [child] if child.is_article else self._outermost_marked(child)

    def _dominant_slot(self) -> list[Node]:
        """Descend while children with the same tag and name hold most of the site's varying text."""
        region = [self._page]
        while len(region) == 1 and (
            candidates := list(filter(self._chars.get, region[0].children))
        ):
            best = max(candidates, key=self._site_weight)
            if best.tag not in _CONTAINER_TAGS or any(
                child.tag == TEXT for child in candidates
            ):
                break
            matching = [
                n for n in candidates if (n.tag, n.name) == (best.tag, best.name)
            ]
            share = sum(map(self._site_weight, matching)) / sum(
                map(self._site_weight, candidates)
            )
            if share < _DOMINANT_SHARE:
                break
            region = matching
        return region
