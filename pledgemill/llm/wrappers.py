"""Wrapper induction: infer the template shared by a site's pages and extract their articles.

The pages' DOM trees are aligned by simple tree matching (Yang, 1991) into a single tree of slots.
Text that repeats in a slot is the site's template. The article is located around the slot whose
text varies most. Ads and comments also vary, so markup hints are taken into account as well.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

from pledgemill.llm.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    TextBlock,
    Element,
    ElementLabel,
    parse_html,
)

# Tags that never contain an article, and class, id and role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(["nav", "menu", "aside", "footer"])
BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar search
    masthead banner footer foot contentinfo copyright legal disclaimer
    sidebar side aside complementary widget related recommended popular trending tags share social
    notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login
    ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo
    comment comments reply replies respond discussion byline meta
    """.split())

# Score multipliers. Text is penalised for each enclosing element marked as boilerplate and for
# appearing under a fixed title. It is boosted inside an element marked as the article and under a
# headline.
BOILERPLATE_DISCOUNT = 0.01
FIXED_TITLE_DISCOUNT = 0.25
ARTICLE_BONUS = 10
HEADLINE_BONUS = 4
# Fraction of a slot's text that must repeat to count as template, or be links to count as a menu.
DOMINANCE_THRESHOLD = 0.8
# Minimum number of distinct pages needed to classify a slot, or an article paragraph, as template.
MIN_PAGES_FOR_SLOT = 3
MIN_PAGES_FOR_PARAGRAPH = 6
# Above this count, siblings with the same match key are treated as list entries and share a slot.
MAX_SIMILAR_LAYOUT_SIBLINGS = 8

_CONTAINER_TAGS = ("div", "section", "article")


class Slot:
    """A node in the template tree, holding each page's text at that position."""

    def __init__(self, label: ElementLabel, parent: "Slot | None" = None):
        self.label, self.parent = label, parent
        self.children: list[Slot] = []
        self.blocks: dict[int, list[TextBlock]] = {}
        self.n_elements = 0

    def subtree(self) -> Iterator["Slot"]:
        """Yield this slot and all its descendants."""
        yield self
        for child in self.children:
            yield from child.subtree()

    @cached_property
    def in_article(self) -> bool:
        """Whether this slot or an ancestor is marked up as the article or main content."""
        has_article_markup = (
            self.label.tag in ("article", "main") or "main" in self.label.kind
        )
        return (
            has_article_markup
            and not self.is_entry
            or self.parent is not None
            and self.parent.in_article
        )

    @cached_property
    def is_entry(self) -> bool:
        """Whether this slot is a repeated item, such as a teaser or comment."""
        siblings = self.parent.children if self.parent else []
        return self.n_elements > len(self.blocks) or any(
            _are_similar_siblings(self, s) for s in siblings
        )

    @cached_property
    def has_headline(self) -> bool:
        """Whether an `h1` is a child of this slot or immediately precedes it."""
        follows_headline = (
            self.parent is not None and self in self.parent._after_headlines
        )
        return follows_headline or any(
            child.label.tag == "h1" for child in self.children
        )

    @cached_property
    def has_fixed_title(self) -> bool:
        """Whether this slot starts with the same subheading on all pages, as a comment box does."""
        if not self.children or self.children[0].label.tag not in HEADING_TAGS - {"h1"}:
            return False
        titles = [page[0].text for page in self.children[0].blocks.values() if page]
        return len(titles) >= MIN_PAGES_FOR_SLOT and len(set(titles)) == 1

    @cached_property
    def _after_headlines(self) -> set["Slot"]:
        return {
            slot
            for previous, slot in pairwise(self.children)
            if previous.label.tag == "h1"
        }

    @cached_property
    def is_furniture(self) -> bool:
        """Whether the markup identifies this slot as boilerplate, such as a menu, ad or form."""
        tag, kind, name = self.label
        # A heading's id is derived from its text, so it does not indicate the element's purpose.
        words = kind if tag in HEADING_TAGS else kind | name
        if tag in ("article", "main"):
            words &= {"comment", "reply"}
        is_header = (
            tag == "header"
            or bool(words & {"header", "head"})
            and tag not in HEADING_TAGS
        )
        belongs_to_article = self.in_article or bool(
            words & {"article", "entry", "post", "story"}
        )
        has_boilerplate_markup = (
            tag in BOILERPLATE_TAGS or tag == "form" or bool(words & BOILERPLATE_WORDS)
        )
        return has_boilerplate_markup or is_header and not belongs_to_article

    @cached_property
    def credit(self) -> float:
        """The text weight after boilerplate discounts for this slot and its ancestors."""
        if self.label.tag in BOILERPLATE_TAGS:
            return 0.0
        parent_weight = self.parent.credit if self.parent else 1.0
        return (
            parent_weight * BOILERPLATE_DISCOUNT if self.is_furniture else parent_weight
        )

    @cached_property
    def is_menu(self) -> bool:
        """Whether this subtree's text, across all pages, is mostly link text."""
        blocks = [
            b for slot in self.subtree() for page in slot.blocks.values() for b in page
        ]
        link_chars = sum(block.link_chars for block in blocks)
        return link_chars > DOMINANCE_THRESHOLD * (
            link_chars + sum(block.plain_chars for block in blocks)
        )

    @cached_property
    def prose(self) -> list["Slot"]:
        """This slot and the paragraphs, headings and lists nested directly in it."""
        prose_children = [
            c for c in self.children if c.label.tag in PROSE_TAGS and not c.is_furniture
        ]
        return [self, *[slot for child in prose_children for slot in child.prose]]

    @cached_property
    def variety(self) -> float:
        """The article score: the amount of non-link prose, down-weighted as it repeats."""
        if self.is_furniture or self.label.tag in PROSE_TAGS:
            return 0.0
        pages = (page for slot in self.prose for page in slot.blocks.values())
        page_counts = Counter(
            key for page in pages for key in {(b.text, b.plain_chars) for b in page}
        )
        weighted_chars = math.fsum(
            length / n_pages for (_, length), n_pages in page_counts.items()
        )
        entry_weight = len(self.blocks) / self.n_elements
        bonus = ARTICLE_BONUS**self.in_article * HEADLINE_BONUS**self.has_headline
        return (
            weighted_chars
            * entry_weight
            * self.credit
            * bonus
            * FIXED_TITLE_DISCOUNT**self.has_fixed_title
        )


def extract_articles(pages: Sequence[str]) -> list[str]:
    """Extract the main text of each page from a single site, joining its blocks with newlines."""
    template = Slot(ElementLabel("body"))
    pages_by_core: dict[Slot, list[int]] = defaultdict(list)
    slots_by_page = [
        list(_merge_into_template(template, _SiblingGroup([parse_html(html)]), i))
        for i, html in enumerate(pages)
    ]
    for page, slots in enumerate(slots_by_page):
        pages_by_core[max(slots, key=lambda slot: slot.variety)].append(page)

    articles = [""] * len(pages)
    for core, core_pages in pages_by_core.items():
        if core.variety > 0:
            wrapper = _Wrapper(template, core, core_pages)
            for page in core_pages:
                articles[page] = wrapper.read(page)
    return articles


class _SiblingGroup:
    """Sibling elements that map to one slot, such as a single container or all its paragraphs."""

    def __init__(self, elements: list[Element]):
        self.label = elements[0].label
        self.n_elements = len(elements)
        self.blocks = [block for element in elements for block in element.blocks]
        children = [child for element in elements for child in element.children]
        key_counts = Counter(_get_match_key(child.label) for child in children)
        groups: dict[object, list[Element]] = defaultdict(list)
        for index, child in enumerate(children):
            match_key = _get_match_key(child.label)
            is_repeated = (
                child.label.tag in PROSE_TAGS
                or key_counts[match_key] > MAX_SIMILAR_LAYOUT_SIBLINGS
            )
            groups[match_key if is_repeated or len(elements) > 1 else index].append(
                child
            )
        self.children = [_SiblingGroup(group) for group in groups.values()]


def _get_match_key(label: ElementLabel) -> tuple:
    """Return the key used to match elements. Most ids are ignored, as they often vary by page."""
    id_keywords = (
        label.name & BOILERPLATE_WORDS if label.tag not in HEADING_TAGS else None
    )
    return label.tag, label.kind, id_keywords


def _match_trees(slot: Slot, group: _SiblingGroup) -> tuple[int, dict]:
    """Find the maximum matching that preserves ancestry and sibling order (simple tree matching).

    Returns the match score and a mapping from each matched child of `group` to its counterpart's
    index in `slot` and their subtree alignment. Only children with the same match key are compared.
    """
    if not (slot.children and group.children):
        return 1, {}
    indices_by_key = defaultdict(list)
    for index, child in enumerate(slot.children):
        indices_by_key[_get_match_key(child.label)].append(index)
    # DP state for the slot's first i children: the best score, and its matches as a linked list.
    scores = [0] * (len(slot.children) + 1)
    chains = [None] * (len(slot.children) + 1)
    for child in group.children:
        for index in reversed(indices_by_key.get(_get_match_key(child.label), ())):
            candidate = slot.children[index]
            score, child_alignment = _match_trees(candidate, child)
            score += scores[index] + (candidate.label == child.label)
            chain = chains[index], child, (index, child_alignment)
            improved = range(index + 1, bisect_left(scores, score, index + 1))
            scores[improved.start : improved.stop] = [score] * len(improved)
            chains[improved.start : improved.stop] = [chain] * len(improved)
    alignment, chain = {}, chains[-1]
    while chain:
        chain, child, alignment[child] = chain
    return scores[-1] + 1, alignment


def _merge_into_template(
    slot: Slot, group: _SiblingGroup, page: int, alignment: dict | None = None
) -> Iterator[Slot]:
    """Merge a page into the template, adding any missing slots, and yield the slots it fills."""
    if alignment is None:
        alignment = _match_trees(slot, group)[1]
    slot.blocks[page] = group.blocks
    slot.n_elements += group.n_elements
    yield slot
    existing = slot.children
    merged = []
    next_index = 0
    for child in group.children:
        index, child_alignment = alignment.get(child, (None, {}))
        if index is None:
            merged.append(Slot(child.label, slot))
        else:
            merged += existing[next_index : index + 1]
            next_index = index + 1
        yield from _merge_into_template(merged[-1], child, page, child_alignment)
    slot.children = merged + existing[next_index:]


class _Wrapper:
    """Article extractor for pages that share the same core (highest-scoring) slot."""

    def __init__(self, template: Slot, core: Slot, pages: list[int]):
        # Deduplicate pages by article text, so that copies are not mistaken for template text.
        self._pages = list(
            {_get_slot_texts(core.prose, page): page for page in pages}.values()
        )
        self._core, self._spine = core, {core}
        root = core
        while _continues_outside(root, core):
            root = root.parent
            self._spine.add(root)
        content_slots = list(self._content(root))
        if not any(slot.label.tag == "h1" for slot in content_slots):
            content_slots += self._headlines(template) or self._heading_before(root)
        self._recurring = {
            slot: self._standing_paragraphs(slot, core) for slot in content_slots
        }

    def read(self, page: int) -> str:
        """Return the article text of one page."""
        blocks = [
            block
            for slot, template_texts in self._recurring.items()
            for block in slot.blocks.get(page, ())
            if block.text not in template_texts
        ]
        return "\n".join(block.text for block in sorted(blocks))

    def _content(self, slot: Slot) -> Iterator[Slot]:
        if slot not in self._spine and self._is_intruder(slot):
            return
        if (
            slot in self._spine
            or _is_content_element(slot.label)
            or not self._is_constant(slot)
        ):
            yield slot
        for child in slot.children:
            yield from self._content(child)

    def _is_intruder(self, slot: Slot) -> bool:
        """Return whether a slot in the article region is boilerplate, a menu or unrelated content.

        An unrelated container has a fixed title, or is a list of entries with their own paragraphs.
        """
        tag = slot.label.tag
        if slot.is_furniture or tag in (*_CONTAINER_TAGS, "ul", "ol") and slot.is_menu:
            return True
        if tag not in _CONTAINER_TAGS or any(
            _are_similar_siblings(slot, other) for other in self._spine
        ):
            return False
        titles = [
            child for child in slot.children[:1] if child.label.tag in HEADING_TAGS
        ]
        body_slots = [
            child for child in slot.children if child.label.tag not in HEADING_TAGS
        ]
        entry_flags = [
            c.label.tag in _CONTAINER_TAGS and c.children and c.is_entry
            for c in body_slots
        ]
        is_list = bool(body_slots) and all(entry_flags)
        return tag == "article" or is_list or any(map(self._is_constant, titles))

    def _headlines(self, template: Slot) -> list[Slot]:
        titles = (slot for slot in template.subtree() if slot.label.tag == "h1")
        min_weight = min(slot.credit for slot in self._spine)
        return [
            slot
            for slot in titles
            if slot.credit >= min_weight and not self._is_constant(slot)
        ]

    def _heading_before(self, root: Slot) -> list[Slot]:
        """Find the nearest varying heading before `root`, unwrapping single-child containers."""
        siblings = root.parent.children if root.parent else [root]
        for slot in reversed(siblings[: siblings.index(root)]):
            while len(slot.children) == 1:
                [slot] = slot.children
            is_title = slot.label.tag in HEADING_TAGS and slot.credit >= root.credit
            if is_title and not slot.is_menu and not self._is_constant(slot):
                return [slot]
        return []

    def _is_constant(self, slot: Slot) -> bool:
        """Return whether enough pages fill a slot and most of its text repeats across pages.

        A sibling similar to the core slot must be filled by at least half the pages, since it may
        otherwise appear only in a few near-duplicates.
        """
        n_filled = sum(bool(slot.blocks.get(page)) for page in self._pages)
        is_similar_to_core = _are_similar_siblings(slot, self._core)
        if n_filled < max(
            MIN_PAGES_FOR_SLOT, len(self._pages) / 2 if is_similar_to_core else 0
        ):
            return False
        weights = [
            (len(text) * n, n > 1) for text, n in self._pages_by_text(slot).items()
        ]
        return sum(
            w for w, is_repeated in weights if is_repeated
        ) >= DOMINANCE_THRESHOLD * sum(w for w, _ in weights)

    def _standing_paragraphs(self, slot: Slot, core: Slot) -> set[str]:
        """Return a slot's texts common to all pages, unless they dominate, as in near-duplicates."""
        if len(self._pages) < MIN_PAGES_FOR_PARAGRAPH or slot.label.tag in TABLE_TAGS:
            return set()
        common_texts = {
            t for t, n in self._pages_by_text(slot).items() if n == len(self._pages)
        }
        article_chars = sum(
            len(t) for page in self._pages for t in _get_slot_texts(core.prose, page)
        )
        dominates_article = (
            2 * sum(map(len, common_texts)) * len(self._pages) > article_chars
        )
        return (
            set()
            if dominates_article or slot.label.tag in HEADING_TAGS
            else common_texts
        )

    def _pages_by_text(self, slot: Slot) -> Counter:
        return Counter(
            text for page in self._pages for text in set(_get_slot_texts([slot], page))
        )


def _continues_outside(region: Slot, core: Slot) -> bool:
    """Return whether the article extends beyond `region` into an enclosing article or a sibling."""
    parent = region.parent
    if parent is None or region.label.tag in ("article", "main"):
        return False
    ancestor = parent
    while ancestor and ancestor.label.tag != "article":
        ancestor = ancestor.parent
    if ancestor or region.label.tag in PROSE_TAGS or parent.label.tag in PROSE_TAGS:
        return True
    has_prose = parent.parent and any(
        child.label == ElementLabel("p") for child in parent.children
    )
    has_similar_sibling = any(
        _are_similar_siblings(region, other) for other in parent.children
    )
    return region is core and bool(has_prose or has_similar_sibling)


def _are_similar_siblings(slot: Slot, other: Slot) -> bool:
    """Return whether two slots are siblings of the same kind. Plain containers must be leaves."""
    if slot is other or slot.parent is not other.parent or slot.label.tag in TABLE_TAGS:
        return False
    if slot.label.kind or slot.label.tag in ("section", "article"):
        return _get_match_key(slot.label) == _get_match_key(other.label)
    return slot.label == other.label and not slot.children and not other.children


def _is_content_element(label: ElementLabel) -> bool:
    return (
        label.tag == "h1"
        or label.tag in TABLE_TAGS
        or label.tag in PROSE_TAGS
        and not label.kind
    )


def _get_slot_texts(slots: Sequence[Slot], page: int) -> tuple[str, ...]:
    return tuple(block.text for slot in slots for block in slot.blocks.get(page, ()))
