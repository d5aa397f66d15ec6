"""Match a single page against its host's equivalence classes.

The tokens of a class appear in a fixed order, and the gaps between them are the template's slots. A slot
is identified by the role of the preceding token, and contains data or complete occurrences of other classes.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from remitlake.llm.html_tokens import (
    ARTICLE,
    END,
    FURNITURE,
    HEADLINE,
    MAIN,
    SECTION,
    TEXT,
    WRAPPER,
)

ROOT_CLASS = 0
INVALID_ORDER = -1

# A slot whose link density across the host exceeds this threshold is treated as a menu.
_MENU_LINK_DENSITY = 0.7


class SlotProfile(NamedTuple):
    """A slot's mean character counts outside and inside links, over the host's pages that fill the slot."""

    prose: float
    linked: float


def hash_class_orders(
    roles: Sequence[int],
    class_by_role: Mapping[int, int],
    rank_by_class: Mapping[int, int],
) -> dict[int, int]:
    """Map each class on a page to a hash of its token order, or to `INVALID_ORDER` if it is invalid on that page.

    A class is invalid if its occurrences do not all have the same order, or if an occurrence spans
    slots of a higher-ranked class, as an optional notice above and below the article would.
    """
    positions_by_class: dict[int, list[int]] = defaultdict(list)
    for pos, role in enumerate(roles):
        if role in class_by_role:
            positions_by_class[class_by_role[role]].append(pos)
    order_hashes, slot_by_pos = {}, [-1] * len(roles)
    for class_id in sorted(
        positions_by_class, key=lambda class_id: (-rank_by_class[class_id], class_id)
    ):
        positions = positions_by_class[class_id]
        sequence = [roles[pos] for pos in positions]
        order = tuple(dict.fromkeys(sequence))
        occurrences = [
            positions[i : i + len(order)] for i in range(0, len(positions), len(order))
        ]
        is_nested = all(
            slot_by_pos[occurrence[0]] == slot_by_pos[occurrence[-1]]
            for occurrence in occurrences
        )
        if not is_nested or tuple(sequence) != order * len(occurrences):
            order_hashes[class_id] = INVALID_ORDER
            continue
        order_hashes[class_id] = abs(hash(order))
        for occurrence in occurrences:
            parent_slot = slot_by_pos[occurrence[0]]
            for start, end in pairwise(occurrence):
                slot_by_pos[start:end] = [
                    start if slot == parent_slot else slot
                    for slot in slot_by_pos[start:end]
                ]
    return order_hashes


def assign_text_slots(
    roles: Sequence[int], kinds: Sequence[int], class_by_role: Mapping[int, int]
) -> dict[int, int]:
    """Map the position of each non-template text token to its slot."""
    class_sizes = Counter(
        class_by_role[role] for role in set(roles) if role in class_by_role
    )
    slots, stack = {}, [[None, 0, ROOT_CLASS]]
    for pos, role in enumerate(roles):
        class_id = class_by_role.get(role)
        if class_id is None:
            if kinds[pos] == TEXT:
                slots[pos] = stack[-1][2]
            continue
        if stack[-1][0] != class_id:
            stack.append([class_id, class_sizes[class_id], role])
        stack[-1][1:] = stack[-1][1] - 1, role
        if not stack[-1][1]:
            stack.pop()
    return slots


class _ElementTree:
    """A page's element hierarchy. Elements are identified by the position of their start tag; -1 is the root."""

    def __init__(self, kinds: Sequence[int]):
        self.kinds = kinds
        self.parent = []
        self.end = {-1: len(kinds)}
        current = -1
        for pos, kind in enumerate(kinds):
            self.parent.append(current)
            if kind == END:
                self.end[current], current = pos, self.parent[current]
            elif kind != TEXT:
                current = pos

    def holds(self, element: int, pos: int) -> bool:
        return element <= pos < self.end[element]

    def elements(self, *kinds: int) -> set[int]:
        return {pos for pos, kind in enumerate(self.kinds) if kind in kinds}

    def nearest(self, elements: set[int]) -> list[int]:
        """Return each position's nearest ancestor in `elements`, or -1 if it has none."""
        ancestors: list[int] = []
        for parent in self.parent:
            ancestors.append(
                parent if parent < 0 or parent in elements else ancestors[parent]
            )
        return ancestors

    def inside(self, kind: int, positions: Sequence[int]) -> list[int]:
        ancestors = self.nearest(self.elements(kind))
        return [pos for pos in positions if ancestors[pos] >= 0]


def find_main_text_positions(
    kinds: Sequence[int],
    prose: Sequence[int],
    slots: Mapping[int, int],
    profiles: Mapping[int, SlotProfile],
) -> list[int]:
    """Return the article's text positions: the slots in the highest-weighted container, plus the headline.

    Slots are weighted by their mean text length across the host, so a short article still outranks a long advert.
    Menus and elements marked up as boilerplate are excluded.
    """
    tree = _ElementTree(kinds)
    text_positions = _filter_boilerplate(tree, prose)
    menu_slots = {
        slot
        for slot, (text, links) in profiles.items()
        if links > _MENU_LINK_DENSITY * (text + links)
    }
    data_positions = [
        pos for pos in text_positions if pos in slots and slots[pos] not in menu_slots
    ]
    candidates = tree.inside(ARTICLE, data_positions)
    if not candidates and tree.inside(
        HEADLINE, article_positions := tree.inside(ARTICLE, text_positions)
    ):
        # An article that appears on all of a host's pages gets classified as part of the template.
        return article_positions
    if not (
        candidates := candidates or tree.inside(MAIN, data_positions) or data_positions
    ):
        return []

    slot_lengths = Counter()
    for pos in candidates:
        slot_lengths[slots[pos]] += prose[pos]
    scale = {
        slot: profiles[slot].prose / size
        for slot, size in slot_lengths.items()
        if size and slot in profiles
    }
    headline = (
        tree.inside(HEADLINE, candidates) or tree.inside(HEADLINE, data_positions)
    )[:1]
    container = _find_content_container(
        tree,
        {pos: prose[pos] * scale.get(slots[pos], 1) for pos in candidates},
        headline,
    )
    return [
        pos for pos in data_positions if tree.holds(container, pos) or pos in headline
    ]


def _filter_boilerplate(tree: _ElementTree, prose: Sequence[int]) -> list[int]:
    """Return the positions of text tokens outside boilerplate elements.

    An element containing a headline and most of the prose is a layout wrapper, even if marked up as boilerplate.
    """
    headlines = tree.elements(HEADLINE)
    prefix_sums = list(accumulate(prose, initial=0))

    def is_layout_wrapper(element: int) -> bool:
        has_most_prose = (
            2 * (prefix_sums[tree.end[element]] - prefix_sums[element])
            > prefix_sums[-1]
        )
        return has_most_prose and any(
            tree.holds(element, headline) for headline in headlines
        )

    ancestors = tree.nearest(
        {
            element
            for element in tree.elements(FURNITURE)
            if not is_layout_wrapper(element)
        }
    )
    return [
        pos
        for pos, kind in enumerate(tree.kinds)
        if kind == TEXT and ancestors[pos] < 0
    ]


def _find_content_container(
    tree: _ElementTree, weights: Mapping[int, float], headline: Sequence[int]
) -> int:
    """Return the wrapper with the highest total text weight, expanded to its enclosing article."""
    wrappers = tree.nearest(tree.elements(WRAPPER, SECTION, MAIN, ARTICLE))
    totals = Counter()
    for pos, weight in weights.items():
        totals[wrappers[pos]] += weight
        if wrappers[pos] == tree.parent[pos] >= 0:
            # A wrapper that directly contains text may be acting as a paragraph of its parent wrapper.
            totals[wrappers[wrappers[pos]]] += weight / 2
    container = max(totals, key=totals.get)
    if (
        container >= 0
        and (article := tree.nearest(tree.elements(ARTICLE))[container]) >= 0
    ):
        return article
    for pos in headline:
        if wrappers[pos] >= 0 and tree.holds(wrappers[pos], container):
            return wrappers[pos]
    while container >= 0 and tree.kinds[container] == SECTION:
        container = wrappers[container]
    return container
