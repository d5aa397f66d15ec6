"""Compile license templates into word-level automata.

Templates use SPDX License List markup. Text between `<<beginOptional>>` and `<<endOptional>>` is
optional, and `<<var;name="...";original="...";match="...">>` accepts any words that match its
pattern. All other text is mandatory. Matching ignores case, punctuation and whitespace, so patterns
are applied to lowercase words joined by single spaces.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from remitlake.llm.words import split_normalized_words

_TAG_RE = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>(?!>)", re.DOTALL)
_ATTRIBUTE_RE = re.compile(r';\s*(\w+)="(.*?)"(?=\s*(?:;|$))', re.DOTALL)

# Default maximum length of a replaceable region, in words. A tag can override it with `words="<n>"`.
MAX_REPLACEABLE_WORDS = 30


class ReplaceableRegion(NamedTuple):
    pattern: re.Pattern
    original: bytes | None
    most_words: int

    def ends(self, words: Sequence[bytes], start: int) -> Iterator[int]:
        """Yield each exclusive end index at which the region matches when it begins at `start`."""
        for end in range(start, min(len(words), start + self.most_words) + 1):
            candidate = b" ".join(words[start:end])
            if candidate == self.original or self.pattern.fullmatch(candidate.decode()):
                yield end


class TemplateMatch(NamedTuple):
    """A match over words `start` to `end` (exclusive), of which `fixed_words` match literal template text."""

    start: int
    end: int
    fixed_words: int


class TemplateAutomaton:
    """A template compiled to an NFA with a linear chain of states. Each transition consumes a literal word or a
    replaceable region, and each optional region adds an epsilon transition that skips it.
    """

    def __init__(self, markup: str):
        self._steps: list[bytes | ReplaceableRegion] = []
        self._jumps: dict[int, list[int]] = {}
        self.mandatory_words: set[bytes] = set()
        open_regions: list[int] = []
        parts = [*_TAG_RE.split(markup), None, None]
        for literal_text, tag, attributes in zip(
            parts[::3], parts[1::3], parts[2::3], strict=True
        ):
            words = split_normalized_words(literal_text)
            self._steps += words
            if not open_regions:
                self.mandatory_words.update(words)
            if tag == "var":
                self._steps.append(
                    _parse_replaceable_region(dict(_ATTRIBUTE_RE.findall(attributes)))
                )
            elif tag == "beginOptional":
                open_regions.append(len(self._steps))
            elif tag == "endOptional":
                if not open_regions or open_regions[-1] == len(self._steps):
                    raise ValueError(
                        "an optional region ends that is empty or never began"
                    )
                self._jumps.setdefault(open_regions.pop(), []).append(len(self._steps))
        if open_regions or not self.mandatory_words:
            raise ValueError(
                "a template must close its optional regions and have some mandatory wording"
            )
        self._first_steps = self._steps_from(0)

    def find(self, words: Sequence[bytes]) -> Iterator[TemplateMatch]:
        """Yield the longest match at each start position, skipping matches contained in an earlier one."""
        can_start_anywhere = any(
            not isinstance(step, bytes) for step in self._first_steps
        )
        last_end = 0
        for start, word in enumerate(words):
            if can_start_anywhere or word in self._first_steps:
                match = self._run(words, start)
                if match and match.end > last_end:
                    last_end = match.end
                    yield match

    def _run(self, words: Sequence[bytes], start: int) -> TemplateMatch | None:
        """Simulate the NFA from `start`. Transitions only move forward, so each state is visited at most once."""
        active_states: dict[int, dict[int, int]] = defaultdict(dict, {0: {start: 0}})

        def add_state(state: int, position: int, fixed_words: int) -> None:
            active_states[state][position] = max(
                fixed_words, active_states[state].get(position, 0)
            )

        while active_states:
            state = min(active_states)
            positions = active_states.pop(state)
            if state == len(self._steps):
                return TemplateMatch(start, *max(positions.items()))
            step = self._steps[state]
            for position, fixed_words in positions.items():
                for target in self._jumps.get(state, ()):
                    add_state(target, position, fixed_words)
                if not isinstance(step, bytes):
                    for end in step.ends(words, position):
                        add_state(state + 1, end, fixed_words)
                elif position < len(words) and words[position] == step:
                    add_state(state + 1, position + 1, fixed_words + 1)
        return None

    def _steps_from(self, state: int) -> set[bytes | ReplaceableRegion]:
        return {self._steps[state]}.union(
            *(self._steps_from(target) for target in self._jumps.get(state, ()))
        )


def _parse_replaceable_region(attributes: dict[str, str]) -> ReplaceableRegion:
    original = (
        b" ".join(split_normalized_words(attributes["original"]))
        if "original" in attributes
        else None
    )
    pattern = re.compile(attributes.get("match", ".+"), re.IGNORECASE)
    return ReplaceableRegion(
        pattern, original, int(attributes.get("words", MAX_REPLACEABLE_WORDS))
    )
