"""Chain exact matches into spans that cover a template."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple


class MatchChain(NamedTuple):
    """One or more matches that occur in the same order in the text and the template.

    ``start`` and ``end`` (exclusive) are word offsets in the text, ``template_end`` is the end
    offset in the template, and ``covered`` is the number of template words matched.
    ``chain_matches`` records the positions of those words in the ``places`` bitmask.
    """

    template: int
    start: int
    end: int
    template_end: int
    covered: int
    places: int = 0


def position_mask(end: int, count: int) -> int:
    """Return a bitmask of the last ``count`` word positions before ``end``."""
    return (1 << end) - (1 << (end - count))


def chain_matches(matches: Iterable[MatchChain], max_gap: int) -> Iterator[MatchChain]:
    """Yield the highest-coverage chain ending at each match.

    At most ``max_gap`` words may be skipped between two matches, in both the text and the template.
    """
    active_chains: dict[int, list[MatchChain]] = defaultdict(list)
    for match in sorted(matches, key=lambda m: (m.start, m.end)):
        candidates = [
            chain
            for chain in active_chains[match.template]
            if match.start - chain.end <= max_gap
        ]
        best = match._replace(places=position_mask(match.template_end, match.covered))
        for chain in candidates:
            advance = match.template_end - chain.template_end
            added_words = min(match.covered, advance, match.end - chain.end)
            can_extend = added_words > 0 and advance - match.covered <= max_gap
            if can_extend and chain.covered + added_words > best.covered:
                best = match._replace(
                    start=chain.start,
                    covered=chain.covered + added_words,
                    places=chain.places
                    | position_mask(match.template_end, added_words),
                )
        active_chains[match.template] = [*candidates, best]
        yield best


def select_best_chains(
    chains: Iterable[MatchChain], claimed: bytearray
) -> Iterator[MatchChain]:
    """Greedily select non-overlapping chains, starting with those that cover the most words.

    Overlaps are common because related notices share much of their wording. ``claimed`` has one
    byte per word of the text, which is set in place when a selected chain spans that word.
    """
    for chain in sorted(chains, key=lambda c: (-c.covered, c.start, c.template)):
        if not any(claimed[chain.start : chain.end]):
            claimed[chain.start : chain.end] = b"\1" * (chain.end - chain.start)
            yield chain


def unclaimed_matches(
    matches: Iterable[MatchChain], claimed: bytearray, min_match: int
) -> Iterator[MatchChain]:
    """Yield the unclaimed segments of each match that are at least ``min_match`` words long."""
    unclaimed_pattern = re.compile(rb"\x00{%d,}" % min_match)
    for match in matches:
        for segment in unclaimed_pattern.finditer(claimed, match.start, match.end):
            start, end = segment.span()
            template_end = match.template_end - (match.end - end)
            yield MatchChain(match.template, start, end, template_end, end - start)
