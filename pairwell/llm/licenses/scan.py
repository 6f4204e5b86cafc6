"""Scan documents for licence text with a suffix automaton, in one pass without a shuffle."""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pairwell.llm.arrays import run_offsets
from pairwell.llm.licenses.automaton import SuffixAutomaton
from pairwell.llm.licenses.chains import (
    MatchChain,
    chain_matches,
    position_mask,
    select_best_chains,
    unclaimed_matches,
)
from pairwell.llm.licenses.templates import NAMES, NOTICES, Template
from pairwell.llm.tasks import select_id_and_text, map_texts
from pairwell.llm.words import TokenizedTexts, make_byte_table

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_BYTE_TABLE = make_byte_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", lower=True)

_SPAN_TYPE = pa.struct(
    {
        "label": "string",
        "start": "int64",
        "end": "int64",
        "coverage": "double",
        "template": "int32",
    }
)
_SCHEMA = (
    "doc_id bigint, n_words bigint, spans array<struct<label string, start bigint, end bigint,"
    " coverage double, template int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NAMES + NOTICES,
    min_coverage: float = 0.6,
    min_match: int = 3,
    max_gap: int = 8,
) -> DataFrame:
    """Find licence template matches and return ``(doc_id, n_words, spans)`` for every row.

    Each span has the template's ``label``, ``start`` and ``end`` word offsets (zero-based, end
    exclusive), the fraction of the template covered and the ``template`` index in ``templates``.
    Every full occurrence of a name is a span. For notices, matches of at least ``min_match`` words
    are chained across gaps of up to ``max_gap`` words and must cover at least ``min_coverage`` of
    one passage; the reported coverage is still relative to the whole notice. Where notices overlap,
    the shared words are assigned to the one covering the most words, with ties going to the earlier
    one. Matching ignores ASCII punctuation and ASCII case.

    Null text is treated as empty and has no spans. Texts are never truncated. Ids are passed
    through, so rows with null ids and duplicate rows each produce a result. Other columns are
    ignored, and empty input returns an empty result.
    """
    scanner = _LicenseScanner(templates, min_coverage, min_match, max_gap)
    return map_texts(select_id_and_text(docs), scanner.scan, _SCHEMA)


def _passages(template: Template) -> list[int]:
    """Return a bitmask of word positions for each passage in the template."""
    lengths = TokenizedTexts.of(
        pa.array(template.text.split("\n\n")), _WORD_BYTE_TABLE
    ).lengths.tolist()
    return [
        position_mask(end, size)
        for end, size in zip(accumulate(lengths), lengths)
        if size
    ]


class _LicenseScanner:
    """Search index over the templates. It is serialised with tasks; its size depends only on the templates."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_coverage: float,
        min_match: int,
        max_gap: int,
    ):
        words = TokenizedTexts.of(
            pa.array([template.text for template in templates], pa.string()),
            _WORD_BYTE_TABLE,
        )
        if not templates or min(min_match, *words.lengths) < 2:
            raise ValueError("give templates, and matches, of at least two words")
        self._templates = templates
        self._lengths = words.lengths.tolist()
        self._min_coverage = min_coverage
        self._min_match = min_match
        self._max_gap = max_gap
        self._passages = [_passages(template) for template in templates]
        self._vocabulary = words.vocabulary
        sequences = np.split(words.ids.astype(np.int64), np.cumsum(words.lengths)[:-1])
        self._automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])
        self._known_pairs = np.unique(
            np.concatenate([self._pairs(sequence) for sequence in sequences])
        )

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts.of(batch["text"], _WORD_BYTE_TABLE)
        symbol_lookup = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        symbols = symbol_lookup.to_numpy().astype(np.int64)[words.ids]
        is_known_bigram = np.isin(self._pairs(symbols), self._known_pairs)
        offsets = run_offsets(words.lengths).tolist()
        spans = [
            self._spans(
                symbols[start:end], is_known_bigram[start : max(end - 1, start)]
            )
            for start, end in pairwise(offsets)
        ]
        columns = [
            batch["doc_id"],
            words.lengths,
            pa.array(spans, pa.list_(_SPAN_TYPE)),
        ]
        return pa.record_batch(columns, ["doc_id", "n_words", "spans"])

    def _pairs(self, symbols: np.ndarray) -> np.ndarray:
        return symbols[:-1] * (len(self._vocabulary) + 1) + symbols[1:]

    def _spans(self, symbols: np.ndarray, is_known_bigram: np.ndarray) -> list[tuple]:
        name_matches, notice_matches = [], []
        for end, state, length, is_maximal in self._statistics(
            symbols, is_known_bigram
        ):
            for template in self._automaton.whole[state]:
                size = self._lengths[template]
                if self._templates[template].is_name and size <= length:
                    name_matches.append(
                        MatchChain(template, end - size, end, size, size)
                    )
            if is_maximal and length >= self._min_match:
                notice_matches += [
                    MatchChain(template, end - length, end, template_end, length)
                    for template, template_end in self._automaton.ends[state]
                    if not self._templates[template].is_name
                ]
        chains = [*name_matches, *self._notices(notice_matches, len(symbols))]
        return [
            self._span(chain) for chain in sorted(chains, key=lambda c: (c.start, c))
        ]

    def _notices(self, matches: list[MatchChain], n_words: int) -> Iterator[MatchChain]:
        """Yield notice chains, re-chaining unclaimed segments since a match can extend into the next notice."""
        claimed = bytearray(n_words)
        while matches:
            candidates = filter(
                self._quotes_a_passage, chain_matches(matches, self._max_gap)
            )
            selected = list(select_best_chains(candidates, claimed))
            if not selected:
                return
            yield from selected
            matches = list(unclaimed_matches(matches, claimed, self._min_match))

    def _quotes_a_passage(self, chain: MatchChain) -> bool:
        return any(
            (chain.places & passage_mask).bit_count() / passage_mask.bit_count()
            >= self._min_coverage
            for passage_mask in self._passages[chain.template]
        )

    def _statistics(
        self, symbols: np.ndarray, is_known_bigram: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(end, state, length, is_maximal)`` wherever a multi-word match is possible.

        Such a match requires a bigram that also occurs in a template (``is_known_bigram``), so the
        text between runs of known bigrams is skipped.
        """
        boundaries = np.flatnonzero(
            np.diff(is_known_bigram, prepend=False, append=False)
        ).tolist()
        for first, last in zip(boundaries[::2], boundaries[1::2]):
            stats = self._automaton.matching_statistics(
                [*symbols[first : last + 1].tolist(), -1]
            )
            for end, ((state, length), (_, next_length)) in enumerate(
                pairwise(stats), first + 1
            ):
                yield end, state, length, next_length <= length

    def _coverage(self, chain: MatchChain) -> float:
        return chain.covered / self._lengths[chain.template]

    def _span(self, chain: MatchChain) -> tuple:
        label = self._templates[chain.template].label
        return label, chain.start, chain.end, self._coverage(chain), chain.template
