"""Test license scanning against a brute-force search and on edited or truncated notices."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pairwell.llm.jobs import license_report
from pairwell.llm.licenses import NAMES, NOTICES, Template, scan_licenses
from pairwell.llm.licenses.automaton import SuffixAutomaton
from tests.comparing import assert_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    write_input_tables,
    random_text,
    read_stored_rows,
    table,
)

_SYMBOLS = st.lists(st.integers(0, 2), min_size=1, max_size=9)


@given(
    st.lists(_SYMBOLS, min_size=1, max_size=4), st.lists(st.integers(0, 3), max_size=20)
)
def test_matching_statistics_match_brute_force(sequences, stream):
    def find_end_positions(pattern):
        return [
            (seq_id, end)
            for seq_id, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if sequence[end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(stream), 1):
        assert length == max(
            size
            for size in range(end + 1)
            if find_end_positions(stream[end - size : end])
        )
        assert not length or sorted(automaton.ends[state]) == find_end_positions(
            stream[end - length : end]
        )
        full_matches = {
            i for i in automaton.whole[state] if len(sequences[i]) <= length
        }
        assert full_matches == {
            i for i, seq in enumerate(sequences) if stream[:end][-len(seq) :] == seq
        }


def expected_license_matches(doc_id, text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = {name.label: name.text.encode().split() for name in NAMES}
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in phrases.items()
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches] or [None]
    labels = sorted({label for _, label in matches})
    return doc_id, len(words), len(matches), starts[0], starts[-1], ",".join(labels)


def test_finds_license_names_at_any_position(spark, tmp_path, small_tables, any_limits):
    edge_case_texts = [
        "MIT_License, cc-by CC cc BY; apache\n\nlicense",
        "gnu general gnu general public license",
        "this one ends in mit",
        "license and the next begins so",
        "émit license, mit licenses, mit\u00a0license",
        random_text(random.Random(1), 100_000) + " apache license",
        *(notice.text for notice in NOTICES),
    ]
    docs = [*enumerate(edge_case_texts), *EDGE_CASE_DOCS]
    docs += read_stored_rows(small_tables, "documents", "doc_id", "text")
    report_df = license_report(
        spark, write_input_tables(tmp_path, documents=table(spark, docs))
    )
    assert_rows(
        report_df.select(report_df.columns[:6]),
        [expected_license_matches(*doc) for doc in docs],
    )
    for base_labels, labels, score in collect_sorted(
        report_df.select("base_labels", "labels", "score")
    ):
        assert (
            set(base_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )


def test_distinguishes_similar_notices(spark):
    notices = [notice for notice in NOTICES if not notice.is_name]
    docs = [
        (i, f"some words first. {notice.text} and more")
        for i, notice in enumerate(notices)
    ]
    for i, _, spans in collect_sorted(scan_licenses(table(spark, docs), notices)):
        assert [
            (span["template"], span["start"], span["coverage"]) for span in spans
        ] == [(i, 3, 1)]


def notice_spans(spark, texts):
    notices = [notice for notice in NOTICES if not notice.is_name]
    scanned_df = scan_licenses(table(spark, list(enumerate(texts))), notices).orderBy(
        "doc_id"
    )
    return [[tuple(span[:4]) for span in row.spans] for row in scanned_df.collect()]


def test_spans_and_coverage_use_full_notice(spark):
    notice = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or"
        ' substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY'
        " OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF"
        " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL"
        " THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,"
        " WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN"
        " CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    )
    words = re.findall("[A-Za-z]+", notice)
    excerpts = [words, words[:49], words[:30], words[words.index("THE") :]]
    actual = notice_spans(
        spark, [" ".join(excerpt) for excerpt in [*excerpts, words[-10:]]]
    )
    assert actual == [
        *(
            [("mit", 0, len(excerpt), len(excerpt) / len(words))]
            for excerpt in excerpts
        ),
        [],
    ]


def test_keeps_partial_match_that_overlaps_next_notice(spark):
    gpl, lgpl = (
        next(notice.text for notice in NOTICES if notice.label == name)
        for name in ("gpl", "lgpl")
    )
    gpl_prefix = gpl.partition("This program is distributed")[0]
    prefix_len, gpl_len, lgpl_len = (
        len(re.findall(r"\w+", text)) for text in (gpl_prefix, gpl, lgpl)
    )
    expected = [
        ("gpl", 0, prefix_len, prefix_len / gpl_len),
        ("lgpl", prefix_len, prefix_len + lgpl_len, 1),
    ]
    assert notice_spans(spark, [f"{gpl_prefix} {lgpl}"]) == [expected]


def test_matches_chain_across_small_edits_only(spark):
    words = [f"w{i}" for i in range(20)]
    texts = {
        "replaced": [*words[:9], "x", "y", *words[11:]],
        "inserted": [*words[:10], *"abc", *words[10:]],
        "stuttering": [*words[:12], *words[8:]],
        "far apart": [*words[:10], *"abcdefghi", *words[10:]],
        "swapped": [*words[10:], *words[:10]],
        "repeated": words[:8] * 3,
    }
    docs = [(i, " ".join(text)) for i, text in enumerate(texts.values())]
    rows = collect_sorted(
        scan_licenses(table(spark, docs), [Template("own", " ".join(words))])
    )
    actual = [
        [(span["start"], span["end"], span["coverage"]) for span in row[2]]
        for row in rows
    ]
    assert actual == [[(0, 20, 0.9)], [(0, 23, 1)], [(0, 24, 1)], [], [], []]


def test_handles_empty_input_and_rejects_single_word_template(spark):
    assert not collect_sorted(scan_licenses(table(spark, [])))
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(table(spark, []), [Template("short", "word")])
