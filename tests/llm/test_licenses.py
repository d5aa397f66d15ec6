import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remitlake.llm import jobs
from remitlake.llm.license_markup import TemplateAutomaton
from remitlake.llm.license_templates import TEMPLATES
from remitlake.llm.licenses import scan_licenses
from remitlake.llm.words import split_normalized_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def spans(markup, text):
    return [
        match[:2]
        for match in TemplateAutomaton(markup).find(split_normalized_words(text))
    ]


@settings(deadline=None, database=None)
@given(st.text("abcx", max_size=12))
def test_automaton_matches_equivalent_regex(letters):
    markup = """<<beginOptional>>a <<beginOptional>>b<<endOptional>><<endOptional>> c
        <<var;name="gap";match=".*";words="2">> a <<beginOptional>>b<<endOptional>>"""
    expected = []
    for start in range(len(letters)):
        ends = [
            end
            for end in range(len(letters) + 1)
            if re.fullmatch("(ab?)?c.{0,2}ab?", letters[start:end])
        ]
        if ends and (not expected or ends[-1] > expected[-1][1]):
            expected.append((start, ends[-1]))
    assert spans(markup, " ".join(letters)) == expected


def test_template_variable_matches_original_text_or_pattern():
    markup = 'made by <<var;name="who";original="The Author, Inc.";match="[a-z]+ \\d+">> today'
    assert spans(markup, "Made by the author inc. today") == [(0, 6)]
    assert spans(markup, "so MADE by: Kim 2020, today") == [(1, 6)]
    assert spans(markup, "made by Kim today") == []


@pytest.mark.parametrize(
    "markup",
    ["a <<beginOptional>>b", "a<<endOptional>>", "<<beginOptional>>a<<endOptional>>"],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


def test_license_text_match_requires_mandatory_wording(spark):
    markup = next(
        template.markup for template in TEMPLATES if template[:2] == ("mit", "text")
    )
    text = re.sub("<<.*?>>", "", re.sub("<<var.*?>>", "2031 Example Org", markup))
    variants = [
        text,
        text.replace("(including the next paragraph)", ""),
        text.replace("free of charge", "for a fee"),
    ]
    rows = (
        scan_licenses(documents(spark, enumerate(variants))).orderBy("doc_id").collect()
    )
    assert [row.labels for row in rows] == ["mit", "mit", ""]
    assert rows[0].score > rows[1].score > 0.95 and rows[2].score == 0


def test_detects_license_notices_even_at_end_of_long_text(spark):
    labels_by_notice = {
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "under the terms of the GNU Lesser General Public License": "gpl,lgpl",
        prose(1, 200_000) + " Released under the MIT Licence.": "mit",
        "under the mit bridge, a license": "",
    }
    rows = (
        scan_licenses(documents(spark, enumerate(labels_by_notice)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in rows] == list(labels_by_notice.values())


def test_phrase_scan_matches_naive_search(spark, sample_dir, tmp_path):
    extra_rows = [
        (-1, "CC-BY cc_by cc cc by\nALL rights, reserved"),
        (-2, "cc by écc by general public licenses"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *extra_rows,
        *jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect(),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (start, label)
            for phrase, label in LICENSE_PHRASES.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    actual = jobs.license_scan(spark, str(tmp_path)).collect()
    assert sorted((row[:6] for row in actual), key=repr) == sorted(expected, key=repr)
    assert all(
        set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        for row in actual
    )


def test_invalid_utf8_bytes_are_treated_as_word_characters(spark):
    # Deliberately corrupted synthetic text: 0xFF is not valid UTF-8.
    corrupted_df = spark.sql(
        "SELECT 1 AS doc_id, string(X'61FF62') || ' CC BY' AS text"
    )
    assert scan_licenses(corrupted_df).select("n_words", "labels").first() == (
        3,
        "cc-by",
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assert [row[2:] for row in scan_licenses(odd_documents).collect()] == [
        ([], "", 0.0)
    ] * len(EDGE_CASE_ROWS)
    assert scan_licenses(no_documents).isEmpty()
