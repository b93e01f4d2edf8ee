import random

import pytest

from claimlake.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from claimlake.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text
from tests.llm.plans import assert_native_plan

MIT_LICENSE_TEXT = next(
    template.text
    for template in TEMPLATES
    if template.label == "mit" and template.key_phrases
)


def test_phrase_positions_match_brute_force_on_edge_cases(spark, stored_steps):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "general public",
        "Public License",
        "all",
        "rights reserved",
        "licensé",
        "x",
        "\n",
    ]
    rows = make_edge_case_documents() + [
        (100 + i, " ".join(rng.choices(fragments, k=40))) for i in range(30)
    ]
    rows += [
        (200, "cc by"),
        (200, "cc by"),
        (None, "All rights reserved"),
        (201, generate_text(9, 30_000) + " cc by"),
    ]
    scanned_df = scan_licenses(make_documents_df(spark, rows), BASE_PHRASES)
    actual = [
        (
            row.doc_id,
            row.n_words,
            [(match.start, match.label, match.score) for match in row.matches],
        )
        for row in scanned_df.collect()
    ]

    def find_expected_matches(text):
        return sorted(
            (pos, phrase.label, 1.0)
            for phrase in BASE_PHRASES
            for pos in brute_force.find_phrase_positions(text, phrase.text)
        )

    assert_same_rows(
        actual,
        [
            (
                doc_id,
                len(brute_force.tokenize_normalized(text)),
                find_expected_matches(text),
            )
            for doc_id, text in rows
        ],
    )
    assert_native_plan(scanned_df, stored_steps)


def test_every_template_matches_its_own_text(spark):
    rows = [
        (i, f"{generate_text(i, 5)} {template.text} {generate_text(i, 9)}")
        for i, template in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(make_documents_df(spark, rows)).collect():
        assert (5, row.doc_id, TEMPLATES[row.doc_id].label, 1.0) in row.matches


def test_fuzzy_match_allows_rewording_but_requires_key_phrases_and_word_order(spark):
    texts = {
        1: MIT_LICENSE_TEXT.replace(
            "any person", "any natural or legal person"
        ).replace("associated", "related"),
        2: MIT_LICENSE_TEXT.replace("without restriction", "with one restriction"),
        3: MIT_LICENSE_TEXT.replace("free of charge", "free zu of charge"),
        4: f"hereby granted, free of charge {generate_text(1, 20)} without restriction",
        5: MIT_LICENSE_TEXT.replace(
            "any person", "any " + generate_text(2, 40) + " person"
        ),
    }
    rows = [
        *texts.items(),
        *((10 + i, "this is a copy of the files to deal in") for i in range(20)),
    ]
    matches = dict(
        scan_licenses(make_documents_df(spark, rows))
        .select("doc_id", "matches")
        .collect()
    )
    (fuzzy_match,) = matches.pop(1)
    assert fuzzy_match.label == "mit" and 0.6 <= fuzzy_match.score <= 1
    assert not any(matches.values())


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="not in its template"):
        scan_licenses(
            make_documents_df(spark, [(1, "a")]),
            [Template("odd", "some words", ("other words",))],
        )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
