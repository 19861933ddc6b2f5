"""Tests for license detection on known examples and against brute-force template matching."""

import random
import textwrap
from itertools import permutations

import pytest

from newsloom.llm.license_templates import DEFAULT_TEMPLATES, Template
from newsloom.llm.licenses import scan_licenses
from newsloom.llm.queries import license_scan, read_table
from tests.comparing import physical_plan
from tests.llm import corpus

LICENSE_TEXTS = {
    template.license: template.text for template in reversed(DEFAULT_TEMPLATES)
}


def scan(spark, texts: list[str], **options) -> list:
    result_df = scan_licenses(
        corpus.documents(spark, list(enumerate(texts))), **options
    )
    return sorted(result_df.collect())


def dice(left: str, right: str) -> float:
    a = set(corpus.reference_shingles(left, 2))
    b = set(corpus.reference_shingles(right, 2))
    return 2 * len(a & b) / (len(a) + len(b))


def test_detects_license_as_sentence_block_or_full_text(spark):
    prefix = corpus.generate_sentence(300, 1)
    suffix = corpus.generate_sentence(300, 2)
    header = textwrap.indent(textwrap.fill(LICENSE_TEXTS["BSD-3-Clause"], 60), " * ")
    cases = {
        f"{prefix} RELEASED under the MIT Licence! {suffix}": ["MIT"],
        f"{prefix}\n/*\n{header}\n */\n{suffix}": ["BSD-3-Clause"],
        f"Copyright 2020 Some Body\n{LICENSE_TEXTS['BSD-2-Clause']}": ["BSD-2-Clause"],
        f"{prefix}\nLicensed under CC BY-NC 4.0.\nSPDX-License-Identifier: ISC": [
            "CC-BY-NC-4.0",
            "ISC",
        ],
        "Released under the Made Up License.": [],
        f"{prefix} Of the license. {suffix}": [],
    }
    assert [row.licenses for row in scan(spark, list(cases))] == list(cases.values())


def test_detects_all_concatenated_licenses(spark):
    names = ["MIT", "ISC", "BSD-3-Clause", "Apache-2.0", "LGPL-3.0", "MPL-2.0"]
    sequences = [*permutations(names, 2), names]
    texts = [
        "".join(LICENSE_TEXTS[name] for name in sequence) for sequence in sequences
    ]
    assert [row.licenses for row in scan(spark, texts)] == [
        sorted(sequence) for sequence in sequences
    ]


def test_detects_license_with_inserted_sentences(spark):
    mit = LICENSE_TEXTS["MIT"]
    extra_clause = "The Software shall be used for Good, not Evil.\n"
    notice_pos, disclaimer_pos = (
        mit.lower().index(phrase) for phrase in ("the above", "the software is pr")
    )
    one_gap = f"{mit[:disclaimer_pos]}{extra_clause}{mit[disclaimer_pos:]}"
    two_gaps = f"{one_gap[:notice_pos]}{corpus.generate_sentence(20, 3)} {corpus.generate_sentence(20, 4)}\n{one_gap[notice_pos:]}"
    long_gap = f"{mit[:disclaimer_pos]}{corpus.generate_sentence(120, 5)}\n{mit[disclaimer_pos:]}"
    blocks = [one_gap, two_gaps, long_gap, one_gap + LICENSE_TEXTS["BSD-3-Clause"]]
    rows = scan(
        spark,
        [
            f"{corpus.generate_sentence(300, 1)}\n{block}\n{corpus.generate_sentence(300, 2)}"
            for block in blocks
        ],
    )
    assert [row.licenses for row in rows] == [
        ["MIT"],
        ["MIT"],
        [],
        ["BSD-3-Clause", "MIT"],
    ]
    assert [row.dice for row in rows[:2]] == pytest.approx(
        [dice(block, mit) for block in blocks[:2]]
    )


def test_two_licenses_separated_by_a_gap_do_not_match_a_third(spark):
    pairs = list(permutations([name for name in LICENSE_TEXTS if "GPL" in name], 2))
    texts = [
        f"\n{corpus.generate_sentence(3, 1)}\n".join(map(LICENSE_TEXTS.get, pair))
        for pair in pairs
    ]
    rows = scan(
        spark, [f"{corpus.generate_sentence(300, 2)}\n{text}" for text in texts]
    )
    assert [row.licenses for row in rows] == [sorted(pair) for pair in pairs]


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    texts = []
    for template in rng.choices(DEFAULT_TEMPLATES[:30], k=120):
        sampled_words = [
            word
            for word in corpus.reference_words(template.text)
            if rng.random() > 0.06
        ]
        texts.append(
            " ".join(
                sampled_words
                + corpus.words(rng.randint(0, len(sampled_words) // 3), len(texts))
            )
        )
    best_scores = [
        max(dice(text, template.text) for template in DEFAULT_TEMPLATES)
        for text in texts
    ]
    expected = [score if score >= 0.8 else 0 for score in best_scores]
    assert 20 < expected.count(0) < 100
    assert [row.dice for row in scan(spark, texts)] == pytest.approx(expected)


def test_breaks_ties_by_license_name(spark):
    templates = [
        Template("B", "free for all"),
        Template("A", "Free for all!"),
        Template("C", ""),
    ]
    assert scan(spark, ["free, for all"], templates=templates)[0].license == "A"


def test_edge_case_rows_have_no_license(spark):
    edge_case_df = corpus.build_edge_case_documents(spark)
    rows = scan_licenses(edge_case_df).collect()
    assert [(row.license, row.dice, row.licenses) for row in rows] == [
        (None, 0, [])
    ] * 9
    assert corpus.conflicting_columns_preserved(rows)
    assert scan_licenses(edge_case_df.limit(0)).collect() == []


def test_query_finds_all_notices_without_python_udfs_or_shuffle(spark, generated_dir):
    result_df = license_scan(spark, generated_dir)
    assert not any(
        node in physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    expected_df = read_table(spark, generated_dir, "documents").filter(
        "text RLIKE 'icense|All rights'"
    )
    matched_df = result_df.filter("license IS NOT NULL")
    assert {row.doc_id for row in matched_df.collect()} == {
        row.doc_id for row in expected_df.collect()
    }
