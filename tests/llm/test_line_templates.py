"""Tests for template line removal on known examples and against a pure-Python reference."""

import math
import re
from collections import defaultdict
from fractions import Fraction
from hashlib import md5

import pytest

from newsloom.llm.line_templates import find_recurring_templates, remove_template_lines
from newsloom.llm.queries import read_table, texts_without_templates
from tests.comparing import physical_plan
from tests.llm import corpus
from tests.sessions import LARGE_TABLE_CONF, settings


def reference_cleaned_texts(texts: set[str]) -> dict[str, str]:
    line_token_keys = {}
    for text in texts:
        for line_no, line in enumerate(text.split("\n")):
            masked = [
                "<*>" if re.search("[0-9@]|://", token) else token
                for token in line.split()
            ]
            tokens = line.split() if 2 * masked.count("<*>") > len(masked) else masked
            if tokens:
                line_token_keys[text, line_no] = [
                    (len(masked), *masked[:2], *indexed_token)
                    for indexed_token in enumerate(tokens)
                ]
    support = defaultdict(int)
    texts_by_template = defaultdict(set)
    templates = {}
    for _, keys in {(text, tuple(keys)) for (text, _), keys in line_token_keys.items()}:
        for key in keys:
            support[key] += 1
    for (text, line_no), keys in line_token_keys.items():
        min_tokens = min(len(keys), 2 + math.ceil(Fraction(3, 5) * (len(keys) - 2)))
        min_support = sorted((support[key] for key in keys), reverse=True)[
            min_tokens - 1
        ]
        templates[text, line_no] = tuple(
            key for key in keys if support[key] >= min_support
        )
        texts_by_template[templates[text, line_no]].add(text)
    longest_text_by_paragraph = {
        tuple(line.split()): text
        for text in sorted(
            texts, key=lambda doc: (len(doc.encode()), md5(doc.encode()).digest())
        )
        for line in text.split("\n")
        if len(line.split()) > 50
    }
    return {
        text: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if len(texts_by_template[templates.get((text, line_no))]) < 5
            and longest_text_by_paragraph.get(tuple(line.split()), text) == text
        )
        for text in texts
    }


def test_masks_variable_fields_and_preserves_non_template_lines(spark):
    def build_content_lines(n: int) -> list[str]:
        return [
            corpus.generate_sentence(12, n),
            "",
            f"{n} {n + 1} {n + 2}",
            f"It is {corpus.generate_sentence(6, -n)}",
        ]

    def build_text(n: int) -> str:
        name, town = f"{'ab' * n}y", f"{'cd' * n}ton"
        byline = f"Posted by {name} from {town} on 2021-03-0{n} in the forum"
        return "\n".join([byline, *build_content_lines(n), f"  Page {n}  of 9\r"])

    docs_df = corpus.documents(spark, {n: build_text(n) for n in range(1, 7)})
    assert sorted(find_recurring_templates(docs_df).collect()) == [
        ("Page <*> of <*>", 6),
        ("Posted by <*> from <*> on <*> in the forum", 6),
    ]
    with settings(spark, LARGE_TABLE_CONF):
        rows = remove_template_lines(docs_df).collect()
    assert {row.doc_id: (row.text, row.lines_removed) for row in rows} == {
        n: ("\n".join(build_content_lines(n)), 2) for n in range(1, 7)
    }


def test_line_frequency_counts_distinct_texts_only(spark):
    texts = ["Copied whole"] * 9 + ["Refrain\n" * 9]
    texts += [f"In four texts\n{corpus.generate_sentence(5, n)}" for n in range(4)]
    texts += [
        "In five texts",
        *(f"In five texts\n{corpus.generate_sentence(6, n)}" for n in range(4)),
    ]
    rows = sorted(
        remove_template_lines(corpus.documents(spark, list(enumerate(texts)))).collect()
    )
    assert [row.text for row in rows] == [
        re.sub("In five texts\n?", "", text) for text in texts
    ]


@pytest.mark.parametrize("conf", [{}, LARGE_TABLE_CONF])
def test_keep_one_copy_preserves_one_near_duplicate(spark, conf):
    article = "\n".join(corpus.generate_sentence(20, n) for n in range(4))
    near_duplicates = {n: f"{article} {'ab' * n}" for n in range(1, 8)}
    unique_texts = {n: corpus.generate_sentence(30, n) for n in range(10, 16)}
    docs_df = corpus.documents(
        spark,
        near_duplicates
        | {n: f"{text}\nBack to top" for n, text in unique_texts.items()},
    )

    def clean_texts(**options) -> dict[int, str]:
        return dict(
            remove_template_lines(docs_df, **options).select("doc_id", "text").collect()
        )

    expected = unique_texts | dict.fromkeys(near_duplicates, "")
    assert clean_texts() == expected
    with settings(spark, conf):
        assert clean_texts(keep_one_copy=True) == expected | {7: near_duplicates[7]}


@pytest.mark.parametrize("conf", [{}, LARGE_TABLE_CONF])
def test_keeps_infrequent_duplicate_paragraph_in_longest_text(spark, conf):
    in_two_texts = corpus.generate_sentence(51, -1)
    in_four_texts = corpus.generate_sentence(80, -2)
    too_short = corpus.generate_sentence(50, -3)
    shared_paragraphs = [in_two_texts] * 2 + [in_four_texts] * 4 + [too_short] * 2
    unique_lines = [corpus.generate_sentence(30 * (n + 1), n) for n in range(8)]
    texts = [
        f"{line}\n{paragraph}"
        for line, paragraph in zip(unique_lines, shared_paragraphs)
    ]
    docs_df = corpus.documents(spark, list(enumerate([*texts, texts[0]])))
    with settings(spark, conf):
        rows = sorted(remove_template_lines(docs_df).collect())
    expected = [
        (unique_lines[n], 1) if n in (0, 2, 3, 4) else (texts[n], 0)
        for n in (*range(8), 0)
    ]
    assert [(row.text, row.lines_removed) for row in rows] == expected


def test_edge_case_rows_are_unchanged(spark):
    edge_case_df = corpus.build_edge_case_documents(spark)
    assert remove_template_lines(edge_case_df).collect() == [
        (*row, 0) for row in edge_case_df.collect()
    ]
    assert remove_template_lines(edge_case_df.limit(0)).collect() == []


def test_query_matches_python_reference(spark, generated_dir):
    texts = dict(
        read_table(spark, generated_dir, "documents").select("doc_id", "text").collect()
    )
    expected = reference_cleaned_texts(set(texts.values()))
    result_df = texts_without_templates(spark, generated_dir)
    assert "Python" not in physical_plan(result_df)
    assert {row.doc_id: row.text for row in result_df.collect()} == {
        doc_id: expected[text] for doc_id, text in texts.items()
    }
