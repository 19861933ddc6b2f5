"""Tests for the vectorised tokenizer against a regex reference implementation."""

from hypothesis import given
from hypothesis import strategies as st

from newsloom.llm.words import WordHasher
from tests.llm.corpus import reference_words, generate_sentence

HASHER = WordHasher()


def assert_same_words(texts: list[str]) -> None:
    actual = HASHER([text.encode() for text in texts])
    expected = [reference_words(text) for text in texts]
    assert [len(hashes) for hashes in actual.per_text()] == [
        len(words) for words in expected
    ]
    all_words = [word for words in expected for word in words]
    assert actual.lengths.tolist() == [len(word) for word in all_words]
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


@given(st.lists(st.text("abAB éÉ1_.\n\0 語🙂"), min_size=1))
def test_hashes_match_if_and_only_if_words_match(texts):
    assert_same_words(texts)


def test_splits_long_input_at_word_boundaries():
    assert_same_words(
        [generate_sentence(120_000, 0), "y" * 600_000, generate_sentence(50, 0)]
    )
