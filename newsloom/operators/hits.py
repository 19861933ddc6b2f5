"""Match keyword dictionary entries against text.

An entry has a lower-case ``term`` and its remaining words, if any, in ``rest``. It
matches at every token that contains the term and is followed by tokens containing
the remaining words. A hit is a struct of the entry's ``term``, ``rest`` and
``category``, and the category's position in the dictionary (``place``).

Both matchers return the same hits; which one is used depends on the dictionary's size.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from newsloom.functions.columns import literal, evaluate_once
from newsloom.functions.text import lower_tokens, join_tokens
from newsloom.operators import word_lists
from newsloom.operators.joins import lookup

_ENTRIES_TYPE = (
    "array<struct<term: string, rest: array<string>, category: string, place: bigint>>"
)

# Lowercasing 'İ' leaves a combining dot inside the token, and 'Σ' depends on its
# neighbours. Text without these three characters can be lowercased before tokenization.
_DOT_ABOVE = "\N{COMBINING DOT ABOVE}"
_NEEDS_PRETOKENIZATION = " OR ".join(
    f"contains(summary, '{char}')" for char in ("İ", "Σ", _DOT_ABOVE)
)
_LOWER_SUMMARY = f"lower(if({_NEEDS_PRETOKENIZATION}, {join_tokens('summary')}, coalesce(summary, '')))"

# Regex character classes for lower-case tokens and their separators.
_TOKEN_CHAR = rf"[\p{{L}}\p{{N}}{_DOT_ABOVE}]"
_NON_TOKEN_CHAR = rf"[^\p{{L}}\p{{N}}{_DOT_ABOVE}]"


class InlineMatcher:
    """Matches a small dictionary within each row, without a shuffle.

    One regex finds the few tokens that contain any term and extracts the suffix
    starting at the first match. Most suffixes equal a term, whose hits are
    precomputed; only the others are compared with all entries.
    """

    def __init__(self, entries: Iterable[dict]):
        self._entries = [
            entry for entry in entries if _has_only_token_chars(entry["term"])
        ]
        self._terms = {entry["term"] for entry in self._entries}

    def in_summary(self, articles: DataFrame) -> DataFrame:
        """Add ``hits``: the dictionary matches in ``summary``."""
        pattern = _build_term_pattern(self._terms)
        max_lookahead = max((len(entry["rest"]) for entry in self._entries), default=0)
        if max_lookahead:
            phrase_pattern = f"(?=({pattern}(?:{_NON_TOKEN_CHAR}++{_TOKEN_CHAR}++){{0,{max_lookahead}}})){_TOKEN_CHAR}++"
            phrases_expr = f"""transform(
                regexp_extract_all({_LOWER_SUMMARY}, r'{phrase_pattern}', 1),
                run -> regexp_extract_all(run, r'{_TOKEN_CHAR}+', 0))"""
            matches_expr = f"filter({self._contained_in('words[0]')}, hit -> {_matches_remaining_terms('words', '0')})"
            hits_expr = f"flatten(transform({phrases_expr}, words -> {matches_expr}))"
        else:
            suffixes_expr = f"regexp_extract_all({_LOWER_SUMMARY}, r'{pattern}', 0)"
            hits_expr = f"flatten(transform({suffixes_expr}, tail -> {self._contained_in('tail')}))"
        return articles.selectExpr("*", f"{evaluate_once(hits_expr)} AS hits")

    def in_word(self, rows: DataFrame, word: str) -> DataFrame:
        """Add ``hits``: the entries whose term is a substring of the lower-case column ``word``."""
        contains_term = f"{word} RLIKE r'{_build_term_pattern(self._terms)}'"
        hits_expr = f"if({contains_term}, {self._contained_in(word)}, array())"
        return rows.selectExpr("*", f"{evaluate_once(hits_expr)} AS hits")

    def _contained_in(self, word: str) -> str:
        entries = self._entries
        hits_by_term = {
            term: [entry for entry in entries if entry["term"] in term]
            for term in self._terms
        }
        return f"""coalesce(
            {literal(hits_by_term, f"map<string, {_ENTRIES_TYPE}>")}[{word}],
            filter({literal(entries, _ENTRIES_TYPE)}, entry -> contains({word}, entry.term)))"""


class JoinMatcher:
    """Matches a dictionary of any size.

    Distinct tokens are exploded into substrings of each term length and equi-joined to the terms.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.filter(rf"term RLIKE r'\A{_TOKEN_CHAR}*\z'")
        self._lengths = self._entries.selectExpr("collect_set(length(term))").first()[0]

    def in_summary(self, articles: DataFrame) -> DataFrame:
        """Add ``hits``: the dictionary matches in ``summary``."""
        matched = word_lists.match_by_join(
            articles, lower_tokens("summary"), self._match, "hits"
        )
        full_matches_expr = f"filter(hits, hit -> {_matches_remaining_terms('_words', 'hit.pos')}) AS hits"
        return matched.selectExpr("* EXCEPT (_words, hits)", full_matches_expr)

    def in_word(self, rows: DataFrame, word: str) -> DataFrame:
        """Add ``hits``: the entries whose term is a substring of the lower-case column ``word``."""
        return word_lists.match_by_join(
            rows, f"array({word})", self._match, "hits"
        ).drop("_words")

    def _match(self, words: DataFrame) -> DataFrame:
        substrings_expr = f"""array_distinct(flatten(transform(
            filter({literal(self._lengths, "array<int>")}, n -> n <= length(token)),
            n -> transform(sequence(1, length(token) - n + 1), i -> substr(token, i, n)))))"""
        substrings = (
            words.select("token")
            .distinct()
            .selectExpr("*", f"explode({substrings_expr}) AS term")
        )
        hits = lookup(substrings, self._entries, ["term"])
        return lookup(words.select("_text_key", "pos", "token"), hits, ["token"]).drop(
            "token"
        )


def _has_only_token_chars(term: str | None) -> bool:
    return term is not None and all(
        char.isalnum() or char == _DOT_ABOVE for char in term
    )


def _matches_remaining_terms(words: str, pos: str) -> str:
    """Return a SQL predicate that the ``words`` after ``pos`` contain ``hit.rest`` element-wise."""
    contains_term = f"contains(get({words}, {pos} + 1 + step), part) IS TRUE"
    return f"NOT array_contains(transform(hit.rest, (part, step) -> {contains_term}), false)"


def _build_term_pattern(terms: Collection[str]) -> str:
    """Build a regex that matches from any of the alphanumeric ``terms`` to the end of its token.

    Java tries alternatives sequentially, so a lookahead first checks the leading
    characters, and the alternatives are grouped by their first character.
    """
    if not terms:
        return "(?!)"
    if "" in terms:
        return f"{_TOKEN_CHAR}++"
    prefix_pattern = "".join(
        f"[{''.join(sorted(set(chars)))}]" for chars in zip(*terms, strict=False)
    )
    suffixes_by_initial = defaultdict(list)
    for term in sorted(terms):
        suffixes_by_initial[term[0]].append(term[1:])
    alternatives = "|".join(
        f"{initial}(?:{'|'.join(suffixes)})"
        for initial, suffixes in suffixes_by_initial.items()
    )
    return f"(?={prefix_pattern})(?:{alternatives}){_TOKEN_CHAR}*+"
