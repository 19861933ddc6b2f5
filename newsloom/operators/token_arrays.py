"""Match tokens against a broadcast word list, one Arrow batch of texts at a time.

Spark tokenizes the input, so each element of ``texts`` holds tokens joined by single spaces.
"""

from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def match_tokens(texts: pa.Array, words: pa.Array, keep_case: bool) -> pa.Array:
    """For each text, return the tokens whose lowercase form is in ``words``."""
    tokens, offsets = _flatten_tokens(texts)
    encoded = tokens.dictionary_encode()
    # Arrow's own lowercasing differs from Spark's for 'İ' and a final 'Σ'.
    lower = pa.array(
        [token.lower() for token in encoded.dictionary.to_pylist()], pa.string()
    )
    indices = pc.indices_nonzero(pc.is_in(lower, words).take(encoded.indices))
    vocabulary = encoded.dictionary if keep_case else lower
    return _group_by_text(
        vocabulary.take(encoded.indices.take(indices)), indices.to_numpy(), offsets
    )


def phrase_prefixes(phrases: pa.Table) -> pa.Array:
    """Return the distinct token prefixes of every ``term``, including the full term."""
    prefixes_by_term = (
        accumulate(term.split(" "), "{} {}".format)
        for term in phrases["term"].to_pylist()
    )
    return pa.array(
        {prefix for prefixes in prefixes_by_term for prefix in prefixes}, pa.string()
    )


def match_phrases(texts: pa.Array, phrases: pa.Table, prefixes: pa.Array) -> pa.Array:
    """For each text, return the ``phrases`` rows whose ``term`` occurs, with their token ``pos``.

    An n-gram is extended only while it matches one of the terms' ``prefixes``.
    """
    tokens, offsets = _flatten_tokens(texts)
    ngrams = tokens
    starts = np.arange(len(tokens))
    candidates = []
    for length in count(1):
        is_prefix = pc.is_in(ngrams, prefixes).to_numpy(zero_copy_only=False)
        ngrams = ngrams.filter(is_prefix)
        starts = starts[is_prefix]
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        pos = (starts - offsets[text_ids]).astype(np.int32)
        candidates.append(pa.table({"term": ngrams, "place": starts, "pos": pos}))
        can_extend = starts + length < offsets[text_ids + 1]
        if not can_extend.any():
            break
        starts = starts[can_extend]
        ngrams = pc.binary_join_element_wise(
            ngrams.filter(can_extend), tokens.take(starts + length), " "
        )
    matches = pa.concat_tables(candidates).join(
        phrases, "term", join_type="inner", use_threads=False
    )
    matches = matches.sort_by("place")
    structs = _to_struct_array(matches.drop_columns(["term", "place"]))
    return _group_by_text(structs, matches["place"].to_numpy(), offsets)


def without_overlaps(mentions: pa.Array) -> pa.Array:
    """Remove overlapping mentions in each text, greedily keeping the leftmost-longest match.

    Ties on the same span are broken by ``label``, then ``entity``.
    """
    spans = pa.table(mentions.flatten()).append_column(
        "text_no", mentions.value_parent_indices()
    )
    sort_keys = dict.fromkeys(
        ("text_no", "pos", "length", "label", "entity"), "ascending"
    )
    spans = spans.sort_by(list((sort_keys | {"length": "descending"}).items()))
    starts = spans["text_no"].to_numpy() << 32 | spans["pos"].to_numpy()
    ends = starts + spans["length"].to_numpy()
    is_selected = np.zeros(len(spans), bool)
    last_end = 0
    for index, (start, end) in enumerate(
        zip(starts.tolist(), ends.tolist(), strict=True)
    ):
        if start >= last_end:
            is_selected[index], last_end = True, end
    selected = spans.filter(is_selected)
    structs = _to_struct_array(selected.select(["pos", "length", "label", "entity"]))
    return _group_by_text(
        structs, selected["text_no"].to_numpy(), np.arange(len(mentions) + 1)
    )


def _flatten_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the offsets that delimit each text."""
    token_lists = pc.split_pattern(pc.if_else(pc.equal(texts, ""), None, texts), " ")
    return token_lists.flatten(), token_lists.offsets.to_numpy()


def _to_struct_array(table: pa.Table) -> pa.Array:
    columns = [column.combine_chunks() for column in table.columns]
    return pa.StructArray.from_arrays(columns, table.column_names)


def _group_by_text(
    values: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(np.searchsorted(indices, offsets), values)
