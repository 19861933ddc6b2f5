"""Row-by-row reference implementations of the library's logic in plain Python."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import groupby

import pyarrow.parquet as pq


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def tokens(text: str | None) -> list[str]:
    return [
        "".join(chars)
        for is_token, chars in groupby(text or "", str.isalnum)
        if is_token
    ]


def parse_utc_timestamp(text: str | None) -> datetime | None:
    if not re.match(r"\d{4}-\d\d-\d\d", text or ""):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def author_names(article: dict) -> list[str]:
    """Return the article's non-null, non-empty author names."""
    return [
        author["name"]
        for author in article["authors"] or ()
        if author and author["name"]
    ]


def keywords_by_id(data_dir: str) -> dict[int, list[str]]:
    """Return each article's lowercased nouns and adjectives, preserving order and duplicates."""
    lexicon = read_rows(data_dir, "lexicon")
    vocabulary = {row["word"] for row in lexicon if row["pos"] in ("NOUN", "ADJ")}
    return {
        row["id"]: [
            word
            for word in map(str.lower, tokens(row["summary"]))
            if word in vocabulary
        ]
        for row in read_rows(data_dir, "articles")
    }


def matches_by_id(data_dir: str) -> dict[int, list[tuple[int, int, str, str]]]:
    """Return each article's gazetteer matches as (start token, token count, label, entity)."""
    entities_by_tokens = defaultdict(set)
    for row in read_rows(data_dir, "gazetteer"):
        entities_by_tokens[tuple(tokens(row["entity"]))].add(
            (row["label"], row["entity"])
        )
    max_length = max(map(len, entities_by_tokens))
    matches = {}
    for row in read_rows(data_dir, "articles"):
        words = tuple(tokens(row["summary"]))
        matches[row["id"]] = [
            (start, length, *entry)
            for length in range(1, max_length + 1)
            for start in range(len(words) - length + 1)
            for entry in entities_by_tokens.get(words[start : start + length], ())
        ]
    return matches


def most_common_value(values: Iterable[str]) -> str:
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


def components(groups: Iterable[Iterable]) -> dict[object, set]:
    """Map each node to its connected component by merging overlapping groups."""
    component_by_node: dict[object, set] = {}
    for group in groups:
        merged = set(group).union(*(component_by_node.get(node, ()) for node in group))
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
