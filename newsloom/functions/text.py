"""Tokenization and word list helpers. A token is a maximal run of Unicode letters and numbers."""

TOKEN_CHAR = r"[\p{L}\p{N}]"

# [a-z]* is a fast path that skips Unicode lookups for common characters without changing matches.
TOKEN = f"{TOKEN_CHAR}[a-z]*{TOKEN_CHAR}*"

# Placeholder stored for an empty list of entities or keywords.
NONE_PLACEHOLDER = "None"


def tokens(text: str) -> str:
    """Return the tokens in order of appearance, or an empty array for null text."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{TOKEN}', 0)"


def join_tokens(text: str) -> str:
    """Tokenize the text and join the tokens with single spaces."""
    return f"array_join({tokens(text)}, ' ')"


def lower_tokens(text: str) -> str:
    """Tokenize the text, then lowercase each token."""
    return f"transform({tokens(text)}, word -> lower(word))"


def join_sorted_distinct(values: str) -> str:
    """Sort the distinct values by code point and join them with ', '."""
    return f"array_join(sort_array(array_distinct({values})), ', ')"


def placeholder_if_empty(text: str) -> str:
    """Replace null or empty text with 'None'."""
    return f"coalesce(nullif({text}, ''), '{NONE_PLACEHOLDER}')"
