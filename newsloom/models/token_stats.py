"""A minimal text model that serves as a template for ``with_model_outputs``."""

import regex

from newsloom.functions.text import TOKEN
from newsloom.operators.text_model import Outputs, TextModel

SCHEMA = "token_count bigint, longest_token string, capitalized string"
EMPTY_DEFAULTS = {"token_count": 0, "longest_token": "", "capitalized": ""}


def load() -> TextModel:
    """Build a model that returns a text's token count, longest token and capitalized tokens."""
    tokenize = regex.compile(TOKEN).findall
    is_capitalized = regex.compile(r"\p{Lu}").match

    def compute_token_stats(text: str) -> Outputs:
        tokens = tokenize(text)
        return {
            "token_count": len(tokens),
            "longest_token": max(tokens, key=len, default=""),
            "capitalized": ", ".join(sorted(filter(is_capitalized, set(tokens)))),
        }

    return compute_token_stats
