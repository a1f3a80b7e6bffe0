"""Column expressions shared by the operators."""

from sluice.functions.render import double_text, labelled, reading_text, tuple_text
from sluice.functions.text import search_tokens, split_keep_leading, strip_controls

__all__ = ["double_text", "labelled", "reading_text", "search_tokens",
           "split_keep_leading", "strip_controls", "tuple_text"]
