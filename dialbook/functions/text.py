"""Helpers for case- and accent-insensitive text matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_like, regexp_replace, translate, upper


def normalize_string(text: str) -> str:
    """Uppercase a Python string and strip its accents, like :func:`normalize_text_column`."""
    translated = text.upper().translate(_ACCENT_TRANSLATION_TABLE)
    return "".join(
        char for char in translated if not unicodedata.category(char).startswith("M")
    )


def normalize_text_column(text: Column | str) -> Column:
    """Uppercase a column and strip its accents, preserving whitespace."""
    translated = translate(
        upper(text), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    return regexp_replace(translated, r"\p{M}", "")


def matches(text: Column | str, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, the end anchor rejects a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def _build_accent_map() -> dict[str, str]:
    latin_chars = map(chr, (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)))
    decomposed = {
        char: unicodedata.normalize("NFD", char)
        for char in latin_chars
        if char.isupper()
    }
    return {char: parts[0] for char, parts in decomposed.items() if len(parts) > 1}


_ACCENT_MAP = _build_accent_map()
_ACCENT_TRANSLATION_TABLE = str.maketrans(_ACCENT_MAP)
