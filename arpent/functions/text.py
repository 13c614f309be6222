"""Slugs, display labels and class codes."""

import string
import unicodedata
from collections.abc import Mapping
from functools import cache

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    translate,
    when,
)

from arpent.functions.columns import ColumnOrName, as_column

# Pattern for the top level of a land-cover code, and the fallback file slug for names without letters or digits.
COVER_GROUP_PATTERN = "^CS[0-9]+"
FALLBACK_SLUG = "commune"

# There are no accented characters above this code point.
_MAX_LETTER_CODE_POINT = 0x1E943


def code_prefix(code: ColumnOrName, pattern: str = COVER_GROUP_PATTERN) -> Column:
    """Extract the group prefix of a hierarchical code (CS10 for CS10.1.1), or an empty string if there is no match."""
    return regexp_extract(code, pattern, 0)


def short_label(
    label: ColumnOrName, limit: int, keep: int, aliases: Mapping[str, str] | None = None
) -> Column:
    """Return the label's alias, if any; otherwise truncate labels over `limit` to `keep` characters and an ellipsis."""
    label = as_column(label)
    truncated = when(
        length(label) > limit, concat(substring(label, 1, keep), lit("…"))
    ).otherwise(label)
    return coalesce(
        *(when(label == name, alias) for name, alias in (aliases or {}).items()),
        truncated
    )


def fold_case(text: ColumnOrName) -> Column:
    """Lowercase text in any script, mapping final sigma to regular sigma so that substring matching works."""
    return replace(lower(text), lit("ς"), lit("σ"))


def name_slug(name: ColumnOrName) -> Column:
    """Build a URL slug. Accents are stripped and other non-ASCII letters act as separators, so Nœuds becomes n-uds."""
    return _hyphenate(
        translate(regexp_replace(name, r"\p{M}", ""), *_build_accent_table())
    )


def file_slug(name: ColumnOrName) -> Column:
    """Build a non-empty file name slug. Characters with no ASCII form are removed, so Nœuds becomes nuds.

    This uses a Python UDF, so apply it to distinct names rather than to every row of a layer.
    """
    normalize_udf = arrow_udf(lambda names: pc.utf8_normalize(names, "NFKD"), "string")
    slug = _hyphenate(regexp_replace(normalize_udf(name), r"\P{ASCII}", ""))
    return regexp_replace(slug, "^$", FALLBACK_SLUG)


def _hyphenate(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return btrim(regexp_replace(lowercased, "[^a-z0-9]+", "-"), lit("-"))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the `F.translate` arguments that map accented letters to their ASCII base letters."""
    bases = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(128, _MAX_LETTER_CODE_POINT))
    }
    ascii_bases = {
        letter: base for letter, base in bases.items() if base in string.ascii_letters
    }
    return "".join(ascii_bases), "".join(ascii_bases.values())
