"""Split catalogue product names into base name, colour and size.

Catalogue names end in one of three suffixes (WORD is ASCII letters, SIZE is
digits or one to three capitals, spaces optional around each hyphen):

A  hyphen, WORD, hyphen, SIZE, end of text (no trailing space)  'Rack - Teal- 62'
B  hyphen, WORD, optional trailing spaces, end of text           'Visor- Teal'
C  hyphen, SIZE, optional trailing spaces, end of text           'Hat- M'

The colour is the WORD of A, else of B; the size is the SIZE of C; a colour
equal to the size is dropped. The base name is the name with the leftmost
match of A, B or C removed, untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"([A-Za-z]+)"
SIZE = r"(\d+|[A-Z]{1,3})"
SUFFIX_A = r"-\s*" + WORD + r"\s*-\s*" + SIZE + r"$"
SUFFIX_B = r"-\s*" + WORD + r"\s*$"
SUFFIX_C = r"-\s*" + SIZE + r"\s*$"


def _group(name: Column, pattern: str, idx: int) -> Column:
    return F.nullif(F.regexp_extract(name, pattern, idx), F.lit(""))


def extract_color(name: Column) -> Column:
    """Colour word from suffix A, else from suffix B, else NULL (before the size rule)."""
    return F.coalesce(_group(name, SUFFIX_A, 1), _group(name, SUFFIX_B, 1))


def extract_size(name: Column) -> Column:
    """Size token from suffix C, else NULL; stays text."""
    return _group(name, SUFFIX_C, 1)


def base_name(name: Column) -> Column:
    """The name with its leftmost A, B or C suffix removed; not trimmed."""
    return F.regexp_replace(name, SUFFIX_A + "|" + SUFFIX_B + "|" + SUFFIX_C, "")


def split_name(name: Column) -> dict[str, Column]:
    """The three parsed columns, colour already cleared when it equals the size."""
    size = extract_size(name)
    return {
        "prd_name": base_name(name),
        "color": F.when(size.isNotNull() & (extract_color(name) == size), F.lit(None).cast("string"))
        .otherwise(extract_color(name)),
        "size": size,
    }
