"""Text clean-up expressions.

Two different trims are in use and must not be mixed up:

* the loader trims control characters and spaces (U+0000 to U+0020) from the
  ends of every staged field, which leaves no-break spaces in place;
* the report strips Unicode white space (tabs to carriage returns, the
  separators U+001C to U+001F, U+0085 and every Unicode space separator,
  no-break space included) from title, company and location.

Both map NULL to the empty string first. Both are built-in column
expressions, so they stay inside whole-stage code generation. Full case folding
comes in two forms with equal results: ``casefold`` runs in Python and suits
distinct values, ``casefold_rows`` is a built-in expression for every row.
"""

from __future__ import annotations

import sys
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The two trimmed character sets, as plain character lists for Spark's
# character-set trim (about twice as fast as anchored patterns).
# Loader: U+0000 to U+0020.
CTRL_CHARS = "".join(chr(c) for c in range(0x00, 0x21))
# Report: U+0009 to U+000D, U+001C to U+0020, U+0085, and the Unicode space
# separators U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WS_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# One or more white-space characters inside a value.
INNER_WS = r"[\x09-\x0D\x1C-\x20\x85\p{Z}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_field(c: Column | str) -> Column:
    """NULL to '', then remove U+0000..U+0020 from both ends."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(CTRL_CHARS))


def strip_text(c: Column | str) -> Column:
    """NULL to '', then remove Unicode white space from both ends."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WS_CHARS))


def strip_nullable(c: Column | str) -> Column:
    """Strip Unicode white space from both ends, keeping NULL as NULL."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def casefold(c: Column | str) -> Column:
    """Full Unicode case folding ('Straße' and 'STRASSE' both become 'strasse').

    Spark's ``lower`` and ``upper`` map one character at a time and cannot
    expand 'ß' to 'ss', so folding is done on Arrow batches in Python. Use
    it on distinct values, not on every row. The batch function is defined
    here, not at module level, so it travels to the Python workers by value
    and they need not import this package.
    """

    def fold(values: pd.Series) -> pd.Series:
        return values.str.casefold()

    return F.pandas_udf(fold, "string")(_col(c))


@cache
def _folded_characters() -> tuple[dict[str, str], dict[str, str]]:
    """The characters that case folding changes: to one other character, and to several."""
    changed = {c: c.casefold() for c in map(chr, range(sys.maxunicode + 1)) if c != c.casefold()}
    return {c: f for c, f in changed.items() if len(f) == 1}, {c: f for c, f in changed.items() if len(f) > 1}


def casefold_rows(c: Column | str) -> Column:
    """The result of ``casefold`` without Python workers, for use on every row."""
    one, several = _folded_characters()
    folded = F.translate(_col(c), "".join(one), "".join(one.values()))
    pairs = F.array(*[F.struct(F.lit(a).alias("char"), F.lit(b).alias("folded")) for a, b in several.items()])
    expanded = F.reduce(pairs, folded, lambda text, pair: F.replace(text, pair["char"], pair["folded"]))
    expands = F.length(F.translate(folded, "".join(several), "")) < F.length(folded)
    return F.when(expands, expanded).otherwise(folded)


def fold_variant(c: Column | str) -> Column:
    """Case-fold a stripped value and collapse inner white-space runs to one space.

    Used to find values that differ only in letter case or spacing.
    """
    return F.regexp_replace(casefold(_col(c)), INNER_WS, " ")


def fold_variant_rows(c: Column | str) -> Column:
    """The result of ``fold_variant`` without Python workers, for use on every row."""
    return F.regexp_replace(casefold_rows(c), INNER_WS, " ")
