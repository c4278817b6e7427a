"""Text predicates and normal forms.

Everything here is a built-in Spark expression except the Unicode normal
forms, which need Python's ``unicodedata`` and full case folding; those run as
Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import functools
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.session import ship_package

# Unicode White_Space characters other than U+0020, as a Java regex class.
OTHER_WHITE_SPACE = r"[\t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
WHITE_SPACE = r"[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c) -> Column:
    """Strip only U+0020 at both ends; tabs, newlines and no-break spaces stay."""
    return F.trim(col_of(c))


def is_present(c) -> Column:
    """Non-null and non-empty after stripping U+0020 spaces. Never null."""
    c = col_of(c)
    return F.coalesce(c.isNotNull() & (space_trim(c) != F.lit("")), F.lit(False))


def all_present(cols) -> Column:
    """True when every column is present; the record validity rule."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(c)
    return cond


def strip_white_space(c) -> Column:
    """Remove leading and trailing Unicode white space of any kind."""
    return F.regexp_replace(col_of(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def has_other_outer_space(c) -> Column:
    """First or last character is white space other than U+0020."""
    return col_of(c).rlike(f"^{OTHER_WHITE_SPACE}|{OTHER_WHITE_SPACE}$")


def digits_only(c) -> Column:
    """The ASCII digits of the value, in order."""
    return F.regexp_replace(col_of(c), "[^0-9]", "")


def code_shape(c) -> Column:
    """ASCII digits become 9, letters of any script become A, the rest stays."""
    return F.regexp_replace(F.regexp_replace(col_of(c), r"\p{L}", "A"), "[0-9]", "9")


def url_host(c) -> Column:
    """Host of a URL: after the first '://' up to '/', ':', '?' or '#', lower-cased, one 'www.' dropped.

    Null when the value has no '://' or the host is empty.
    """
    c = col_of(c)
    raw = F.lower(F.regexp_extract(c, r"://([^/:?#]*)", 1))
    host = F.regexp_replace(raw, r"^www\.", "")
    return F.when(F.instr(c, "://") > 0, F.when(host != "", host))


# The same characters for Python's ``re``; ``str.split`` would also split on the separators U+001C to U+001F.
_WHITE_SPACE_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _collapse(s: str) -> str:
    return _WHITE_SPACE_RUN.sub(" ", s).strip(" ")


def _fold_normal(s, form: str):
    if s is None:
        return None
    return _collapse(unicodedata.normalize(form, s).casefold())


def _column_function(fold):
    """``fold`` over Arrow batches, on any DataFrame of the active session: executors get this package first."""
    batched = F.pandas_udf(fold, T.StringType())

    @functools.wraps(fold)
    def column(c) -> Column:
        ship_package(SparkSession.active())
        return batched(c)

    return column


@_column_function
def nfkc_fold(s: pd.Series) -> pd.Series:
    """NFKC, full case folding, white-space runs to one space, outer spaces removed."""
    return s.map(lambda v: _fold_normal(v, "NFKC"))


@_column_function
def nfc_fold(s: pd.Series) -> pd.Series:
    """NFC, full case folding, white-space runs to one space, outer spaces removed."""
    return s.map(lambda v: _fold_normal(v, "NFC"))


@_column_function
def case_fold(s: pd.Series) -> pd.Series:
    """Unicode full case folding only."""
    return s.map(lambda v: None if v is None else v.casefold())
