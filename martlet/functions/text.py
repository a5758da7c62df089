"""Text rules: reason strings, matching keys and damaged-text detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; (?U) makes \s match every Unicode white space.
_EDGE_BLANKS = r"(?U)^\s+|\s+$"
_ALL_BLANKS = r"(?U)^\s*$"
_ANY_BLANK_OR_HYPHEN = r"(?U)[\s\-]"
_LATIN_LETTER = r"\p{IsLatin}"
_OTHER_SCRIPT_LETTER = r"[\p{L}&&[^\p{IsLatin}\p{IsCommon}\p{IsInherited}]]"


def null_default(value: Column, default: str) -> Column:
    """Replace NULL with a default member such as 'Unknown'."""
    return F.coalesce(value, F.lit(default))


def timestamp_text(value: Column) -> Column:
    """A timestamp written ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss")


def date_text(value: Column) -> Column:
    """A date written ``yyyy-MM-dd``."""
    return F.date_format(value, "yyyy-MM-dd")


def trim_blanks(value: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(value, _EDGE_BLANKS, "")


def fold_case(value: Column) -> Column:
    """Text with all case differences removed, so that 'STRASSE' and 'straße' agree.

    Upper case spells out letters such as ß that lower case alone keeps. The
    dotless i is no case of i, and sigma has one form wherever it stands.
    """
    kept = F.translate(F.lower(value), "ı", "\ue000")
    return F.translate(F.lower(F.translate(F.upper(kept), "\ue000", "ı")), "ς", "σ")


def email_key(email: Column) -> Column:
    """Matching key of an e-mail: trimmed and case-folded; NULL when empty."""
    key = fold_case(trim_blanks(email))
    return F.when(key != F.lit(""), key)


def isbn_key(isbn: Column) -> Column:
    """ISBN without hyphens and blanks; NULL unless exactly thirteen digits."""
    key = F.regexp_replace(isbn, _ANY_BLANK_OR_HYPHEN, "")
    return F.when(key.rlike(r"^[0-9]{13}$"), key)


def text_defect(value: Column) -> Column:
    """First defect of a text value, or NULL when it is clean (or NULL).

    'corrupt' marks a run of '??' left where characters were lost, 'empty' a
    value that is empty or only blanks, and 'mixed_script' a value with Latin
    letters next to letters of another script such as Cyrillic. Accented Latin
    letters are Latin, and letters that all scripts share, such as the okina or
    the micro sign, belong to none.
    """
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value.contains("??"), F.lit("corrupt"))
        .when(value.rlike(_ALL_BLANKS), F.lit("empty"))
        .when(value.rlike(_LATIN_LETTER) & value.rlike(_OTHER_SCRIPT_LETTER), F.lit("mixed_script"))
    )
