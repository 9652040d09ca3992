"""Text and date column expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_space(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def strict_date(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd (surrounding white space allowed), else null."""
    t = strip_space(text)
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date")
    # The parser resolves impossible days such as 02-30 to a nearby date, so
    # a date counts only when it prints back as the same text.
    return F.when(t.rlike(_ISO_DATE) & (F.date_format(parsed, "yyyy-MM-dd") == t), parsed)


def date_ok(text: Column) -> Column:
    """True when the text is null or converts with ``strict_date``."""
    return text.isNull() | strict_date(text).isNotNull()


def endpoint_family(endpoint: Column) -> Column:
    """The endpoint's first path segment: text between the first and second '/'."""
    return F.split_part(endpoint, F.lit("/"), F.lit(2))


def normal_name(name: Column | str) -> Column:
    """A name without differences of Unicode composition, letter case or white space."""

    @F.pandas_udf("string")
    def normal(names: pd.Series) -> pd.Series:
        return names.map(lambda n: " ".join(unicodedata.normalize("NFC", n).split()).casefold(), na_action="ignore")

    return normal(name)


def search_name(name: Column | str) -> Column:
    """A name as someone types it: no accents, letter case or extra white space.

    Letters that don't decompose into a base and marks, such as ø, stay as they are.
    """

    def plain(text: str) -> str:
        bare = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
        return " ".join(bare.casefold().split())

    @F.pandas_udf("string")
    def searched(names: pd.Series) -> pd.Series:
        return names.map(plain, na_action="ignore")

    return searched(name)
