"""Text columns."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy_name(name: Column) -> Column:
    """``name`` in composed Unicode form, with single spaces and none at the ends.

    Spark has no function for Unicode forms, so that step runs in Python; use it on small tables.
    """

    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.map(lambda x: unicodedata.normalize("NFC", x), na_action="ignore")

    return F.trim(F.regexp_replace(composed(name), " +", " "))


def plain_name(name: Column) -> Column:
    """``tidy_name`` in lower case."""
    return F.lower(tidy_name(name))
