"""Unicode normalization, which Spark SQL has no built-in for.

Used only on distinct values (a handful of spellings per city, not every row), through
an Arrow-batched pandas UDF. The UDF body is defined inside the factory so it is
shipped to executors by value and needs no installed package there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def spelling_key(text: Column) -> Column:
    """NFC form, trimmed, inner white space collapsed to one space, lower-cased;
    NULL for NULL or for values that become empty."""

    def keys(values: pd.Series) -> pd.Series:
        import unicodedata

        def one(s):
            if s is None:
                return None
            key = " ".join(unicodedata.normalize("NFC", s).split()).lower()
            return key or None

        return values.map(one)

    return F.pandas_udf(keys, "string")(text)
