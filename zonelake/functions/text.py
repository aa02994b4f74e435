"""Company-name keys that ignore case, outer white space and Unicode composition."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name_key_udf():
    # Built inside a function so that the helper is shipped to Python workers by
    # value and does not need this package installed on the executors.
    def name_key(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(text):
            if text is None:
                return None
            return unicodedata.normalize("NFC", text).strip().lower()

        return names.map(one)

    return F.pandas_udf(name_key, T.StringType())


def name_key_col(c) -> Column:
    """NFC form, outer white space removed, full Unicode lower case.

    Spark has no Unicode normalisation function, so this small vectorised
    helper does it. Callers apply it to distinct names, not to every row.
    """
    return _name_key_udf()(F.col(c) if isinstance(c, str) else c)
