"""Text normalization that Spark SQL has no built-in for."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's functions by value, so executors need not have the
# package installed to run the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form, so decomposed and composed spellings compare equal.

    Arrow-batched; applied to the small station-day table, never to readings.
    """
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else x)
