"""Text normalisation for names, addresses and countries.

Normalised text is Unicode NFC, trimmed, with runs of white space collapsed to
one space, then fully case-folded (``ß`` becomes ``ss``). Spark has no built-in
for NFC or full case folding, so this is the one place where Python runs on
rows: an Arrow-batched pandas UDF over the hotel dimension, never over readings.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHITESPACE_RUN = re.compile(r"\s+")

# Ship this module's functions to Python workers by value, so executors need no
# copy of the package to run the normalisation UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_text_value(value: str | None) -> str | None:
    """Normalise one string; NULL stays NULL."""
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    text = _WHITESPACE_RUN.sub(" ", text.strip())
    return text.casefold()


@F.pandas_udf(T.StringType())
def _normalize_text_udf(values: pd.Series) -> pd.Series:
    return values.map(normalize_text_value, na_action="ignore")


def normalize_text(col: Column) -> Column:
    """Column of normalised text (NFC, trimmed, single spaces, case-folded)."""
    return _normalize_text_udf(col)
