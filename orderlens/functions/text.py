"""Text without accents, so that spellings of one word compare equal."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tasks receive this module's function with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _decomposed(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFD")


def folded(text: Column) -> Column:
    """``text`` in lower case without accents (canonical decomposition without its combining marks).

    Spark has no function for the decomposition, so that step alone runs in
    Python, on Arrow batches.
    """
    decompose = F.pandas_udf(_decomposed, "string")
    return F.regexp_replace(decompose(F.lower(text)), r"\p{M}+", "")
