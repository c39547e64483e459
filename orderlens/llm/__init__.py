"""Operators that prepare training text for language models.

Each module holds one operator over DataFrames; :mod:`orderlens.llm.jobs`
applies them to the tables under a storage root.  Nothing outside this
package imports it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
