"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, null text is treated
as empty, null ids sort last, empty input produces empty output, and extra columns may have any
name: they are either ignored or passed through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
