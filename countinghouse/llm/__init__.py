"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

Each operator takes a DataFrame with a ``text`` column, plus an integer ``doc_id`` if it relates
rows to each other. Unless documented otherwise:

- It returns every input row, including duplicates, with its output columns added. These overwrite
  input columns of the same name. All other columns pass through, including nulls.
- Null text is treated as an empty string, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
"""

from pyspark import cloudpickle

import countinghouse

# Serialize the package with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(countinghouse)
