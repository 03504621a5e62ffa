"""Operators that turn a raw corpus into training data for language models.

All operators follow these conventions:

* Null text is treated as an empty string. Input text is never truncated.
* Scoring operators preserve all rows and columns, including duplicate rows. An output column
  overwrites any input column with the same name; other input columns never cause conflicts.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written to ``spark.checkpoint.dir``, so jobs tolerate executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
