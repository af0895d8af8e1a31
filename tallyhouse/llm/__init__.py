"""Text corpus preparation for language model training: filtering, deduplication, scanning, mixing and storage.

Each module defines one operator, which transforms DataFrames into a DataFrame or files, and a job
that takes (spark, data_dir) and applies it to the corpus tables. Unless documented otherwise:

- Documents have the columns `doc_id` and `text`. Null text is treated as empty.
- Ids may be null or duplicated. Every input row gets a result, and identical rows get identical results.
- Other columns pass through, except that an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
