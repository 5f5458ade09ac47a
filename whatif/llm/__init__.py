"""Text corpus preprocessing for language model training.

Each module defines one operator (a DataFrame transformation), followed by a job that applies it to
a directory of tables. Nothing else in ``whatif`` depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
