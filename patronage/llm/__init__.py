"""Jobs that prepare text for training language models.

Each module is one operator with a general interface, and a ``run_`` function that applies
it to the tables of a folder. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
