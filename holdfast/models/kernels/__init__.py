"""The NumPy arithmetic that a task does on its own block of rows.

These modules are pickled by value and travel with each task, so executors do not need the package installed.
For the same reason they import nothing from outside this folder.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
