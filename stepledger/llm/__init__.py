"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Operators take DataFrames and return a DataFrame. Those that add columns preserve the input columns, overwriting
any that have the same name as an added column. ``queries`` applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
