"""Operators that turn a document corpus into training data for language models.

All operators follow three conventions. An output column replaces an input column of the same name.
Other input columns are passed through or ignored, regardless of name. Empty input produces an empty
result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
