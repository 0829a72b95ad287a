"""Text preprocessing for language model training: filter, deduplicate, mix and tokenize.

Nothing else in the library depends on this package. Task code is pickled by value, so the package
does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
