"""Jobs that prepare text, tokens and vectors for training language models.

Functions of this package that run on executors are sent there by value, so
the workers need NumPy, PyArrow and the tokenizer libraries, but not this
package on their import path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
