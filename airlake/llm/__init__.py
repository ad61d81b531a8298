"""Operators that prepare text corpora for training language models.

Functions that run inside tasks travel with the job, so the package need not be
installed on the workers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
