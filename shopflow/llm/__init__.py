"""Operators that prepare text corpora for training language models.

Each operator is a function from DataFrame to DataFrame. Nothing outside this
package imports it, so it can be left out of a deployment.

Functions of this package that run in Spark's Python tasks are sent along
with the job, so the package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
