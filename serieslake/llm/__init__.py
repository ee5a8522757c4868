"""Preparing text corpora for language-model training, as Spark jobs.

The package's functions travel to the executors with each job, so that only the
driver needs it installed.
"""

from pyspark import cloudpickle

import serieslake

cloudpickle.register_pickle_by_value(serieslake)
