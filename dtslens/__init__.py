"""dtslens: static analysis of SSIS package corpora as Spark DataFrame jobs.

Package XML, project parameters, stored-procedure scripts and job manifests are
read as rows of a landing table; extraction, reports, lineage and call graphs are
DataFrame transformations that scale with the corpus.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers (the XML shredder, the manifest reader)
# are shipped with each task by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
