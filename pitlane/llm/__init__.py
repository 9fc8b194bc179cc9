"""Corpus preparation for language-model training: filtering, de-duplication, scoring and packing.

Every operator takes and returns DataFrames keyed by ``doc_id``. ``jobs`` applies each of them to the
whole ``documents`` table of a folder.
"""

import sys

from pyspark import cloudpickle

# The functions that run on executors travel with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
