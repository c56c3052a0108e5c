"""LLM training data preparation: crawl processing, filtering, fingerprinting, scoring, tokenization and sharding.

Nothing else in the library imports this package. Its task code is pickled by value, so executors need only its
third-party dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
