"""Operators that prepare text for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them
to the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables of a folder.
Nothing else in the package imports this one.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the package needs
# to be installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
