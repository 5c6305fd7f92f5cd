"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators read only
the columns they specify, so other columns may have any name. The rest of the library does not
depend on this package.
"""

from pyspark import cloudpickle

import vacanta

# Pickle the library by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(vacanta)
