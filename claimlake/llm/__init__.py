"""Operators that prepare text corpora for training language models.

Text operators read the columns ``doc_id`` (an integer) and ``text``. Nothing else in the library
depends on this package.
"""

from claimlake.sources.storage import register_pickle_by_value

register_pickle_by_value(__name__)
