"""Operators that prepare text and embeddings for training a language model.

A *document* is a row with an integer ``doc_id`` and a ``text``; null text is treated as empty. A *word*
is a token delimited by ASCII whitespace. A *vector* is a row with an integer ``vec_id`` and an
``embedding``. Spark partitions and shuffles the data; tasks process it with NumPy in batches of a few megabytes.
"""

from tieout.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
