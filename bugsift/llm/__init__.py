"""Operators that prepare text and embeddings for training language models.

This subpackage is optional: it uses the library's shared helpers, and nothing else imports it.
"""

from bugsift.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
