"""Operators that prepare a text corpus for training language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Operators that add columns overwrite existing
columns of the same name and pass all others through. Nothing else in the library imports this package.
"""

from touchline.session import pickle_module_by_value

pickle_module_by_value(__name__)
