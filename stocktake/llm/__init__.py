"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column (or ``vec_id`` and
``embedding``) and returns a DataFrame. Nothing else in the library depends on this subpackage.
"""
