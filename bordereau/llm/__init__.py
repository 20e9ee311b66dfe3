"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise, null text is treated
as empty, invalid UTF-8 is replaced with U+FFFD, other columns are ignored regardless of their names, and empty input
produces an empty result.
"""
