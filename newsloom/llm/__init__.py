"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns. Extra columns
may have any name, but are overwritten if the name matches an output column.
"""
