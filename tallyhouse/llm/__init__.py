"""Text preprocessing operators for language model training.

Operators take a DataFrame with `doc_id` and `text` columns and process each text without truncation. Nothing else
in the library depends on this subpackage.
"""
