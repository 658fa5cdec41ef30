"""Text preprocessing for language-model training: filtering, deduplication, formatting, counting and mixing.

Document operators take a DataFrame with an integer `doc_id` column and a `text` column, and follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full regardless of length, so task memory scales with the longest text.
- Duplicate rows are preserved, except by deduplication operators. Empty input produces an empty result.
- Extra columns pass through unchanged regardless of name, except that an output column replaces one of the same name.
"""
