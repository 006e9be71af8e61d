"""Text preprocessing for language model training: filtering, deduplication, redaction, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- every input row is processed, including rows with null or duplicate ids and exact duplicate rows;
- extra columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""

from gleanery.session import register_pickle_by_value

register_pickle_by_value(__name__)
