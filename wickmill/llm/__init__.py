"""Text preprocessing for language-model training: extraction, filtering, deduplication, tokenisation.

Operators take documents with the columns ``doc_id`` (long) and ``text``, or pages with
``page_id``, ``url`` and ``html``. Operators named ``with_*`` return each input row exactly once
with all of its columns, and overwrite any existing column with the same name as an output column.

Nothing else in the library depends on this subpackage.
"""
