"""Operators that prepare text corpora for language-model training. Nothing else in the library depends on them.

They work on five table schemas:

- documents: ``doc_id``, ``text``, ``lang``, ``source``
- pages: ``page_id``, ``url``, ``html``
- conversations: ``conv_id``, ``turn``, ``role``, ``text``
- embeddings: ``vec_id``, ``embedding``, ``label``
- labels: ``doc_id``, ``quality``

All operators follow the same contract. Each reads only its documented columns, so extra columns may have
any name, and operators that return input rows preserve all their columns. Texts are never truncated.
Empty input produces an empty result with the usual schema. Results do not depend on how the input is
partitioned.
"""
