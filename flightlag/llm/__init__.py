"""Text corpus preparation for language model training. Nothing else in the library imports this package.

Cleaning         ``quality_rules``, ``quality_classifier``
Deduplication    ``line_dedup``, ``substring_dedup``, ``jaccard_join``, ``embedding_dedup``
Assembly         ``mixing``, ``sharding``
Output           ``packing``, ``token_files``

``queries`` applies each of them to a directory of tables. A document table has an integer ``doc_id`` and a
``text``; either may be null or duplicated, and each operator documents how it handles those cases.
"""
