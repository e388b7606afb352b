"""Operators that prepare a text corpus for training language models.

They clean documents (``toxicity``, ``line_templates``, ``decontamination``), find near-duplicates
(``jaccard``, ``embedding_dedup``), convert threads to chats (``quotations``), tokenize
(``token_counts``, ``chunk_encoding``) and write training files (``sharding``, ``token_files``).
The rest of the library does not depend on this package.
"""
