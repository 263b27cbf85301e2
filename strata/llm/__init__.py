"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and a job function of
``(spark, folder)`` that applies it to a whole table of ``folder``:

* :mod:`simhash` - near-duplicate groups by SimHash fingerprints
* :mod:`quality` - ordinal quality grades for selecting documents
* :mod:`pii` - personal-data spans by weak supervision
* :mod:`preferences` - chat-formatted preference pairs with loss masks
* :mod:`sharding` - byte-balanced shards over fixed virtual slots
* :mod:`exact_dedup` - exact deduplication against a persistent digest index
* :mod:`archives` - conversion of legacy ARC archives to WARC
* :mod:`main_text` - main text of web pages by a recurrent block labeller
* :mod:`bpe` - byte-pair encoding and decoding
* :mod:`decontaminate` - benchmark passages found by a positional index
* :mod:`fingerprints` - mergeable sketches that estimate what texts share
* :mod:`collocations` - phrases that occur more often than their parts suggest
* :mod:`conversation_tries` - shared beginnings of conversations, in double-array tries
"""
