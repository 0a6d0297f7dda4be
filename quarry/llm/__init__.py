"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and a
job that applies it to the ``documents`` table of a data folder:

* ``exact_dedup``         copies of a text, found with two passes over a Bloom filter
* ``shingle_join``        near copies by exact Jaccard similarity of word shingles
* ``repeated_passages``   passages that stand more than once anywhere in the corpus
* ``toxicity``, ``quality_classifier``  scores learned from labelled documents
* ``repetition``          repetition inside a document
* ``licenses``            licence notices and the licences they name
* ``bpe``                 token ids of texts and texts of token ids
* ``packing``             training sequences with a fixed mixture of sources
* ``token_files``         document lengths in flat token files
* ``main_text``           the article of a web page, without menus, adverts and comments
* ``hard_negatives``      near vectors with another label, for contrastive training
* ``source_divergence``   which words set the sources of a language apart
"""
