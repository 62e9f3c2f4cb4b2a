"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to whole tables with
production parameters.

* ``toxicity``     classifier regularised with swapped identity terms
* ``line_dedup``   removes passages that repeat across documents
* ``main_text``    main text of web pages by paths that a host's pages agree on
* ``quality``      learned decision list over text statistics
* ``chat``         one training example per assistant turn
* ``token_counts`` exact token counts of every prefix
* ``language``     hyperdimensional language profiles
* ``decontaminate`` finds benchmark passages in documents
* ``simhash``      groups of near-duplicates within a bit distance
* ``mixing``       curriculum that meets target shares of each source
* ``bpe``          byte-level BPE encoding and streaming decoding by transducers
* ``whitening``    whitened embeddings from exact integer cross-products
* ``negatives``    hard negatives by the threshold algorithm
"""
