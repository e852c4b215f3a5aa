"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames:

* ``severity``      - graded toxicity scores from a cumulative-link model
* ``bpe``           - byte-pair encoding and decoding
* ``mixing``        - copies per document that give sources target sizes
* ``fingerprints``  - fingerprints whose likeness follows edit distance
* ``secrets``       - credentials and random-looking strings in texts
* ``preferences``   - prompt and completions from chosen/rejected dialogues
* ``quality``       - quality scores from an additive model of lookup tables
* ``near_copies``   - near-duplicate documents by word shingles
* ``shards``        - token sequences in training order as fixed-stride files
* ``near_vectors``  - near-duplicate embeddings by cosine
* ``manifest``      - a Merkle manifest of a dataset with a proof for every row
* ``repair``        - faults of conversations and the cheapest edits that mend them
* ``language``      - the language of a text from character models

``components`` groups linked items, ``common`` holds helpers, and ``queries``
has ready-made jobs over a folder of the standard tables.
"""
