"""Preparing training text for language models, as Spark jobs.

Each module holds one operator that takes DataFrames and returns a lazy
DataFrame (``queries`` applies them to a folder of tables):

* ``quality_classifier`` – scores texts with a sparse ensemble of learnt rules.
* ``quality_rules``      – drops texts outside adaptive limits per language and source.
* ``near_duplicates``    – groups texts by the bit distance of their fingerprints.
* ``decontamination``    – finds benchmark passages by winnowed word k-grams.
* ``personal_data``      – finds identifiers by pattern and by learnt context.
* ``mixing``             – apportions a word budget to sources in equal blocks.
* ``length_histogram``   – token counts for every context limit at once.
* ``url_filter``         – judges urls by rules and a boosted-tree model.
* ``licenses``           – finds and names licence notices.
* ``chat``               – keeps maximal logged conversations and renders them.
* ``embedding_duplicates`` – links embeddings of near-equal direction.
* ``vector_codes``       – compresses embeddings to codebook indexes.
* ``collocations``       – finds phrases whose words belong together.
"""
