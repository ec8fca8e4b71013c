"""murmur: sentiment of short messages on Spark, in batch or as a stream.

Read topic records, clean and tokenize their text, drop stop words,
lemmatize, score against a word lexicon (or a scorer you supply), write the
labelled rows to CSV, and count labels per time window.
"""

__version__ = "0.1.0"
