"""Inverted indexes, word statistics and search over collections of books, on Apache Spark.

The library is built around three core datasets, named consistently throughout:

``lines``     ``(file_name, text, ...)``: input text with whitespace-separated words.
``counts``    ``(word, book, tf)``: term frequency per word and book; the flat inverted index.
``averages``  ``(word, avg_count)``: a word's mean term frequency over the books that contain it.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
