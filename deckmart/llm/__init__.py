"""Text-corpus operators: mixing, scanning, de-duplication, search, sharding and encoding.

Each module holds one operator with its own interface; ``reports`` applies every
operator to a folder of tables and returns one row per document.
"""
