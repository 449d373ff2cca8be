"""Whole jobs over a folder of project tables: ``(spark, source_dir, ...) -> DataFrame``.

Each job reads the tables it needs with :mod:`deckmart.sources.tables`, builds
its result from the operators and returns it lazily; jobs with side effects
(table writes) perform them and return what they wrote.
"""
