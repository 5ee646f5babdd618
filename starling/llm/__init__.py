"""Operators for preparing language-model training data: filtering,
de-duplication, decontamination, scoring, sharding, packing and archives.

Every operator takes the columns it needs from its input and returns only
its documented columns, so extra input columns never clash with them.
Null texts count as empty texts. Nothing else in the library imports this
subpackage.
"""
