"""Text preprocessing for language model training: filtering, deduplication, tokenization and packaging.

Operators take DataFrames with a ``text`` column and, where an ID is needed, a ``doc_id`` column.
Unless documented otherwise, they preserve all input rows and add output columns, overwriting any input
columns with the same names. All other columns pass through. Empty input produces empty output.

Nothing else in the library imports this package.
"""
