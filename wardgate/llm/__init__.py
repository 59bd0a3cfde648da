"""Text corpus preprocessing for language model training.

A documents table has an integer `doc_id` column and a `text` column. Every operator accepts nulls, empty tables,
duplicate rows and extra columns, and documents how it handles them. The rest of the library does not depend on
this package.
"""
