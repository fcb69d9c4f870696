"""Training-data operators: cleaning, deduplicating, labelling, mixing and tokenising text documents.

Each module holds one operator with its own general interface; ``queries``
applies them, with their usual settings, to the tables of a folder. Nothing
else in the library imports this subpackage.

A document is a row with an id, a text and a source. Rows that are equal in id
and text are the same document and always get the same answer.
"""
