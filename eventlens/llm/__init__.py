"""Operators that prepare documents for language-model training.

Each module holds one operator with its own parameters; ``queries`` applies
them to the ``documents`` and ``pages`` tables of a data folder.  Nothing else
in the package imports this subpackage.
"""
