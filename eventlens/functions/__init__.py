"""Column expressions used by the loaders and operators.

Everything here builds a ``Column`` from Spark's built-in functions, so the
work runs inside whole-stage generated code on the executors; there is no
Python in the per-row path.
"""
