"""Column builders: typing of exported text and the free-text rules.

Each function returns a ``Column`` made of built-in Spark expressions, so the
rules run inside whole-stage code generation, never as Python per row.
"""
