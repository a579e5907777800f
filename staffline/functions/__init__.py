"""Column expressions: text, dates, numbers, labels and display formats.

Every helper returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""
