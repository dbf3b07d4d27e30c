"""Column builders: every function returns a Spark ``Column`` of built-ins."""

from tessera.functions import csv, dates, measures, text

__all__ = ["csv", "dates", "measures", "text"]
