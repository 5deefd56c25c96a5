"""Spark jobs for a portfolio of vehicle-secured loans.

Create a :class:`Book` from a directory of tables and pass it to a job in :mod:`pledgebook.plans` or
:mod:`pledgebook.streaming`, or call a predefined query from :mod:`pledgebook.queries`.
``python -m pledgebook`` runs the same queries from the command line.
"""

from pledgebook.config import FactorBand, Policy, Settings
from pledgebook.session import build_session
from pledgebook.sources.book import Book

__all__ = ["Book", "FactorBand", "Policy", "Settings", "build_session"]
