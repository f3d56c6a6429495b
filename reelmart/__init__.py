"""Spark warehouse loads, rental desk routines, reports and audits for a film-rental chain."""

__version__ = "0.1.0"
