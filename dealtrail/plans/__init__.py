"""Whole jobs composed from the operators; each job function takes a session and a table folder."""
