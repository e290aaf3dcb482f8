"""Operators: reports, integrity checks, table maintenance and sketches."""
