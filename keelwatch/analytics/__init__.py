"""Report and score analytics, implemented as storage-independent DataFrame transformations.

``reports`` may contain several versions of a company-year. ``sequence_col`` names a unique
sequence number column, whose highest value marks the latest version. ``scored`` rows have a
ticker, a year and a ``z_score``.
"""
