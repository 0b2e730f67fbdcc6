"""Jobs: each reads a folder of trip data tables and returns a DataFrame.

``stored`` reports on the versioned trip table, ``raw`` checks and cleans raw
files, ``bookkeeping`` follows the catalog and the load log, ``load`` and
``maintenance`` write tables.
"""
