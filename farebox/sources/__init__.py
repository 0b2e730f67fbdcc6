"""Readers and writers: raw trip files, the stored trip table, clean files,
the load log and the JDBC export."""
