"""DataFrame operators: cleaning, versions, reports, profiles, checks, bookkeeping."""
