"""Jobs that load, validate, merge and derive the fact feeds."""
