"""Reports on the metrics underlying the grades."""
