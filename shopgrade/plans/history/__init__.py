"""Jobs that score multiple dates, slices or workbooks and analyze the resulting scores."""
