"""Jobs that process manually maintained spreadsheets: configuration, requests and ad spend."""
