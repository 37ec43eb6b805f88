"""Scorecard jobs and views of their intermediate stages."""
