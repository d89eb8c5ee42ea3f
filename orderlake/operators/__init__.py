"""Reusable DataFrame operators for the jobs: cleaning, modelling, joins and ranking."""
