"""Analyses built on the models: cohorts, rollups, label history, billing and sketches."""
