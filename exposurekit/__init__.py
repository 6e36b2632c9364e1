"""Experiment-exposure tables and result publishing on Spark; see the README for the modules."""
