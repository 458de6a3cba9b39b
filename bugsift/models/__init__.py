"""Classifiers and the experiments that train, evaluate and tune them."""
