"""Configurations of the generic operators for particular datasets."""
