"""Undirected, weighted graphs as vertex and edge DataFrames, and metrics computed on them."""
