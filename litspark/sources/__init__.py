"""Readers that bring files into DataFrames: harvest CSV, manifests and TEI folders."""
