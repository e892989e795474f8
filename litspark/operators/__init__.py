"""DataFrame -> DataFrame operators of the four stages: harvest, enrich, download, parse.

Also scoring, local search and the ordering helpers they share.
"""
