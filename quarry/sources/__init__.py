"""Readers for delimited text, CSV, dictionaries and adjacency lists, and writers
for exports and reports. Readers return DataFrames; nothing is read on the driver."""
