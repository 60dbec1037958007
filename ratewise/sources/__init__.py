"""Inputs and outputs: tables, delimited text, output folders."""
