"""Incident and weather reports. Each is a function that takes DataFrames and returns a DataFrame."""
