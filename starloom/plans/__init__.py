"""Transformations from raw incidents and readings to warehouse tables, and the batch loads that apply them."""
