"""The catalogue's queries, grouped by the page or concern they serve."""
