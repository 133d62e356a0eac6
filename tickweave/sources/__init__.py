"""Sources: the stored feeds and job tables, as tables or as streams."""
