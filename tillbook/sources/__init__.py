"""Reading landed tables, staging raw feeds and writing outputs."""
