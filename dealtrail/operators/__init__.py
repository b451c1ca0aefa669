"""Row-level and set-level steps of a collection."""
