"""Reading landed study tables and writing snapshots, extracts and documents."""
