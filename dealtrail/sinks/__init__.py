"""Writers for CSV exports and versioned snapshots."""
