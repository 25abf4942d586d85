"""Writers for snapshots, CSV exports and text reports."""
