"""Writers for reports, quarantine tables and streams."""
