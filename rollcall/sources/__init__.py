"""Sources and sinks: input tables, landing folders, workbooks, portals and versioned output."""
