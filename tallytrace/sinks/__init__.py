"""Writers for plain tables, versioned tables with atomic commits, and numbered CSV packages."""
