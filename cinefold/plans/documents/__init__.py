"""Build, validate and export search documents."""
