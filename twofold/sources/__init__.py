"""Sources: partner tables, landing CSV lines, delimited files and workbooks."""
