"""Table operators over the catalogue and the fetch logs."""
