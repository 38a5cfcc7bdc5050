"""DataFrame-to-DataFrame operators over rate rows, lanes, ports and contracts."""
