"""Entity resolution for client records, beyond the standard same-as load."""
