"""Table readers, stream readers and the wire-frame decoder."""
