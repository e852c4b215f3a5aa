"""DataFrame-to-DataFrame operators; each works on a table or a stream."""
