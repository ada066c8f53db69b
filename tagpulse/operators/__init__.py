"""DataFrame-to-DataFrame operators; each works in batch and, where row-wise, in streaming."""
