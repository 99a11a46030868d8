"""DataFrame-to-DataFrame operators of every layer and report."""
