"""DataFrame-to-DataFrame operators over the behaviour log."""
