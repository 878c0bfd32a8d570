"""DataFrame-to-DataFrame operators over observations and messages."""
