"""DataFrame -> DataFrame operators over topic logs."""
