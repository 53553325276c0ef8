"""Reading and writing topic logs and consumer-group commit logs."""
