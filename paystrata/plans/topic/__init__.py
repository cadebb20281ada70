"""Producer, consumer and audit jobs for the transactions topic."""
