"""Job parameters, source extracts, the run log and run notifications."""
