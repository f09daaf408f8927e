"""Account lifecycle analytics: status history, flows, survival analysis and linked accounts."""
