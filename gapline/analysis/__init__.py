"""Reports on the stored data: event studies and audits."""
