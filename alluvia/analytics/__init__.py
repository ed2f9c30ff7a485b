"""Reports and audits built on the change logs and medallion layer tables."""
